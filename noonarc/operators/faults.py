"""Label days from technicians' fault reports, detect unreported faults, and train a fault classifier."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noonarc.layout import CHANNEL_KEY, CHANNELS, CURVE_KEY
from noonarc.operators.gains import with_own_gain
from noonarc.operators.runs import with_run_numbers
from noonarc.workspace import new_folder_path

OPEN_END = 2**63 - 1
MIN_FAULT_DAYS = 2  # Default minimum number of days a gain must be out of tolerance to count as a fault.
# The classifier's predictors and the lower bound on each coefficient.
MIN_WEIGHTS = {"gain_offset": 1.0, "own_offset": 0.0, "lasting_offset": 0.0}
FAULT_PREDICTORS = list(MIN_WEIGHTS)
USUAL_SCATTER = (
    0.05  # A healthy channel's own_gain deviates from 1 by well under this fraction.
)
NEIGHBOUR_DAYS = 3
REGULARISATION = 0.01


def mark_reported_faults(days: DataFrame, reports: DataFrame) -> DataFrame:
    """Add a ``faulty`` flag that is true if any report covers the row's site, channel and day.

    A report with a null channel covers all channels, and one with a null end is still open. Reports with a
    null start, or that end before they start, cover nothing. Reports are aggregated by start day and
    applied with a running maximum, which avoids a range join between a site's reports and its days.
    """
    channels = F.when(F.col("channel").isNull(), F.lit(list(CHANNELS))).otherwise(
        F.array("channel")
    )
    report_starts = (
        reports.where(F.col("first_day_no").isNotNull())
        .withColumn("channel", F.explode(channels))
        .groupBy(*CHANNEL_KEY, F.col("first_day_no").alias("day_no"))
        .agg(F.max(F.coalesce("last_day_no", F.lit(OPEN_END))).alias("reported_until"))
    )
    covered_until = F.max("reported_until").over(
        Window.partitionBy(CHANNEL_KEY).orderBy("day_no")
    )
    return (
        days.unionByName(report_starts, allowMissingColumns=True)
        .withColumn(
            "faulty", F.coalesce(covered_until >= F.col("day_no"), F.lit(False))
        )
        .where(F.col("reported_until").isNull())
        .drop("reported_until")
    )


def find_gain_faults(
    gains: DataFrame, reports: DataFrame, tolerance: float, min_days: int
) -> DataFrame:
    """Find runs of days where a channel's ``own_gain`` deviates from 1 by more than ``tolerance`` in one direction.

    Days with no gain do not break a run. A run with ``n_reported`` equal to 0 is an unreported fault.
    """
    channel_window = Window.partitionBy(CHANNEL_KEY).orderBy("day_no")
    deviation = F.col("own_gain") - 1
    days = mark_reported_faults(with_own_gain(gains), reports).withColumn(
        "direction", F.when(F.abs(deviation) > tolerance, F.signum(deviation))
    )
    return (
        with_run_numbers(
            days,
            channel_window,
            continues=F.col("direction") == F.lag("direction").over(channel_window),
        )
        .where(F.col("direction").isNotNull())
        .groupBy(*CHANNEL_KEY, "run_no")
        .agg(
            F.min("day_no").alias("first_day_no"),
            F.max("day_no").alias("last_day_no"),
            F.count("*").alias("n_days"),
            F.count_if("faulty").alias("n_reported"),
            F.median("own_gain").alias("own_gain"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("run_no")
    )


def with_fault_predictors(gains: DataFrame) -> DataFrame:
    """Add the classifier's predictors to daily gains. Higher values are stronger evidence of a fault.

    ``gain_offset`` is the absolute log of ``relative_gain``. It also rises slightly for the other channels of a
    faulty instrument, which technicians often report too. ``own_offset`` is the absolute log of ``own_gain`` in
    excess of normal noise, which would otherwise mask that weak signal. ``lasting_offset`` is the centred rolling
    median of ``own_offset``, which is robust to a single bad fit.
    """
    rolling_window = (
        Window.partitionBy(CHANNEL_KEY)
        .orderBy("day_no")
        .rangeBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    )
    own_offset = F.greatest(F.abs(F.log("own_gain")) - USUAL_SCATTER, F.lit(0.0))
    return (
        with_own_gain(gains)
        .withColumns(
            {"gain_offset": F.abs(F.log("relative_gain")), "own_offset": own_offset}
        )
        .withColumn(
            "lasting_offset", F.percentile("own_offset", 0.5).over(rolling_window)
        )
    )


def classify_days(
    gains: DataFrame, reports: DataFrame, last_training_day: int
) -> DataFrame:
    """Predict each channel's daily ``fault_probability`` with a single fleet-wide logistic regression.

    Days after ``last_training_day`` are marked ``held_out``, and their labels are excluded from training.
    Reports are incomplete and sometimes wrong, so the coefficients have lower bounds: more evidence never lowers
    the probability, and uninformative reports still yield a ranking by gain. If a class is missing from the
    training set, the probability is constant.
    """
    labelled = mark_reported_faults(with_fault_predictors(gains), reports)
    is_held_out = (F.col("day_no") > last_training_day).alias("held_out")
    dataset = new_folder_path(
        labelled.select(*CURVE_KEY, "faulty", is_held_out, *FAULT_PREDICTORS)
    )
    examples = VectorAssembler(
        inputCols=FAULT_PREDICTORS, outputCol="features"
    ).transform(dataset)
    training = examples.where(~F.col("held_out")).withColumn(
        "label", F.col("faulty").cast("double")
    )

    fault_rate = training.agg(F.avg("label")).first()[0] or 0.0
    if 0 < fault_rate < 1:
        lower_bounds = Matrices.dense(
            1, len(FAULT_PREDICTORS), list(MIN_WEIGHTS.values())
        )
        estimator = LogisticRegression(
            regParam=REGULARISATION, lowerBoundsOnCoefficients=lower_bounds
        )
        scored = estimator.fit(training).transform(examples)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored, probability = examples, F.lit(fault_rate)
    return scored.select(
        *CURVE_KEY, "faulty", "held_out", probability.alias("fault_probability")
    )
