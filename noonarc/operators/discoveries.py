"""Fleet-wide alarms with false discovery rate (FDR) control.

A fixed per-day threshold produces more false alarms as the fleet grows. Instead, each day's error is ranked against
the errors of held-out healthy days, which gives a distribution-free p-value (conformal inference; Bates et al., 2023).
The step-up procedure of Benjamini and Hochberg (1995) then sets the threshold for all days.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import split_rows
from noonarc.layout import DAY_KEY, SITE_KEY, label_index
from noonarc.numerics.regression import centre
from noonarc.operators import fleet
from noonarc.operators.factors import Block, merge_factors
from noonarc.operators.features import is_training_day
from noonarc.operators.joins import join_lookup
from noonarc.operators.ordered import partition_by_range, with_running_aggregate
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

FOLD_SCHEMA = pa.schema({"day_no": pa.int64(), "slopes": pa.list_(pa.float64())})
Q_DECIMALS = 9  # A q-value that exceeds the FDR only by floating-point error still raises an alarm.


def fleet_errors(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each day's out-of-sample ``relative_error`` under a fleet baseline, and its ``calibrates`` flag.

    Test days use the standard baseline. Training days form the calibration set. Each uses a baseline that is centred,
    scaled and trained without that day at any site, since weather is correlated across sites. A training day is
    dropped if its site has no other training day.
    """
    label_idx = label_index(settings.label_channel)
    is_training = is_training_day(settings)
    centred = new_folder_path(fleet.centre_on_training(days, 1, settings))
    slopes = fleet.shared_slopes(
        fleet.compute_pooled_factor(centred.where(is_training))[0], label_idx
    )

    def compute_errors(
        df: DataFrame, model_slopes: Column, correction: Column | int
    ) -> DataFrame:
        observed = F.col("features")[label_idx]
        error = F.abs(
            F.try_divide(
                (fleet.prediction(model_slopes, label_idx) - observed) * correction,
                observed,
            )
        )
        return df.select(
            *DAY_KEY, F.nvl(error, F.lit(math.inf)).alias("relative_error")
        )

    # A day's deviation from its site's leave-one-out mean is n / (n - 1) times its deviation from the full mean.
    training = centred.where(is_training & (F.col("n_train") > 1))
    folds = training.join(
        F.broadcast(_leave_one_day_out_slopes(training, label_idx)), "day_no"
    )
    held_out = compute_errors(
        folds, F.col("slopes"), F.col("n_train") / (F.col("n_train") - 1)
    )
    return (
        compute_errors(centred.where(~is_training), F.lit(slopes), 1)
        .union(held_out)
        .withColumn("calibrates", is_training)
    )


def flag_alarms_by_fdr(errors: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the non-calibration rows of ``fleet_errors`` with ``n_calibration, p_value, q_value, alarm`` added.

    A day's q-value is the lowest FDR at which it raises an alarm. Tied errors are grouped and get the same result.
    """
    _validate_fdr(false_discovery_rate)
    errors = new_folder_path(errors)
    key = "relative_error"
    count_exprs = F.count_if("calibrates").alias("n_healthy"), F.count_if(
        ~F.col("calibrates")
    ).alias("n_tested")
    error_counts = partition_by_range(errors.groupBy(key).agg(*count_exprs), key)
    n_calibration, n_tests = errors.agg(*count_exprs).first()

    ranked = with_running_aggregate(
        error_counts,
        key,
        "sum",
        descending=True,
        n_worse=F.col("n_healthy"),
        rank=F.col("n_tested"),
    )
    p_values = ranked.where("n_tested > 0").withColumns(
        {
            "n_calibration": F.lit(n_calibration).cast("long"),
            "p_value": (F.col("n_worse") + 1) / (n_calibration + 1),
        }
    )
    # Among errors with the same p-value, the smallest has the largest rank; the running minimum propagates its q-value.
    q_values = with_running_aggregate(
        p_values, key, "min", q_value=n_tests * F.col("p_value") / F.col("rank")
    )
    result_cols = ["n_calibration", "p_value", "q_value"]
    test_errors = errors.where(~F.col("calibrates")).drop("calibrates")
    joined = join_lookup(
        test_errors,
        q_values.select(key, "n_tested", *result_cols),
        [key],
        size="n_tested",
    )
    is_alarm = _is_significant(F.col("q_value"), false_discovery_rate)
    return joined.select(*test_errors.columns, *result_cols, is_alarm.alias("alarm"))


def select_instruments(
    day_p_values: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Flag instruments for inspection, bounding the expected fraction of flagged ones that had no faulty day.

    Day-level FDR control does not bound the site-level FDR: true alarms cluster at a few sites, while false alarms
    are spread across all of them. Each site's days are therefore combined into one p-value (Simes, 1986), and the
    step-up procedure is applied across sites. It is then applied to the days of each selected site, with the FDR
    scaled by the fraction of sites selected (Benjamini and Bogomolov, 2014).

    Args:
        day_p_values: Each day's key and ``p_value``, as returned by ``flag_alarms_by_fdr``.

    Returns:
        One row per site with ``n_days``, ``p_value``, ``q_value`` and ``alarm``. ``n_alarm_days`` counts the
        significant days, which range from ``first_day_no`` to ``last_day_no``. Both are null if there are none.
    """
    _validate_fdr(false_discovery_rate)
    site_window = Window.partitionBy(SITE_KEY)
    simes_ratio = (
        F.count("*").over(site_window)
        * F.col("p_value")
        / F.count("*").over(site_window.orderBy("p_value"))
    )
    within_site_q_value = F.min("ratio").over(site_window.orderBy(F.desc("p_value")))
    sites = new_folder_path(
        day_p_values.withColumn("ratio", simes_ratio)
        .withColumn("q", within_site_q_value)
        .groupBy(SITE_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.min("q").alias("p_value"),
            arrays.collect_sorted_structs("day_no", "q").alias("days"),
        )
    )
    key, n_sites = "p_value", sites.count()
    ranked = with_running_aggregate(
        partition_by_range(sites.groupBy(key).count(), key),
        key,
        "sum",
        rank=F.col("count"),
    )
    q_values = with_running_aggregate(
        ranked,
        key,
        "min",
        descending=True,
        q_value=n_sites * F.col(key) / F.col("rank"),
    )
    alarm_lookup = new_folder_path(
        q_values.withColumn(
            "alarm", _is_significant(F.col("q_value"), false_discovery_rate)
        )
    )
    (n_selected,) = (
        alarm_lookup.where("alarm").agg(F.zeroifnull(F.sum("count"))).first()
    )

    def is_alarm_day(day: Column) -> Column:
        return F.col("alarm") & _is_significant(
            day.q * n_sites / max(n_selected, 1), false_discovery_rate
        )

    alarm_days = F.filter("days", is_alarm_day)["day_no"]
    return join_lookup(
        sites,
        alarm_lookup.select(key, "count", "q_value", "alarm"),
        [key],
        size="count",
    ).select(
        *SITE_KEY,
        "n_days",
        "p_value",
        "q_value",
        "alarm",
        F.size(alarm_days).cast("long").alias("n_alarm_days"),
        F.array_min(alarm_days).alias("first_day_no"),
        F.array_max(alarm_days).alias("last_day_no"),
    )


def _validate_fdr(false_discovery_rate: float) -> None:
    if not 0 <= false_discovery_rate <= 1:
        raise ValueError(
            f"The false-discovery rate must be from 0 to 1, not {false_discovery_rate}"
        )


def _is_significant(q_value: Column, false_discovery_rate: float) -> Column:
    return F.round(q_value, Q_DECIMALS) <= false_discovery_rate


def _leave_one_day_out_slopes(training: DataFrame, label_idx: int) -> DataFrame:
    """Fit all leave-one-day-out folds in one pass, returning at most one ``day_no, slopes`` row per training day."""
    fold_day_nos = [
        day_no for (day_no,) in training.select("day_no").distinct().collect()
    ]

    def generate_fold_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
        for day_nos, features in zip(*map(split_rows, batch.columns), strict=True):
            for day_no in fold_day_nos:
                yield day_no, 0, centre(features[day_nos != day_no])

    site_histories = training.groupBy(SITE_KEY).agg(
        arrays.collect_sorted_structs("day_no", "features").alias("days")
    )
    factors = merge_factors(
        site_histories.select("days.day_no", "days.features"), generate_fold_blocks
    )
    slopes = [fleet.shared_slopes(factor, label_idx) for _, factor in factors.values()]
    return training.sparkSession.createDataFrame(
        pa.table([list(factors), slopes], schema=FOLD_SCHEMA)
    )
