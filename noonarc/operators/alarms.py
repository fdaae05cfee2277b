"""Rankings, alarms and episodes derived from scores, and their evaluation against technicians' reports.

All windows are partitioned by site, and each site has at most one score per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.values import is_measured
from noonarc.layout import DAY_KEY, SITE_KEY
from noonarc.operators.baselines import SCORE_COLUMNS
from noonarc.operators.faults import mark_reported_faults
from noonarc.operators.gains import with_own_gain
from noonarc.operators.joins import join_lookup
from noonarc.operators.runs import with_run_numbers

MAD_TO_DEVIATION = 1.4826  # Makes the median absolute deviation of normal data equal its standard deviation.
PLAUSIBLE_CORRECTIONS = (0.5, 2.0)
MAX_GAP_DAYS = (
    7  # Default maximum gap between consecutive scored days within an episode.
)


def get_top_scores(scores: DataFrame, top_n: int) -> DataFrame:
    """Return each site's ``top_n`` highest scores, ranked in ``place``. Ties go to the earlier day."""
    rank_window = Window.partitionBy(SITE_KEY).orderBy(
        F.desc("squared_residual"), "day_no"
    )
    ranked = scores.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= top_n).select(
        *SITE_KEY, "place", "day_no", *SCORE_COLUMNS
    )


def flag_scores(scores: DataFrame, threshold: float) -> DataFrame:
    """Add ``departure`` (negative when the channel reads low), its ``robust_z`` and ``flagged``.

    The z-score uses the site's median and MAD, which are robust to the faults being detected.
    A site whose MAD is zero gets null z-scores and no alarms.
    """
    site_window = Window.partitionBy(SITE_KEY)
    robust_stddev = MAD_TO_DEVIATION * F.median(F.abs("excess")).over(site_window)
    return (
        scores.withColumn("departure", F.col("label") - F.col("prediction"))
        .withColumn(
            "excess", F.col("departure") - F.median("departure").over(site_window)
        )
        .withColumn("robust_z", F.try_divide("excess", robust_stddev))
        .withColumn("flagged", F.coalesce(F.abs("robust_z") > threshold, F.lit(False)))
        .drop("excess")
    )


def compare_alarms(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each day's scores from two runs of ``flag_scores``, and whether its alarm was raised, cleared or kept."""
    before = old.select(
        *DAY_KEY,
        F.col("squared_residual").alias("old_score"),
        F.col("flagged").alias("was_flagged"),
    )
    after = new.select(
        *DAY_KEY, F.col("squared_residual").alias("new_score"), "flagged"
    )
    old_flag = F.col("was_flagged")
    new_flag = F.col("flagged")
    alarm = (
        F.when(old_flag & new_flag, "kept")
        .when(new_flag, "raised")
        .when(old_flag, "cleared")
        .otherwise("none")
    )
    return before.join(after, DAY_KEY, "full").select(
        *DAY_KEY, "old_score", "new_score", alarm.alias("alarm")
    )


def merge_episodes(flags: DataFrame, max_gap_days: int) -> DataFrame:
    """Group consecutive flagged days into episodes. An unflagged score or a gap over ``max_gap_days`` ends one."""
    day_window = Window.partitionBy(SITE_KEY).orderBy("day_no")
    is_within_gap = F.col("day_no") - F.lag("day_no").over(day_window) <= max_gap_days
    return (
        with_run_numbers(
            flags,
            day_window,
            continues=F.lag("flagged").over(day_window) & is_within_gap,
        )
        .where("flagged")
        .groupBy(*SITE_KEY, "run_no")
        .agg(
            F.min("day_no").alias("first_day_no"),
            F.max("day_no").alias("last_day_no"),
            F.count("*").alias("n_days"),
            F.avg("departure").alias("mean_departure"),
            F.min(F.struct(-F.abs("departure"), "day_no"))["day_no"].alias(
                "peak_day_no"
            ),
        )
        .drop("run_no")
    )


def explain_alarms(
    flags: DataFrame, gains: DataFrame, channel: int, tolerance: float
) -> DataFrame:
    """For each flagged day of a channel, find the ``suspect_channel`` whose ``own_gain`` has the largest absolute log.

    The ``cause`` is ``scored_channel`` or ``other_channel`` if that gain differs from 1 by more than ``tolerance``.
    Otherwise it is ``unexplained``, which suggests an anomalous predictor or a stale baseline.
    """
    sort_key = F.struct(F.abs(F.log("own_gain")).alias("offset"), "channel", "own_gain")
    suspects = (
        with_own_gain(gains).groupBy(DAY_KEY).agg(F.max(sort_key).alias("suspect"))
    )
    cause = (
        F.when(F.abs(F.col("suspect.own_gain") - 1) <= tolerance, "unexplained")
        .when(F.col("suspect.channel") == channel, "scored_channel")
        .otherwise("other_channel")
    )
    return (
        flags.where("flagged")
        .join(suspects, DAY_KEY)
        .withColumns({"suspect_channel": F.col("suspect.channel"), "cause": cause})
        .select(*DAY_KEY, "departure", "suspect_channel", "suspect.own_gain", "cause")
    )


def sum_nearby_scores(scores: DataFrame, radius_days: int) -> DataFrame:
    """Compute the rolling residual sum of squares over the scored days within ``radius_days`` of each scored day."""
    rolling_window = (
        Window.partitionBy(SITE_KEY)
        .orderBy("day_no")
        .rangeBetween(-radius_days, radius_days)
    )
    return scores.select(
        *SITE_KEY,
        F.col("day_no").alias("mid_day_no"),
        F.count("*").over(rolling_window).alias("n_days"),
        F.sum("squared_residual").over(rolling_window).alias("rss"),
    ).withColumn("rmse", F.sqrt(F.col("rss") / F.col("n_days")))


def evaluate_detection(flags: DataFrame, reports: DataFrame, channel: int) -> DataFrame:
    """Per site, count a channel's reported fault days that raise an alarm, and compute the scores' ROC AUC.

    The AUC comes from the rank sum of the faulty days (Mann and Whitney, 1947), which avoids a pairwise join.
    """
    score_window = Window.partitionBy(SITE_KEY).orderBy("squared_residual")
    mid_rank = (F.rank().over(score_window) + F.count("*").over(score_window)) / 2
    n_days = F.count("*")
    n_faulty = F.count_if("faulty")
    u_statistic = (
        F.sum(F.when(F.col("faulty"), F.col("mid_rank")))
        - n_faulty * (n_faulty + 1) / 2
    )
    return (
        mark_reported_faults(flags.withColumn("channel", F.lit(channel)), reports)
        .withColumn("mid_rank", mid_rank)
        .groupBy(SITE_KEY)
        .agg(
            n_days.alias("n_days"),
            n_faulty.alias("n_faulty"),
            F.count_if("flagged").alias("n_flagged"),
            F.count_if(F.col("faulty") & F.col("flagged")).alias("n_caught"),
            F.try_divide(u_statistic, n_faulty * (n_days - n_faulty)).alias("auc"),
        )
    )


def rescale_flagged_days(
    diffuse: DataFrame, flags: DataFrame, channel: int
) -> DataFrame:
    """Return all of a channel's samples, rescaling those on flagged days to the predicted amplitude.

    Days that would need an implausible factor and readings that are not valid measurements are left unchanged.
    """
    factors = (
        flags.where("flagged")
        .select(*DAY_KEY, F.try_divide("prediction", "label").alias("factor"))
        .where(F.col("factor").between(*PLAUSIBLE_CORRECTIONS))
    )
    samples = diffuse.where(F.col("channel") == channel).select(
        *DAY_KEY, "frac", "diffuse"
    )
    corrected = F.when(
        is_measured("diffuse"), F.col("diffuse") * F.col("factor")
    ).otherwise(F.col("diffuse"))
    return (
        join_lookup(samples, factors, DAY_KEY, "left")
        .fillna({"factor": 1.0})
        .withColumn("corrected", corrected)
    )
