"""Compare each channel's amplitude with its sibling channels. They measure the same sky, so weather mostly cancels out.

A channel's history has at most one row per day, regardless of sampling rate. The fits are therefore
repartitioned by site, so that one shuffle covers both the grouping by day and the grouping by channel.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import group_udf
from noonarc.functions.values import has_variation
from noonarc.layout import CHANNEL_KEY, CHANNELS, CURVE_KEY, DAY_KEY, SITE_KEY
from noonarc.numerics.series import theil_sen_slope, assign_segments
from noonarc.operators.curves import filter_fitted_curves

N_SIBLINGS = len(CHANNELS) - 1
MIN_DRIFT_DAYS = 5
MIN_FILL_DAYS = 3
PERCENT_PER_YEAR = 100 * 365


def compare_with_siblings(fits: DataFrame) -> DataFrame:
    """Return one row per day and channel for which all sibling channels have a cosine fit.

    ``siblings`` is their mean log amplitude. ``own`` is the channel's log amplitude,
    or null if it is the only channel missing that day.
    """
    log_amplitudes = [
        F.max(F.when(F.col("channel") == channel, F.log("amplitude")))
        for channel in CHANNELS
    ]
    days = (
        filter_fitted_curves(fits)
        .repartition(*SITE_KEY)
        .groupBy(DAY_KEY)
        .agg(F.array(*log_amplitudes).alias("logs"))
    )
    sibling_logs = F.filter(
        "logs",
        lambda value, position: value.isNotNull() & (position != F.col("position")),
    )
    return (
        days.select(*DAY_KEY, "logs", F.posexplode("logs").alias("position", "own"))
        .withColumn("others", sibling_logs)
        .where(F.size("others") == N_SIBLINGS)
        .select(
            *DAY_KEY,
            (F.col("position") + CHANNELS[0]).alias("channel"),
            "own",
            (arrays.total("others") / N_SIBLINGS).alias("siblings"),
        )
    )


def daily_gains(fits: DataFrame) -> DataFrame:
    """Compute ``gain``, each amplitude divided by the geometric mean of its siblings, on days with all channels.

    ``relative_gain`` normalises it by the channel's median gain, so it is close to 1 when there is no fault.
    """
    gains = _log_gains(fits).select(*CURVE_KEY, F.exp("log_gain").alias("gain"))
    median_gain = F.median("gain").over(Window.partitionBy(CHANNEL_KEY))
    return gains.withColumn("relative_gain", F.col("gain") / median_gain)


def with_own_gain(gains: DataFrame) -> DataFrame:
    """Add ``own_gain``, the gain error factor attributable to the channel itself, to the output of ``daily_gains``.

    A faulty channel also biases its siblings' relative gains in the opposite direction. Normalising by the day's
    median across channels removes that bias, so healthy channels return to 1.
    """
    log_gain = F.log("relative_gain")
    deviation = log_gain - F.median(log_gain).over(Window.partitionBy(DAY_KEY))
    return gains.withColumn("own_gain", F.exp(deviation * N_SIBLINGS / len(CHANNELS)))


def gain_drift(fits: DataFrame) -> DataFrame:
    """Estimate each channel's gain drift relative to its siblings. See ``yearly_drift``."""
    return yearly_drift(_log_gains(fits))


def yearly_drift(log_gains: DataFrame) -> DataFrame:
    """Fit a Theil-Sen trend, robust to short faults, to each channel's daily ``log_gain``. Negative means gain loss."""

    @group_udf("slope DOUBLE")
    def fit_trend(days: np.ndarray, values: np.ndarray) -> tuple:
        return (theil_sen_slope(days, values),)

    slope = fit_trend("history.day_no", "history.log_gain")["slope"]
    return (
        log_gains.groupBy(CHANNEL_KEY)
        .agg(
            F.count("*").alias("n_days"),
            *_day_range_aggregates(),
            arrays.collect_sorted_structs("day_no", "log_gain").alias("history"),
        )
        .where(F.col("n_days") >= MIN_DRIFT_DAYS)
        .withColumn("drift_percent_per_year", PERCENT_PER_YEAR * slope)
        .drop("history")
    )


def gain_segments(fits: DataFrame, penalty: float) -> DataFrame:
    """Split each channel's history into segments of constant gain.

    A change point must reduce the sum of squared deviations of the log gain by more than ``penalty``.
    ``step_factor`` is the ratio of a segment's gain to that of the previous segment.
    """

    @group_udf("segment_no ARRAY<BIGINT>")
    def detect_segments(log_gains: np.ndarray) -> tuple:
        return (assign_segments(log_gains, penalty),)

    previous_gain = F.lag("segment_gain").over(
        Window.partitionBy(CHANNEL_KEY).orderBy("segment_no")
    )
    return (
        _log_gains(fits)
        .groupBy(CHANNEL_KEY)
        .agg(arrays.collect_sorted_structs("day_no", "log_gain").alias("history"))
        .withColumn("split", detect_segments("history.log_gain"))
        .select(
            *CHANNEL_KEY,
            F.inline(
                F.arrays_zip("history.day_no", "history.log_gain", "split.segment_no")
            ),
        )
        .groupBy(*CHANNEL_KEY, "segment_no")
        .agg(
            *_day_range_aggregates(),
            F.count("*").alias("n_days"),
            F.exp(F.avg("log_gain")).alias("segment_gain"),
        )
        .withColumn("step_factor", F.col("segment_gain") / previous_gain)
        .drop("segment_no")
    )


def estimate_missing_amplitudes(fits: DataFrame) -> DataFrame:
    """Impute a channel's amplitude on days when it is the only channel missing.

    The estimate comes from a log-log regression of the channel on its siblings, fitted on the site's days with all
    channels. It is null if there are fewer than ``MIN_FILL_DAYS`` such days.
    """

    def per_channel(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy(CHANNEL_KEY))

    train_siblings = F.when(F.col("own").isNotNull(), F.col("siblings"))
    has_variance = has_variation(
        per_channel(F.min(train_siblings)), per_channel(F.max(train_siblings))
    )
    slope = F.when(
        has_variance, per_channel(F.regr_slope("own", train_siblings))
    ).otherwise(0.0)
    log_estimate = per_channel(F.avg("own")) + slope * (
        F.col("siblings") - per_channel(F.avg(train_siblings))
    )
    return (
        compare_with_siblings(fits)
        .withColumns(
            {"n_train": per_channel(F.count("own")), "estimate": F.exp(log_estimate)}
        )
        .where(F.col("own").isNull())
        .select(
            *CURVE_KEY,
            "n_train",
            F.when(F.col("n_train") >= MIN_FILL_DAYS, F.col("estimate")).alias(
                "estimated_amplitude"
            ),
        )
    )


def _day_range_aggregates() -> list[Column]:
    return [F.min("day_no").alias("first_day_no"), F.max("day_no").alias("last_day_no")]


def _log_gains(fits: DataFrame) -> DataFrame:
    complete_days = compare_with_siblings(fits).where(F.col("own").isNotNull())
    return complete_days.select(
        *CURVE_KEY, (F.col("own") - F.col("siblings")).alias("log_gain")
    )
