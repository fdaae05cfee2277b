"""Intraday time series analysis: sampling gaps, clear-sky periods, frozen readings and moving windows.

The number of samples per day is unbounded, so no window function here runs over a day's raw samples. They are first
aggregated or partitioned by second, which bounds the number of rows a single task has to sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.clock import (
    WHOLE_DAY,
    second_of_day,
    in_time_window,
    window_seconds,
)
from noonarc.functions.values import is_measured
from noonarc.layout import (
    CHANNEL_KEY,
    CURVE_KEY,
    DAY_KEY,
    DIFFUSE,
    RATIO,
    SKY,
    SampleFamily,
    Samples,
)
from noonarc.operators.joins import join_sparse_lookup, get_shuffle_partitions
from noonarc.operators.lanes import LANES, aggregate_in_lanes, split_lanes
from noonarc.operators.runs import with_run_numbers
from noonarc.operators.screening import summarise_families, is_steady, screen
from noonarc.settings import DEFAULTS, Settings

# Default thresholds for detecting frozen readings and stalled clocks.
MIN_FROZEN_INSTANTS, MIN_FROZEN_SPAN = 5, 0.02
MIN_STALLED_SAMPLES = 5
MIN_WINDOW_SAMPLES = 3
SAMPLES_PER_WINDOW_TASK = 400_000
VARIANCE_RESOLUTION = 1e-13  # Below this fraction of the squared mean, a variance computed from sums is rounding error.


def find_gaps(
    sky: DataFrame, max_step_seconds: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find mid-day sampling gaps longer than ``max_step_seconds``, including those at the window boundaries.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last second are needed.
    """
    window_start, window_end = window_seconds(settings.sky_window)
    by_time = Window.partitionBy(DAY_KEY).orderBy("block")

    def make_interval(start: Column, end: Column) -> Column:
        return F.struct(
            start.cast("long").alias("from_second"), end.cast("long").alias("to_second")
        )

    preceding_gap = make_interval(
        F.lag("last", default=window_start).over(by_time), F.col("first")
    )
    trailing_gap = F.when(
        F.lead("first").over(by_time).isNull(),
        make_interval(F.col("last"), F.lit(window_end)),
    )
    return (
        sky.where(in_time_window(settings.sky_window))
        .withColumn("second", second_of_day())
        .groupBy(*DAY_KEY, F.floor(F.col("second") / max_step_seconds).alias("block"))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .select(*DAY_KEY, F.array(preceding_gap, trailing_gap).alias("stretches"))
        .select(*DAY_KEY, F.inline("stretches"))
        .withColumn("gap_seconds", F.col("to_second") - F.col("from_second"))
        .where(F.col("gap_seconds") > max_step_seconds)
    )


def find_clear_spells(
    sky: DataFrame,
    min_seconds: int,
    max_step_seconds: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find mid-day clear-sky runs of at least ``min_seconds``, split at cloudy samples and gaps over ``max_step_seconds``."""
    by_time = Window.partitionBy(DAY_KEY).orderBy("second")
    per_second_df = (
        sky.where(in_time_window(settings.sky_window))
        .dropna(subset="variability")
        .groupBy(*DAY_KEY, second_of_day().alias("second"))
        .agg(F.max("variability").alias("variability"))
        .withColumn("clear", is_steady(SKY, settings))
    )
    is_within_max_step = (
        F.col("second") - F.lag("second").over(by_time) <= max_step_seconds
    )
    return (
        with_run_numbers(
            per_second_df,
            by_time,
            continues=F.lag("clear").over(by_time) & is_within_max_step,
        )
        .where("clear")
        .groupBy(*DAY_KEY, "run_no")
        .agg(
            F.min("second").alias("from_second"),
            F.max("second").alias("to_second"),
            F.count("*").alias("n_seconds"),
            F.max("variability").alias("max_variability"),
        )
        .where(F.col("to_second") - F.col("from_second") >= min_seconds)
        .drop("run_no")
    )


def find_frozen_runs(
    diffuse: DataFrame,
    min_instants: int,
    min_span: float,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find mid-day runs of identical readings over at least ``min_instants`` timestamps and ``min_span`` of a day.

    Duplicate timestamps resolve to their maximum reading. Only curves that repeat a reading often enough
    can contain a run. Runs are first detected within each second of those curves, and only those that touch
    the second's boundaries, or are already long enough, are then merged across the day.
    """
    valid_df = diffuse.where(
        in_time_window(settings.fit_window) & is_measured("diffuse")
    )
    repeated_df = (
        valid_df.groupBy(*CURVE_KEY, "diffuse")
        .count()
        .where(F.col("count") >= min_instants)
    )
    deduplicated_df = (
        join_sparse_lookup(
            valid_df, repeated_df.select(CURVE_KEY).distinct(), CURVE_KEY, "left_semi"
        )
        .groupBy(*CURVE_KEY, "frac")
        .agg(F.max("diffuse").alias("diffuse"))
        .withColumn("second", second_of_day())
        .selectExpr(
            *CURVE_KEY,
            "second",
            "frac AS from_frac",
            "frac AS to_frac",
            "1 AS n_instants",
            "diffuse",
        )
    )
    is_frozen = (F.col("n_instants") >= min_instants) & (
        F.col("to_frac") - F.col("from_frac") >= min_span
    )
    partial_runs_df = _merge_adjacent_runs(
        deduplicated_df, [*CURVE_KEY, "second"]
    ).where(F.col("at_an_end") | is_frozen)
    return (
        _merge_adjacent_runs(partial_runs_df, CURVE_KEY, F.col("opens"))
        .where(is_frozen)
        .select(*CHANNEL_KEY, "day_no", "from_frac", "to_frac", "n_instants", "diffuse")
    )


def _merge_adjacent_runs(
    pieces: DataFrame, keys: list[str], is_adjacent: Column | bool = True
) -> DataFrame:
    """Merge each partial run into the previous one if ``is_adjacent`` is true and their readings are equal."""
    by_time = Window.partitionBy(keys).orderBy("from_frac")
    is_same_reading = F.col("diffuse") == F.lag("diffuse").over(by_time)
    flagged_df = pieces.withColumn(
        "is_last", F.lead("from_frac").over(by_time).isNull()
    )
    return (
        with_run_numbers(flagged_df, by_time, continues=is_same_reading & is_adjacent)
        .groupBy(*keys, "run_no")
        .agg(
            F.min("from_frac").alias("from_frac"),
            F.max("to_frac").alias("to_frac"),
            F.sum("n_instants").alias("n_instants"),
            F.max("diffuse").alias("diffuse"),
            (F.col("run_no") == 1).alias("opens"),
            ((F.col("run_no") == 1) | F.max("is_last")).alias("at_an_end"),
        )
    )


def find_clock_faults(samples: Samples, min_samples: int) -> DataFrame:
    """Summarise samples with faulty timestamps per series and upload.

    A clock has ``restarted`` if a sample is dated before day 1, regardless of time of day. It has ``stalled`` if one
    upload has at least ``min_samples`` readings, not all equal, with the same timestamp. Re-sent duplicates do not count.
    """
    group_keys = ["family", "site_id", "received_at", "day_no", "frac"]
    agg_exprs = {"n": "count(*)", "least": "min(reading)", "greatest": "max(reading)"}
    is_stalled = (
        F.isnotnull("frac")
        & (F.col("n") >= min_samples)
        & (F.col("least") < F.col("greatest"))
    )

    def detect_faults(series_df: DataFrame) -> DataFrame:
        dated_df = series_df.where(F.isnotnull("day_no")).withColumn(
            "frac", F.when(in_time_window(WHOLE_DAY), F.col("frac"))
        )
        return (
            split_lanes(
                aggregate_in_lanes(dated_df, group_keys, **agg_exprs),
                group_keys,
                list(agg_exprs),
            )
            .withColumn(
                "fault",
                F.when(F.col("day_no") < 1, "restarted").when(is_stalled, "stalled"),
            )
            .where(F.col("fault").isNotNull() & (F.col("n") > 0))
            .groupBy("family", *CHANNEL_KEY, "received_at", "day_no", "fault")
            .agg(
                F.sum("n").alias("n"),
                F.min("frac").alias("from_frac"),
                F.max("frac").alias("to_frac"),
            )
        )

    return summarise_families(samples, detect_faults)


def moving_variability(
    diffuse: DataFrame, radius_seconds: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the moving mean and coefficient of variation within ``radius_seconds`` of each sampled mid-day second.

    A sliding frame would recompute every window's sum, and subtracting cumulative sums would let one spike
    degrade precision for the rest of the day. Instead, pivots are spaced one window apart. Each window contains
    exactly one, and its sum is a backward plus a forward cumulative sum from that pivot (van Herk, 1992).

    These rows take about 30 times their shuffle size in memory, and Spark would size tasks by shuffle size.
    The partition count is therefore derived from an up-front count of the samples.
    """
    window_start, window_end = window_seconds(settings.fit_window)
    width = 2 * radius_seconds + 1
    second, pivot = F.col("second_no"), F.col("pivot")
    valid_df = (
        diffuse.where(in_time_window(WHOLE_DAY) & is_measured("diffuse"))
        .withColumn("second_no", second_of_day())
        .where(
            second.between(window_start - radius_seconds, window_end + radius_seconds)
        )
    )
    agg_exprs = {
        "n": "count(*)",
        "total": "sum(diffuse)",
        "squares": "sum(diffuse * diffuse)",
    }
    per_second_df = aggregate_in_lanes(valid_df, [*DAY_KEY, "second_no"], **agg_exprs)
    n_partitions = max(
        get_shuffle_partitions(valid_df),
        valid_df.count() // SAMPLES_PER_WINDOW_TASK + 1,
    )
    by_pivot = Window.partitionBy(*DAY_KEY, "bank", "pivot").rangeBetween(
        Window.unboundedPreceding, radius_seconds
    )
    forward_window = by_pivot.orderBy(second)
    backward_window = by_pivot.orderBy(second.desc())

    def sum_over_window(column: str) -> Column:
        forward_sum = F.expr(
            f"sum(if(second_no >= pivot, zeroifnull({column}), 0))"
        ).over(forward_window)
        return forward_sum + F.expr(
            f"sum(if(second_no < pivot, zeroifnull({column}), 0))"
        ).over(backward_window)

    window_sums_df = (
        per_second_df.repartition(n_partitions, *DAY_KEY, "bank")
        .withColumn(
            "pivot",
            F.explode(
                F.array(second - second % width, second - second % width + width)
            ),
        )
        .withColumns(
            {
                f"window_{name}_{lane}": sum_over_window(f"{name}_{lane}")
                for name in agg_exprs
                for lane in LANES
            }
        )
        .where(
            second.between(window_start, window_end)
            & (F.abs(second - pivot) <= radius_seconds)
        )
    )
    count = F.col("window_n")
    mean = F.col("window_total") / count
    variance = F.col("window_squares") / count - mean * mean
    stddev = F.when(
        variance > VARIANCE_RESOLUTION * mean * mean, F.sqrt(variance)
    ).otherwise(0.0)
    return (
        split_lanes(
            window_sums_df,
            [*DAY_KEY, "second_no"],
            ["n", "window_n", "window_total", "window_squares"],
        )
        .where(F.col("n") > 0)
        .select(
            *CHANNEL_KEY,
            "day_no",
            "second_no",
            count.alias("n"),
            mean.alias("moving_mean"),
            F.when((count >= MIN_WINDOW_SAMPLES) & (mean > 0), stddev / mean).alias(
                "moving_variability"
            ),
        )
    )


def direct_irradiance(
    diffuse: DataFrame,
    ratio: DataFrame,
    max_age_seconds: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily mean direct and total irradiance from each diffuse sample and its most recent ratio.

    This is an as-of join implemented as a union: both series are aggregated per second, and the ratio
    is forward-filled. A sample whose ratio is older than ``max_age_seconds`` is unmatched.
    """

    def aggregate_by_second(
        df: DataFrame, family: SampleFamily, **agg_exprs: str
    ) -> DataFrame:
        valid_df = screen(df, family, settings).where(is_measured(family.reading))
        return aggregate_in_lanes(
            valid_df.withColumn("second", second_of_day()),
            [*DAY_KEY, "second"],
            **agg_exprs,
        )

    cumulative_window = (
        Window.partitionBy(*DAY_KEY, "bank")
        .orderBy("second")
        .rangeBetween(Window.unboundedPreceding, 0)
    )

    def forward_fill(column: str) -> Column:
        age = F.col("second") - F.expr(f"max(if({column} IS NULL, NULL, second))").over(
            cumulative_window
        )
        return F.when(
            age <= max_age_seconds,
            F.last(column, ignorenulls=True).over(cumulative_window),
        )

    timeline_df = aggregate_by_second(
        diffuse, DIFFUSE, n="count(*)", diffuse="sum(diffuse)"
    ).unionByName(
        aggregate_by_second(ratio, RATIO, ratio="avg(ratio)"), allowMissingColumns=True
    )
    filled_df = timeline_df.withColumns(
        {f"ratio_{lane}": forward_fill(f"ratio_{lane}") for lane in LANES}
    )
    diffuse_seconds_df = filled_df.where(
        F.col("n_0").isNotNull()
    )  # Drop the ratio rows, which have null counts.
    is_matched = F.col("ratio").isNotNull()
    n_matched = F.sum(F.when(is_matched, F.col("n")).otherwise(0))
    direct_sum = F.sum(F.col("diffuse") * F.col("ratio"))
    return (
        split_lanes(diffuse_seconds_df, DAY_KEY, ["n", "diffuse", "ratio"])
        .where(F.col("n") > 0)
        .groupBy(CURVE_KEY)
        .agg(
            F.sum("n").alias("n"),
            n_matched.alias("n_matched"),
            F.try_divide(direct_sum, n_matched).alias("direct_mean"),
            F.try_divide(
                direct_sum + F.sum(F.when(is_matched, F.col("diffuse"))), n_matched
            ).alias("total_mean"),
        )
    )
