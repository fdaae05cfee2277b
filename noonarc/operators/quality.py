"""Data quality checks on the samples: screening counts, reading profiles and late arrivals."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.clock import WHOLE_DAY, arrival_day, in_time_window
from noonarc.functions.values import is_finite, is_measured
from noonarc.layout import (
    CHANNELS,
    CURVE_KEY,
    DAY_KEY,
    DIFFUSE,
    FAMILIES,
    MISSING_SENTINEL,
    RATIO,
    SKY,
    SampleFamily,
    Samples,
)
from noonarc.operators.curve_sums import basis_for, summarise_curves
from noonarc.operators.curves import fit_summed_curves
from noonarc.operators.daily import (
    has_min_coverage,
    moment_aggregates,
    family_aggregates,
)
from noonarc.operators.lanes import LANES, with_lanes
from noonarc.operators.screening import (
    summarise_families,
    family_keys,
    passes_screen,
    screen,
)
from noonarc.settings import DEFAULTS, Settings

SOURCE_KEY = ["family", "site_id"]
SERIES_KEY = [*SOURCE_KEY, "channel"]


def count_screened(samples: Samples, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each series' samples by the first screening rule they fail, if any. The four counts sum to ``n_rows``."""
    is_complete = F.expr(
        "day_no IS NOT NULL AND frac IS NOT NULL AND reading IS NOT NULL AND variability IS NOT NULL"
    )
    n_rows = F.count("*")
    n_complete = F.count_if(is_complete)
    n_midday = F.count_if(is_complete & F.col("midday"))
    n_kept = F.count_if("kept")

    def count_by_rule(series: DataFrame) -> DataFrame:
        return series.groupBy(SERIES_KEY).agg(
            n_rows.alias("n_rows"),
            (n_rows - n_complete).alias("n_missing"),
            (n_complete - n_midday).alias("n_outside"),
            (n_midday - n_kept).alias("n_unsteady"),
            n_kept.alias("n_kept"),
        )

    return summarise_families(samples, count_by_rule, settings)


def profile_readings(samples: Samples) -> DataFrame:
    """Profile each series: null, non-finite and sentinel counts, the range of valid readings, and duplicate timestamps.

    One scan feeds two grouping sets: by channel for the readings, and by timestamp with a channel bitmask for duplicates.
    """
    bank_key = [*SOURCE_KEY, "bank"]
    is_timed = F.col("is_timed")
    count_conditions = {
        "n_rows": F.lit(True),
        "n_null": F.col("reading").isNull(),
        "n_non_finite": ~is_finite("reading"),
        "n_marked": F.col("reading") == MISSING_SENTINEL,
        "n_timed": is_timed,
    }
    range_aggs = {"min_reading": F.min, "max_reading": F.max}
    valid_reading = F.when(is_measured("reading"), F.col("reading"))
    distinct_times_by_lane = F.max(F.when(F.isnull("channel"), F.col("seen"))).over(
        Window.partitionBy(bank_key)
    )

    def profile_series(series: DataFrame) -> DataFrame:
        return (
            with_lanes(series.withColumn("is_timed", in_time_window(WHOLE_DAY)))
            .groupingSets(
                [[*bank_key, "channel"], [*bank_key, "day_no", "frac"]],
                *bank_key,
                "channel",
                "day_no",
                "frac",
            )
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ),
                *(
                    agg_fn(valid_reading).alias(name)
                    for name, agg_fn in range_aggs.items()
                ),
                F.bit_or(F.when(is_timed, F.expr("shiftleft(1, int(lane))"))).alias(
                    "seen"
                ),
            )
            .groupBy(*bank_key, "channel")
            .agg(
                *(F.sum(name).alias(name) for name in count_conditions),
                *(agg_fn(name).alias(name) for name, agg_fn in range_aggs.items()),
                F.array(
                    *(F.count_if(F.getbit("seen", F.lit(lane)) == 1) for lane in LANES)
                ).alias("seen"),
            )
        )

    return (
        summarise_families(samples, profile_series)
        .withColumn(
            "n_repeats",
            F.col("n_timed") - distinct_times_by_lane[F.col("channel") - F.col("bank")],
        )
        .where(F.isnotnull("channel"))
        .drop("bank", "n_timed", "seen")
    )


def arrival_delays(samples: Samples) -> DataFrame:
    """Count samples by arrival delay in days for each family and site, with the cumulative share arrived."""

    def count_arrivals(series: DataFrame) -> DataFrame:
        dated = series.where(F.col("day_no").isNotNull())
        return dated.groupBy(
            *SOURCE_KEY, "day_no", (arrival_day() - F.col("day_no")).alias("delay_days")
        ).count()

    source_window = Window.partitionBy(SOURCE_KEY)
    cumulative_share = F.sum("n_rows").over(
        source_window.orderBy("delay_days")
    ) / F.sum("n_rows").over(source_window)
    return (
        summarise_families(samples, count_arrivals)
        .repartition(*SOURCE_KEY)
        .groupBy(*SOURCE_KEY, "delay_days")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_days"))
        .withColumn("share_arrived", cumulative_share)
    )


def diagnose_day_completeness(
    samples: Samples, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the available feature blocks and the first unmet requirement for each day in the calendar or samples.

    Samples that fail screening are aggregated as separate groups, so the same scan also shows which days have samples.
    """

    def check_blocks(family: SampleFamily, series: DataFrame) -> DataFrame:
        keys = [*CURVE_KEY, "kept"]
        is_kept = F.col("kept")
        is_valid = passes_screen(family, settings) & (
            F.col("channel").isin(*CHANNELS) if family.has_channel else True
        )
        dated = series.where(F.isnotnull("day_no"))
        flagged = dated.select(
            *family_keys(family),
            "day_no",
            "frac",
            family.reading,
            is_valid.alias("kept"),
        )
        if family == DIFFUSE:
            sums = summarise_curves(flagged, basis_for(settings), keys)
            sums = sums.withColumn("n", F.when(is_kept, F.col("n")).otherwise(0))
            daily = fit_summed_curves(sums, screen(series, family, settings), settings)
        else:
            moments = flagged.groupBy(keys).agg(*moment_aggregates(family.reading))
            daily = moments.select(
                *keys,
                *family_aggregates(
                    family, is_kept & has_min_coverage(family, settings)
                ),
            )
        is_usable = F.isnotnull(family.values[0])
        return daily.select(
            *DAY_KEY, F.lit(family.name).alias("family"), is_usable.alias("usable")
        )

    def count_usable(family: SampleFamily) -> Column:
        return F.count_if(F.col("usable") & (F.col("family") == family.name))

    calendar_days = calendar.where(F.isnotnull("day_no")).select(
        *DAY_KEY, F.lit(True).alias("listed")
    )
    day_flags = reduce(
        DataFrame.union, map(check_blocks, FAMILIES, samples)
    ).unionByName(calendar_days, allowMissingColumns=True)
    outcome = (
        F.when(~F.col("sampled"), "no_samples")
        .when(F.col("n_fits") < len(CHANNELS), "missing_fit")
        .when(F.col("n_ratios") < len(CHANNELS), "missing_ratio")
        .when(~F.col("has_sky"), "missing_sky")
        .otherwise("complete")
    )
    return (
        day_flags.groupBy(DAY_KEY)
        .agg(
            (F.count("family") > 0).alias("sampled"),
            (F.count("listed") > 0).alias("listed"),
            count_usable(DIFFUSE).alias("n_fits"),
            count_usable(RATIO).alias("n_ratios"),
            (count_usable(SKY) > 0).alias("has_sky"),
        )
        .withColumn("outcome", outcome)
        .drop("sampled")
    )


def sweep_ratio_limits(
    ratio: DataFrame,
    max_vars: Sequence[float],
    min_counts: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the ratio data retained fleet-wide for each combination of variability limit and minimum sample count.

    One scan counts every curve's samples under all limits at once, without duplicating samples per combination.
    """
    limits = sorted(set(map(float, max_vars)))
    grid_key = ["max_var", "min_samples"]
    exploded_min_counts = F.explode(
        F.lit(sorted(set(min_counts))).cast("ARRAY<BIGINT>")
    )
    counts_by_limit = (
        F.struct(
            F.lit(limit).alias("max_var"),
            F.count_if(F.col("ratio_var") <= limit).alias("n"),
        )
        for limit in limits
    )
    daily_counts = (
        screen(ratio, RATIO, replace(settings, max_sample_var=limits[-1]))
        .groupBy(CURVE_KEY)
        .agg(F.array(*counts_by_limit).alias("kept"))
        .select(*CURVE_KEY, F.inline("kept"))
        .withColumn("min_samples", exploded_min_counts)
        .where(F.col("n") >= F.col("min_samples"))
        .groupBy(*DAY_KEY, *grid_key)
        .agg(
            F.count("*").alias("n_channel_days"),
            F.sum("n").alias("n_samples"),
            (F.count_if(F.col("channel").isin(*CHANNELS)) == len(CHANNELS))
            .cast("long")
            .alias("n_full_days"),
        )
    )
    # Include the full grid so that a combination that retains no data still gets a row of zeros.
    param_grid = (
        ratio.sparkSession.tvf.explode(F.lit(limits))
        .select("col", exploded_min_counts)
        .toDF(*grid_key)
    )
    return (
        daily_counts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(grid_key)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_channel_days", "n_samples", "n_full_days")
            )
        )
    )
