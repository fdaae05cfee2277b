"""Mergeable sample summaries for computing daily features incrementally.

There is one fixed-size summary per site, day, family and channel, plus one with a null family that
holds the day's latest arrival time. A late-arriving sample can therefore update its day without
rereading the day's earlier samples.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.layout import (
    CHANNELS,
    CURVE_KEY,
    DAY_KEY,
    DIFFUSE,
    FAMILIES,
    RATIO,
    SKY,
    SampleFamily,
    Samples,
)
from noonarc.operators.curve_sums import (
    CURVE_SUMS_SCHEMA,
    basis_for,
    curve_sum_merge_aggregates,
    summarise_curves,
)
from noonarc.operators.curves import with_running_cosines
from noonarc.operators.daily import (
    has_min_coverage,
    moment_aggregates,
    family_aggregates,
)
from noonarc.operators.features import block_position, block_values, feature_vector
from noonarc.operators.screening import summarise_families, family_keys, passes_screen
from noonarc.operators.short_curves import local_frame, compute_local_sums
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import staged

SUMMARY_KEY = [*CURVE_KEY, "family"]
_SUMMARY_FIELDS = (
    "channel INT, family STRING, last_received TIMESTAMP_NTZ, mean DOUBLE, std DOUBLE, "
    f"{CURVE_SUMS_SCHEMA}, close_up ARRAY<DOUBLE>"
)
DAY_STATE_SCHEMA = (
    "site_id BIGINT, day_no BIGINT, last_received TIMESTAMP_NTZ, features ARRAY<DOUBLE>, "
    f"summaries ARRAY<STRUCT<{_SUMMARY_FIELDS}>>"
)


@contextmanager
def staged_summaries(
    samples: Samples,
    settings: Settings = DEFAULTS,
    also_by: Mapping[str, Column] | None = None,
) -> Iterator[DataFrame]:
    """Summarise the samples and stage the result for the duration of the ``with`` block.

    Samples that fail screening contribute only to ``last_received``. If a curve's screened samples span only minutes,
    an extra row holds their local sums in ``close_up``.

    Args:
        also_by: Extra grouping keys by name, to summarise several batches in one pass.
    """
    extra_names = list(also_by or {})
    extra_keys = [key.alias(name) for name, key in (also_by or {}).items()]

    def screen_series(family: SampleFamily, series: DataFrame) -> DataFrame:
        if family.has_channel:
            series = series.where(F.col("channel").between(CHANNELS[0], CHANNELS[-1]))
        screened = series.where(passes_screen(family, settings))
        return screened.select(
            *family_keys(family), "day_no", "frac", family.reading, *extra_keys
        )

    def summarise(family: SampleFamily, series: DataFrame) -> DataFrame:
        if family == DIFFUSE:
            return summarise_curves(
                screen_series(family, series),
                basis_for(settings),
                SUMMARY_KEY + extra_names,
            )
        return (
            screen_series(family, series)
            .groupBy(SUMMARY_KEY + extra_names)
            .agg(*moment_aggregates(family.reading))
        )

    def get_latest_arrivals(series: DataFrame) -> DataFrame:
        dated = series.where(F.col("day_no").isNotNull())
        return dated.groupBy(*DAY_KEY, *extra_keys).agg(
            F.max("received_at").alias("last_received")
        )

    parts = [
        *map(summarise, FAMILIES, samples),
        summarise_families(samples, get_latest_arrivals),
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    with staged(
        reduce(union_by_name, parts).sortWithinPartitions(*extra_names, "family")
    ) as summaries:
        frames = summaries.withColumn("frame", local_frame(settings))
        local_sums = compute_local_sums(
            screen_series(DIFFUSE, samples.diffuse), frames, SUMMARY_KEY + extra_names
        )
        with staged(local_sums.drop("n")) as staged_local_sums:
            yield union_by_name(summaries, staged_local_sums)


def update_day_state(
    previous_state: DataFrame, new_summaries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new summaries into each day's state and recompute its features.

    Args:
        previous_state: Rows of ``DAY_STATE_SCHEMA``, one per day.
        new_summaries: The output of ``staged_summaries`` for one batch.

    Returns:
        Rows of ``DAY_STATE_SCHEMA``. The ``features`` are null unless the day is complete.
    """
    combined = previous_state.select(*DAY_KEY, F.inline("summaries")).unionByName(
        new_summaries
    )
    summaries = (
        combined.repartition(*DAY_KEY)
        .groupBy(SUMMARY_KEY)
        .agg(
            F.max("last_received").alias("last_received"),
            *_moment_merge_aggregates(),
            *curve_sum_merge_aggregates(),
        )
    )
    summary_struct = F.struct(*StructType.fromDDL(_SUMMARY_FIELDS).names)
    return (
        _with_blocks(summaries, settings)
        .groupBy(DAY_KEY)
        .agg(
            F.max("last_received").alias("last_received"),
            feature_vector().alias("features"),
            F.collect_list(summary_struct).alias("summaries"),
        )
    )


def _moment_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge one or two rows produced by ``moment_aggregates``.

    Variances are combined using the difference between the two means (Chan, Golub and LeVeque, 1979), which
    avoids the precision loss of a raw sum of squares.
    """
    n = F.col("n")
    mean = F.col("mean")
    std = F.col("std")
    between_group_ss = (
        F.pow(F.max(mean) - F.min(mean), 2) * F.min(n) * (F.max(n) / F.sum(n))
    )
    return [
        (F.sum(n * mean) / F.sum(n)).alias("mean"),
        F.sqrt((F.sum(n * std * std) + between_group_ss) / F.sum(n)).alias("std"),
    ]


def _with_blocks(summaries: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``position`` and ``values`` of each summary's feature block."""
    stat_cols = (
        column
        for family in (RATIO, SKY)
        for column in family_aggregates(family, has_min_coverage(family, settings))
    )
    block_cols = {
        name: F.coalesce(
            *(
                F.when(F.col("family") == family.name, build_col(family))
                for family in FAMILIES
            )
        )
        for name, build_col in (("position", block_position), ("values", block_values))
    }
    return (
        with_running_cosines(summaries, settings)
        .select("*", *stat_cols)
        .withColumns(block_cols)
    )
