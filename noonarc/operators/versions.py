"""Deduplication of re-sent samples, keeping the latest version per sample key (site, channel and timestamp).

Versions are compared as structs, in which Spark orders null lowest and NaN highest. Taking the maximum struct
allows partial aggregation, so a hot key caused by a stalled clock is reduced before the shuffle.
The aggregation is sort-based, so it is applied only to hours that may contain duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import WHOLE_DAY, in_time_window
from noonarc.functions.values import is_measured
from noonarc.layout import CURVE_KEY, DAY_KEY, FAMILIES, RATIO, SampleFamily, Samples
from noonarc.operators.daily import summarise_readings
from noonarc.operators.lanes import aggregate_in_lanes, split_lanes
from noonarc.operators.sieves import split_duplicate_candidates
from noonarc.settings import DEFAULTS, Settings

INSTANT_KEY = ["site_id", "channel", "day_no", "frac"]

# Later arrivals take precedence. Stored samples have a null line_id, so incoming records win ties.
DIFFUSE_PRECEDENCE = ["received_at", "line_id", "diffuse", "diffuse_var"]
DIFFUSE_VERSION_SCHEMA = (
    "site_id BIGINT, channel INT, day_no BIGINT, frac DOUBLE, received_at TIMESTAMP_NTZ, line_id BIGINT, "
    "diffuse DOUBLE, diffuse_var DOUBLE, was_stored BOOLEAN"
)


def summarise_current_ratios(
    ratio: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily ratio statistics from each sample's latest version, excluding missing-value sentinels.

    Deduplication runs before screening, so an invalid correction never restores an older reading.
    """
    midday_df = ratio.where(in_time_window(settings.fit_window))
    latest_df = _deduplicate_by_precedence(
        midday_df, RATIO, ["received_at", "ratio", "ratio_var"]
    )
    valid_df = latest_df.where(
        is_measured("ratio") & F.col("ratio_var").between(0, settings.max_sample_var)
    )
    return summarise_readings(valid_df, RATIO, settings)


def corrected_samples(stored: Samples, incoming: Samples) -> Samples:
    """Upsert incoming samples into all three series, keeping each latest version only if it is a valid measurement.

    Versions are ranked as in ``get_latest_versions``. An invalid latest version does not fall back to an older one.
    """

    def upsert_series(
        family: SampleFamily, stored_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        precedence = [
            "received_at",
            "line_id",
            *dict.fromkeys([family.reading, family.variability]),
        ]
        versions_df = stored_df.unionByName(
            incoming_df, allowMissingColumns=True
        ).where(in_time_window(WHOLE_DAY))
        is_valid = is_measured(family.reading) & is_measured(family.variability)
        return (
            _deduplicate_by_precedence(versions_df, family, precedence)
            .where(is_valid)
            .select(stored_df.columns)
        )

    return Samples(*map(upsert_series, FAMILIES, stored, incoming))


def diffuse_versions(df: DataFrame) -> DataFrame:
    """Convert diffuse samples with a valid time to the version schema. Input without ``line_id`` counts as stored."""
    is_stored = "line_id" not in df.columns
    with_line_id_df = (
        df.withColumn("line_id", F.lit(None).cast("long")) if is_stored else df
    )
    return with_line_id_df.where(in_time_window(WHOLE_DAY)).select(
        *INSTANT_KEY, *DIFFUSE_PRECEDENCE, F.lit(is_stored).alias("was_stored")
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version per sample key. Merging is order-independent and idempotent."""
    return (
        versions_df.groupBy(INSTANT_KEY)
        .agg(
            F.max(F.struct(*DIFFUSE_PRECEDENCE)).alias("winner"),
            F.max("was_stored").alias("was_stored"),
        )
        .select(*INSTANT_KEY, "winner.*", "was_stored")
    )


def drop_superseded_versions(versions_df: DataFrame) -> DataFrame:
    """Deduplicate a mostly unique series like ``get_latest_versions``, shuffling only the duplicate candidates."""
    candidates_df, unique_df = split_duplicate_candidates(versions_df, CURVE_KEY)
    return get_latest_versions(candidates_df).unionByName(unique_df)


def with_origin(latest_df: DataFrame) -> DataFrame:
    """Label each latest reading as ``stored``, or as ``updated`` or ``inserted`` by an incoming record."""
    origin = (
        F.when(F.col("line_id").isNull(), "stored")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest_df.select(
        *INSTANT_KEY, "diffuse_var", "diffuse", origin.alias("origin")
    )


def _deduplicate_by_precedence(
    versions_df: DataFrame, family: SampleFamily, precedence: list[str]
) -> DataFrame:
    """Keep each sample's highest version by ``precedence``, returning only the key and ``precedence`` columns."""
    keys = CURVE_KEY if family.has_channel else DAY_KEY
    timestamp_keys = [*DAY_KEY, "frac"]
    candidates_df, unique_df = split_duplicate_candidates(
        versions_df.select(*keys, "frac", *precedence), keys
    )
    latest_expr = f"max(struct({', '.join(precedence)}))"
    # Rebalance by day: grouping by timestamp spreads a day across all partitions, and each would emit partial sums for it.
    if family.has_channel:
        lanes_df = aggregate_in_lanes(
            candidates_df, timestamp_keys, winner=latest_expr
        ).hint("rebalance", *DAY_KEY)
        deduplicated_df = split_lanes(lanes_df, timestamp_keys, ["winner"]).where(
            F.isnotnull("winner")
        )
    else:
        deduplicated_df = (
            candidates_df.groupBy(timestamp_keys)
            .agg(F.expr(latest_expr).alias("winner"))
            .hint("rebalance", *DAY_KEY)
        )
    return deduplicated_df.select(*keys, "frac", "winner.*").unionByName(unique_df)
