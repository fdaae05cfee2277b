"""Streaming metrics for cloud cover and for cloudy samples that the steadiness screen misses."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.clock import (
    WHOLE_DAY,
    second_of_day,
    slot_of_day,
    in_time_window,
)
from noonarc.functions.values import is_valid_variability
from noonarc.layout import (
    CURVE_KEY,
    DAY_KEY,
    DIFFUSE,
    SECONDS_PER_DAY,
    SKY,
    SKY_CHANNEL,
)
from noonarc.operators.screening import is_steady, screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.keyed_table import KeyedTable
from noonarc.streaming.job import (
    StreamJob,
    build_foreach_batch_writer,
    upsert_aggregates,
    store_changes,
)

QUARTERS_PER_DAY = 96
COUNT_KEY = [*CURVE_KEY, "is_sky"]
MATCH_SCHEMA = "site_id BIGINT, day_no BIGINT, channel INT, n_clear BIGINT, n_cloudy BIGINT, n_unmatched BIGINT"


def track_sky_windows(
    sky_df: DataFrame,
    folder: str,
    length_seconds: int,
    slide_seconds: int,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Track the clear-sky fraction and mean variability over sliding event-time windows within each day."""
    window = F.window(
        F.timestamp_seconds(second_of_day()),
        f"{length_seconds} seconds",
        f"{slide_seconds} seconds",
    )
    window_stats_df = (
        _filter_valid_sky(sky_df)
        .withColumn("from_second", F.unix_seconds(window["start"]))
        .where(F.col("from_second").between(0, SECONDS_PER_DAY - length_seconds))
        .groupBy(*DAY_KEY, "from_second")
        .agg(
            F.count("*").alias("n"),
            F.avg(is_steady(SKY, settings).cast("double")).alias("clear_share"),
            F.avg("variability").alias("mean_variability"),
        )
    )
    return upsert_aggregates(window_stats_df, folder, [*DAY_KEY, "from_second"])


def match_diffuse_to_sky(
    diffuse: DataFrame, sky: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Count each curve's steady samples by the sky condition in their 15-minute bucket.

    Either side may arrive first, with unbounded delay, so a stream-stream join would have to keep every
    sample in state. Instead, each stream keeps one aggregate per bucket, in one row per series and day,
    and each batch recomputes the matches for the affected days.
    """
    first_quarter, last_quarter = (
        math.floor(frac * QUARTERS_PER_DAY) for frac in settings.fit_window
    )

    def pivot_by_quarter(
        samples_df: DataFrame, keys: list[str], agg_template: str, output_col: str
    ) -> DataFrame:
        quarter_exprs = ", ".join(
            agg_template.format(quarter)
            for quarter in range(first_quarter, last_quarter + 1)
        )
        bucketed_df = samples_df.withColumn("quarter", slot_of_day(QUARTERS_PER_DAY))
        return bucketed_df.groupBy(keys).agg(
            F.expr(f"array({quarter_exprs})").alias(output_col)
        )

    counts_df = pivot_by_quarter(
        screen(diffuse, DIFFUSE, settings),
        CURVE_KEY,
        "count_if(quarter = {})",
        "counts",
    )
    peaks_df = pivot_by_quarter(
        _filter_valid_sky(sky),
        DAY_KEY,
        "max(if(quarter = {}, variability, NULL))",
        "peaks",
    )
    aggregates_df = counts_df.withColumn("is_sky", F.lit(False)).unionByName(
        peaks_df.withColumns({"is_sky": F.lit(True), "channel": F.lit(SKY_CHANNEL)}),
        allowMissingColumns=True,
    )
    aggregates_table = KeyedTable(
        sky.sparkSession, f"{folder}/tallies", aggregates_df.schema.toDDL(), COUNT_KEY
    )
    matches_table = KeyedTable(
        sky.sparkSession, f"{folder}/matches", MATCH_SCHEMA, CURVE_KEY
    )

    def write_batch(batch_id: int, updates_df: DataFrame) -> None:
        store_changes(aggregates_table, batch_id, updates_df)
        affected_days_df = aggregates_table.read_matching(
            aggregates_table.read_last_batch().select(DAY_KEY)
        )
        matches_table.upsert(batch_id, _count_matches(affected_days_df, settings))

    return StreamJob(
        [
            build_foreach_batch_writer(
                aggregates_df, f"{folder}/checkpoint", write_batch
            )
        ],
        matches_table.read,
    )


def _filter_valid_sky(sky_df: DataFrame) -> DataFrame:
    return sky_df.where(in_time_window(WHOLE_DAY) & is_valid_variability("variability"))


def _count_matches(aggregates_df: DataFrame, settings: Settings) -> DataFrame:
    def count_samples_where(predicate: Callable[[Column], Column]) -> Column:
        matched_counts = F.zip_with(
            "counts",
            "peaks",
            lambda count, peak: F.when(predicate(peak), count).otherwise(0),
        )
        return arrays.total(matched_counts).cast("long")

    day_peaks = F.first("peaks", ignorenulls=True).over(Window.partitionBy(DAY_KEY))
    return (
        aggregates_df.withColumn("peaks", F.coalesce(day_peaks, F.array()))
        .where(~F.col("is_sky"))
        .select(
            *CURVE_KEY,
            count_samples_where(lambda peak: peak < settings.max_sky_var).alias(
                "n_clear"
            ),
            count_samples_where(lambda peak: peak >= settings.max_sky_var).alias(
                "n_cloudy"
            ),
            count_samples_where(lambda peak: peak.isNull()).alias("n_unmatched"),
        )
    )
