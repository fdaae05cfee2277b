"""Daily statistics and fits, updated incrementally as samples arrive.

Uploads can be weeks late and none may be dropped, so these streams have no watermark. Their state is one
fixed-size row per day and series, regardless of the sampling rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import arrival_day
from noonarc.layout import CURVE_KEY, DAY_KEY, DIFFUSE, RATIO, SKY
from noonarc.operators.daily import (
    has_min_coverage,
    moment_aggregates,
    family_aggregates,
)
from noonarc.operators.screening import passes_screen, screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.streaming.curves import CurveStore
from noonarc.streaming.job import (
    StreamJob,
    append_rows,
    build_foreach_batch_writer,
    upsert_aggregates,
)


def track_ratio_days(
    ratio_df: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Track steady ratio statistics per day and channel, with a ``covered`` flag for minimum coverage."""
    daily_df = (
        screen(ratio_df, RATIO, settings)
        .groupBy(CURVE_KEY)
        .agg(*moment_aggregates(RATIO.reading))
    )
    stats_df = daily_df.select(
        *CURVE_KEY,
        "n",
        has_min_coverage(RATIO, settings).alias("covered"),
        *family_aggregates(RATIO),
    )
    return upsert_aggregates(stats_df, folder, CURVE_KEY)


def track_curves(
    diffuse_df: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Track each curve's cosine fit. Each batch refits the affected curves from their running sums."""
    store = CurveStore(diffuse_df.sparkSession, f"{folder}/table", settings)
    writer = build_foreach_batch_writer(
        screen(diffuse_df, DIFFUSE, settings), f"{folder}/checkpoint", store.add_batch
    )
    return StreamJob([writer], store.fits)


def close_sky_days(
    sky_df: DataFrame, folder: str, grace_days: int, settings: Settings = DEFAULTS
) -> StreamJob:
    """Track daily sky statistics, finalising them ``grace_days`` after each day and storing late samples separately.

    Lateness is based on each sample's ``received_at`` instead of a watermark, so replaying with different batch
    boundaries gives the same result. Late samples are written to the Parquet table ``late/table``.
    """
    screened_df = sky_df.where(passes_screen(SKY, settings))
    is_late = arrival_day() - grace_days > F.col("day_no")
    daily_df = (
        screened_df.groupBy(DAY_KEY)
        .agg(
            *moment_aggregates(F.when(~is_late, F.col(SKY.reading))),
            F.count_if(is_late).alias("n_late"),
        )
        .select(
            *DAY_KEY,
            F.col("n").alias("n_on_time"),
            "n_late",
            *family_aggregates(SKY, has_min_coverage(SKY, settings)),
        )
    )
    stats_job = upsert_aggregates(daily_df, f"{folder}/days", DAY_KEY)
    late_samples_job = append_rows(screened_df.where(is_late), f"{folder}/late")
    return StreamJob([*stats_job.writers, *late_samples_job.writers], stats_job.result)
