"""Streaming jobs that process all files currently available in the data folder and then stop.

Rerunning a job with the same ``output_dir`` resumes it and processes only new files. To run one continuously,
build it from ``noonarc.streaming`` and call ``start``. Results are independent of file order,
micro-batch boundaries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from noonarc.layout import DIFFUSE, RATIO, SITE_KEY, SKY
from noonarc.operators.baselines import MODEL_SCHEMA, train_site_baselines, site_models
from noonarc.plans.inputs import training_vectors
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.keyed_table import KeyedTable
from noonarc.sources.tables import stream_samples, stream_table
from noonarc.streaming import cloud, daily, ingest, scores, settling, silence
from noonarc.workspace import resolve_resumable_folder


def stream_line_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into four typed tables and a quarantine table, with exactly-once semantics.

    Returns one row per site and file family, computed from the stored tables: the counts of loaded lines,
    quarantined lines, and distinct days among the loaded lines.
    """
    folder = resolve_resumable_folder(spark, output_dir, "ingest")
    return ingest.ingest_lines(
        stream_table(spark, data_dir, "raw_lines"), folder
    ).catch_up()


def stream_distinct_samples(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store sky samples, so that re-sent samples do not inflate a day's coverage.

    Returns one row per distinct site, time and variability, so conflicting values for the same timestamp are all
    kept. Samples without a valid time are dropped.
    """
    folder = resolve_resumable_folder(spark, output_dir, "distinct-sky")
    return ingest.deduplicate_sky(
        stream_table(spark, data_dir, SKY.table), folder
    ).catch_up()


def stream_ratio_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the daily ratio statistics, and report which days meet the coverage threshold.

    Like ``ratio_daily_summary``, but a day appears as soon as it has one stable sample. ``covered`` becomes true
    once it has enough of them.
    """
    folder = resolve_resumable_folder(spark, output_dir, "ratio-days", settings)
    return daily.track_ratio_days(
        stream_table(spark, data_dir, RATIO.table), folder, settings
    ).catch_up()


def stream_settled_ratio_days(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: int = 2,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Finalise each day's ratio statistics and evict its state, so that state stays bounded in a long-running stream.

    Returns one row per finalised day and channel. Each stable sample counts as on time, late, or early if it arrived
    before its own day, in which case that day is emitted immediately. ``ratio_mean`` and ``ratio_std`` use the on-time
    samples, while ``revised_mean`` and ``revised_std`` use all samples. Each pair is null if it has no samples or any
    of them is non-finite.
    """
    folder = resolve_resumable_folder(
        spark, output_dir, "settled-ratio", grace_days, settings, settling.SITE_SHARDS
    )
    ratio_stream = stream_table(spark, data_dir, RATIO.table)
    return settling.finalize_ratio_days(
        ratio_stream, folder, grace_days, settings
    ).catch_up()


def stream_silent_instruments(
    spark: SparkSession,
    data_dir: str,
    *,
    max_silent_hours: float = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise one live alarm per outage when an instrument sends no data for more than ``max_silent_hours``.

    Returns one row per outage between consecutive arrivals of a site's samples of any family. An ongoing outage is
    measured up to the fleet's latest arrival and has a null ``resumed_at``. Later rows close, correct or retract an
    alarm.
    """
    folder = resolve_resumable_folder(
        spark, output_dir, "silences", float(max_silent_hours)
    )
    return silence.monitor_outages(
        stream_samples(spark, data_dir), folder, max_silent_hours
    ).catch_up()


def stream_cosine_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit each day's cosine as its samples arrive, including late and duplicate samples.

    The output matches ``daily_cosine_fit`` on the samples received so far, so a fit's status can change to or from
    ``ok``.
    """
    folder = resolve_resumable_folder(spark, output_dir, "curve-store", settings)
    return daily.track_curves(
        stream_table(spark, data_dir, DIFFUSE.table), folder, settings
    ).catch_up()


def stream_sky_day_closing(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: int = 2,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Finalise each day's sky summary after a grace period, so that published statistics stop changing.

    Returns one row per site and day, with counts of on-time and late clear samples. The mean and standard deviation
    use the on-time samples, and are null if there are too few. Late samples are written to ``late/table``.
    """
    folder = resolve_resumable_folder(
        spark, output_dir, "sky-days", grace_days, settings
    )
    return daily.close_sky_days(
        stream_table(spark, data_dir, SKY.table), folder, grace_days, settings
    ).catch_up()


def stream_sky_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length_seconds: int = 3600,
    slide_seconds: int = 1800,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track cloudiness per instrument over sliding event-time windows.

    Returns one row per site, day and non-empty window, keyed by the window's start second, with the sample count,
    clear fraction and mean variability. Windows never span midnight.
    """
    folder = resolve_resumable_folder(
        spark, output_dir, "sky-windows", length_seconds, slide_seconds, settings
    )
    sky_stream = stream_table(spark, data_dir, SKY.table)
    return cloud.track_sky_windows(
        sky_stream, folder, length_seconds, slide_seconds, settings
    ).catch_up()


def stream_diffuse_sky_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the diffuse samples that pass the stability filter while the sky samples indicate cloud.

    Returns one row per site, day and channel. Each stable sample counts as cloudy if any sky sample in its
    15-minute window is cloudy, as clear if all are clear, and as unmatched if there are none.
    """
    folder = resolve_resumable_folder(spark, output_dir, "sky-match", settings)
    diffuse_stream, sky_stream = (
        stream_table(spark, data_dir, family.table) for family in (DIFFUSE, SKY)
    )
    return cloud.match_diffuse_to_sky(
        diffuse_stream, sky_stream, folder, settings
    ).catch_up()


def stream_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score days as soon as they are complete, against baselines trained and saved on the first run.

    Returns the same rows as ``anomaly_scores``. Later samples update a score, or retract it if they invalidate
    the day, but never change a baseline.
    """
    folder = resolve_resumable_folder(spark, output_dir, "live-score-store", settings)
    models = KeyedTable(spark, f"{folder}/models", MODEL_SCHEMA, SITE_KEY)
    if models.last_batch() < 0:
        models.upsert(
            0,
            site_models(
                train_site_baselines(
                    training_vectors(spark, data_dir, settings), settings
                )
            ),
        )
    return scores.score_arriving_days(
        stream_samples(spark, data_dir), models.read(), folder, settings
    ).catch_up()
