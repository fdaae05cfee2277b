"""Data quality flags for diffuse samples, encoded as a bitmask."""

from enum import IntFlag
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.clock import WHOLE_DAY, in_time_window
from noonarc.functions.values import is_measured
from noonarc.layout import CHANNEL_KEY, CURVE_KEY, SITE_KEY
from noonarc.operators.faults import OPEN_END
from noonarc.operators.joins import join_sparse_lookup
from noonarc.operators.sieves import split_duplicate_candidates
from noonarc.settings import DEFAULTS, Settings

UPLOADED_INSTANT = [*CURVE_KEY, "frac", "received_at"]


class QualityFlag(IntFlag):
    """Quality issues a sample can have. Test for a single flag with, for example, ``quality & QualityFlag.FROZEN``."""

    INVALID = 1  # The timestamp or reading is missing or invalid.
    UNSTEADY = 2  # The variability is too high or invalid.
    BAD_CLOCK = 4  # The logger's clock had reset or stalled.
    FROZEN = 8  # The sample is in a run of frozen readings.
    OFF_GAIN = 16  # The channel was in a gain fault period.
    ANOMALOUS = 32  # The instrument was in an alarm episode.
    REPORTED = 64  # A technician's fault report covers the sample.


class Findings(NamedTuple):
    """Fault intervals produced by other operators, each with an inclusive start and end."""

    frozen_runs: DataFrame
    gain_faults: DataFrame
    episodes: DataFrame
    reports: DataFrame


def flag_samples(
    diffuse: DataFrame,
    findings: Findings,
    min_stalled: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per sample with its flags as a ``quality`` bitmask. Overlapping findings set a flag only once.

    Day ranges are resolved to one row per curve, so the join never duplicates samples. Only curves with a finding
    are looked up, and only hours with duplicate timestamps are checked for a stalled clock.

    Args:
        min_stalled: Minimum number of readings, not all equal, with the same upload and timestamp to flag a stalled clock.
    """
    is_stalled = (F.count("*") >= min_stalled) & (F.min("diffuse") < F.max("diffuse"))
    duplicate_candidates, _ = split_duplicate_candidates(
        diffuse.where(in_time_window(WHOLE_DAY)), CURVE_KEY, min_stalled
    )
    timestamps = duplicate_candidates.groupBy(UPLOADED_INSTANT).agg(
        is_stalled.alias("stalled")
    )
    with_stalled = join_sparse_lookup(
        diffuse, timestamps.where("stalled"), UPLOADED_INSTANT, "left"
    )
    flag_conditions = {
        QualityFlag.INVALID: _is_false_or_null(
            in_time_window(WHOLE_DAY) & is_measured("diffuse")
        ),
        QualityFlag.UNSTEADY: _is_false_or_null(
            F.col("diffuse_var").between(0, settings.max_sample_var)
        ),
        QualityFlag.BAD_CLOCK: (F.col("day_no") < 1) | F.col("stalled"),
        QualityFlag.FROZEN: F.exists(
            "frozen", lambda run: F.col("frac").between(run.from_frac, run.to_frac)
        ),
    }
    quality = sum(
        (_flag_if(condition, flag) for flag, condition in flag_conditions.items()),
        F.zeroifnull("marks"),
    )
    curves = (
        _curve_flags(diffuse, findings)
        .where((F.col("marks") > 0) | F.isnotnull("frozen"))
        .drop("count")
    )
    flagged = join_sparse_lookup(with_stalled, curves, CURVE_KEY, "left")
    return flagged.select(
        *CHANNEL_KEY, "day_no", "frac", "diffuse", quality.alias("quality")
    )


def count_quality_flags(flagged: DataFrame) -> DataFrame:
    """Count samples per site and channel: in total (``n_samples``), with each flag, and with none (``n_clean``)."""
    quality = F.col("quality")
    flag_counts = (
        F.count_if(quality.bitwiseAND(flag.value) > 0).alias(f"n_{flag.name.lower()}")
        for flag in QualityFlag
    )
    clean_count = F.count_if(quality == 0).alias("n_clean")
    return flagged.groupBy(CHANNEL_KEY).agg(
        F.count("*").alias("n_samples"), *flag_counts, clean_count
    )


def _curve_flags(diffuse: DataFrame, findings: Findings) -> DataFrame:
    """Return each curve's sample ``count``, the flags shared by all its samples (``marks``) and its ``frozen`` runs."""
    reports = findings.reports.withColumn(
        "last_day_no", F.nvl("last_day_no", F.lit(OPEN_END))
    )
    channel_periods = {
        QualityFlag.OFF_GAIN: findings.gain_faults,
        QualityFlag.REPORTED: reports.where(F.isnotnull("channel")),
    }
    site_periods = {
        QualityFlag.ANOMALOUS: findings.episodes,
        QualityFlag.REPORTED: reports.where(F.isnull("channel")),
    }
    curves = diffuse.groupBy(CURVE_KEY).count().withColumn("marks", F.lit(0))
    runs = findings.frozen_runs.groupBy(CURVE_KEY).agg(
        F.collect_list(F.struct("from_frac", "to_frac")).alias("frozen")
    )
    return _add_period_flags(
        _add_period_flags(curves, SITE_KEY, site_periods), CHANNEL_KEY, channel_periods
    ).join(runs, CURVE_KEY, "left")


def _add_period_flags(
    curves: DataFrame, keys: list[str], periods_by_flag: dict[QualityFlag, DataFrame]
) -> DataFrame:
    """Set a flag in ``marks`` for each period that covers a curve, using a running maximum of the periods' end days."""
    timeline = curves
    flags = F.col("marks")
    running_window = Window.partitionBy(keys).orderBy("day_no")
    for flag, periods in periods_by_flag.items():
        by_start_day = periods.where(F.isnotnull("first_day_no")).groupBy(
            *keys, F.col("first_day_no").alias("day_no")
        )
        timeline = timeline.unionByName(
            by_start_day.agg(F.max("last_day_no").alias(flag.name)),
            allowMissingColumns=True,
        )
        flags = flags.bitwiseOR(
            _flag_if(F.max(flag.name).over(running_window) >= F.col("day_no"), flag)
        )
    return (
        timeline.withColumn("marks", flags)
        .where(F.isnotnull("count"))
        .select(curves.columns)
    )


def _flag_if(condition: Column, flag: QualityFlag) -> Column:
    return F.when(condition, flag.value).otherwise(0)


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
