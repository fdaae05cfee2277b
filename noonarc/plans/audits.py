"""Data quality audit jobs covering dropped, invalid and late-arriving data, as well as sky conditions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from noonarc.layout import DIFFUSE, RATIO, SKY
from noonarc.operators import clock_lag, quality, regimes, residuals, sketches, timeline
from noonarc.plans.daily import daily_cosine_fit
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.tables import read_samples, read_series, read_table


def screening_funnel(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the samples removed by each screening rule, per family, site and channel.

    A sample is counted under the first rule it fails: missing value, time outside the window, or unsteady
    sky. The rest are kept. Sky samples have channel 0.
    """
    return quality.count_screened(read_samples(spark, data_dir), settings)


def screening_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_vars: Sequence[float] = (0.02, 0.03, 0.05, 0.1, 0.2),
    min_counts: Sequence[int] = (50, 500, 1000, 1100),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report how much ratio data would be retained under other variability thresholds and minimum counts.

    One row per threshold and count combination, with fleet-wide counts of qualifying channel-days, their
    samples, and days on which all six channels qualify.
    """
    return quality.sweep_ratio_limits(
        read_series(spark, data_dir, RATIO), max_vars, min_counts, settings
    )


def approx_variability_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_percents: Sequence[int] = (50, 75, 90, 95, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the variability thresholds that would retain given percentages of the fleet's mid-day samples.

    One row per family, channel and percentage. Each ``cutoff`` is an observed variability, within 0.2% rank error.
    """
    return sketches.variability_cutoffs(
        read_samples(spark, data_dir), keep_percents, settings
    )


def dropped_day_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each day in the calendar or the samples is included in or dropped from the feature table.

    One row per site and day. ``outcome`` is either ``complete`` or the first failed check:
    ``no_samples``, ``missing_fit``, ``missing_ratio`` or ``missing_sky``.
    """
    calendar_df = read_table(spark, data_dir, "calendar_days")
    return quality.diagnose_day_completeness(
        read_samples(spark, data_dir), calendar_df, settings
    )


def sample_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series for nulls, non-finite readings, missing-value sentinels and duplicates.

    One row per family, site and channel, before any screening. The range covers valid measurements only, and
    ``n_repeats`` counts the samples beyond the first at each timestamp.
    """
    return quality.profile_readings(read_samples(spark, data_dir))


def approx_distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ratio samples per site, per day and overall.

    A null site or day marks a rollup row. ``n_rows`` is exact and includes re-sent samples. ``n_instants``
    excludes them and is accurate to within 5%.
    """
    return sketches.distinct_instants(read_series(spark, data_dir, RATIO))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instrument's arrival delays, to help decide how long to accept late data for a day.

    One row per family, site and delay in days. ``share_arrived`` is the cumulative fraction of samples received
    within that delay.
    """
    return quality.arrival_delays(read_samples(spark, data_dir))


def sampling_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    max_step_seconds: int = 900,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the mid-day logging outages that reduce daily coverage.

    One row per gap of more than ``max_step_seconds`` in the sky series, on days that have sky samples. A late
    start or an early end also counts as a gap.
    """
    return timeline.find_gaps(
        read_series(spark, data_dir, SKY), max_step_seconds, settings
    )


def clear_sky_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    min_seconds: int = 3600,
    max_step_seconds: int = 900,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find long, continuous mid-day periods of clear sky.

    One row per period of at least ``min_seconds``. A period ends at any cloudy sample or at a gap of
    more than ``max_step_seconds``.
    """
    return timeline.find_clear_spells(
        read_series(spark, data_dir, SKY), min_seconds, max_step_seconds, settings
    )


def stuck_sensor_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_instants: int = timeline.MIN_FROZEN_INSTANTS,
    min_span: float = timeline.MIN_FROZEN_SPAN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find runs of frozen diffuse readings, which screening treats as perfectly steady.

    One row per mid-day run of equal readings over at least ``min_instants`` timestamps and ``min_span`` of a day.
    """
    return timeline.find_frozen_runs(
        read_series(spark, data_dir, DIFFUSE), min_instants, min_span, settings
    )


def clock_fault_report(
    spark: SparkSession,
    data_dir: str,
    *,
    min_samples: int = timeline.MIN_STALLED_SAMPLES,
) -> DataFrame:
    """Report uploads in which a logger's clock restarted, or stalled and distorted that day's features.

    One row per family, site, channel, upload, day and ``fault``. A clock has ``restarted`` if samples are dated
    before day 1, and ``stalled`` if at least ``min_samples`` readings, not all equal, share a timestamp.
    """
    return timeline.find_clock_faults(read_samples(spark, data_dir), min_samples)


def series_clock_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag_seconds: int = 300,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the lag of each instrument's diffuse and ratio series behind its sky series by matching cloud events.

    One row per site and ``family``. Of ``n_cloudy`` distinct cloudy seconds, ``n_matched`` are also cloudy in the sky
    series ``lag_seconds`` earlier on the same day. The lag maximises ``n_matched``. Series with no match are omitted.
    """
    return clock_lag.clock_lags(
        read_samples(spark, data_dir), max_lag_seconds, settings
    )


def moving_diffuse_variability(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_seconds: int = 900,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute short-term variability from the diffuse readings to validate the reported values.

    One row per site, channel, day and sampled mid-day second, with the mean and coefficient of variation
    of the readings within ``radius_seconds``.
    """
    return timeline.moving_variability(
        read_series(spark, data_dir, DIFFUSE), radius_seconds, settings
    )


def fit_status_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the status and error of the daily cosine fits per site, per channel and fleet-wide.

    A null site or channel marks a rollup row. Each row has curve counts by status and the median
    amplitude-normalised RMSE.
    """
    return residuals.roll_up_fits(daily_cosine_fit(spark, data_dir, settings=settings))


def diurnal_residual_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate cosine fit residuals by time of day to reveal recurring shade or a tilted instrument.

    One row per site, channel and half-hour across all days, with the mean and root mean square of the residuals
    as a percentage of each day's amplitude.
    """
    diffuse = read_series(spark, data_dir, DIFFUSE)
    return residuals.residuals_by_half_hour(
        residuals.sample_residuals(diffuse, settings)
    )


def sky_regime_clusters(
    spark: SparkSession, data_dir: str, *, count: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster days by sky conditions to show which regimes pass screening.

    One row per site and day, with the fraction of clear mid-day samples and the mean and spread of the
    variability. ``regime`` is the k-means cluster of these three features, numbered from the least variable sky.
    """
    return regimes.cluster_regimes(
        regimes.sky_profiles(read_series(spark, data_dir, SKY), settings), count
    )
