"""Jobs that track each channel's sensitivity against the instrument's other channels, nearby instruments and the sun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.operators import areas, faults, gains, photometry
from noonarc.plans.daily import daily_cosine_fit
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.tables import read_table


def channel_gain_daily(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each channel's daily amplitude relative to the instrument's other five channels.

    Six rows for each day on which every channel has a cosine fit. ``gain`` is the amplitude divided by the others'
    geometric mean. ``relative_gain`` is ``gain`` divided by the channel's median gain, and is normally near 1.
    """
    return gains.daily_gains(daily_cosine_fit(spark, data_dir, settings=settings))


def channel_gain_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each channel's long-term sensitivity drift, in percent per year.

    One row per site and channel with gains on at least five days. The trend is the median pairwise slope (Theil-Sen),
    which is robust to short faults.
    """
    return gains.gain_drift(daily_cosine_fit(spark, data_dir, settings=settings))


def gain_change_points(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.01,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each channel's history into constant-gain segments, whose change points mark faults and repairs.

    One row per segment, with its gain and the ``step_factor`` from the previous segment. A higher ``penalty`` gives
    fewer segments.
    """
    return gains.gain_segments(
        daily_cosine_fit(spark, data_dir, settings=settings), penalty
    )


def gain_fault_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = faults.MIN_FAULT_DAYS,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods of out-of-tolerance channel gain and their overlap with fault reports.

    One row per run of at least ``min_days`` days outside the gain tolerance, with its median ``own_gain``. A
    period with ``n_reported`` 0 is an unreported fault.
    """
    daily_gains_df = channel_gain_daily(spark, data_dir, settings=settings)
    reports_df = read_table(spark, data_dir, "fault_reports")
    return faults.find_gain_faults(
        daily_gains_df, reports_df, settings.gain_tolerance, min_days
    )


def fill_missing_amplitudes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute the missing amplitude from the other channels on days when exactly one is missing.

    One row per such day. The model is trained on the site's ``n_train`` days with all six channels, and the
    estimate is null with fewer than three training days.
    """
    return gains.estimate_missing_amplitudes(
        daily_cosine_fit(spark, data_dir, settings=settings)
    )


def fault_day_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_day: int = 70,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each channel's daily fault probability with a classifier trained on technicians' reports.

    Returns the rows of ``channel_gain_daily`` with a ``faulty`` label from the reports. Days after
    ``last_training_day`` are ``held_out`` for evaluating ``fault_probability``.
    """
    reports_df = read_table(spark, data_dir, "fault_reports")
    return faults.classify_days(
        channel_gain_daily(spark, data_dir, settings=settings),
        reports_df,
        last_training_day,
    )


def neighbour_amplitude_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each amplitude with other sites in its area to distinguish unusual weather from instrument faults.

    One row per cosine fit with a matching fit at other sites in the area. Each amplitude is normalised by its
    channel's median, and ``disagreement`` is that value divided by the median across those peers.
    """
    return areas.compare_with_neighbours(_area_amplitudes(spark, data_dir, settings))


def area_intercalibration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the calibration factors to divide readings by so that an area's instruments agree.

    One row per site and channel. Sites are comparable only if connected by overlapping days, directly or
    transitively. The factors of the ``n_linked`` sites in a connected component multiply to 1.
    """
    return areas.calibration_factors(_area_amplitudes(spark, data_dir, settings))


def _area_amplitudes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    fits_df = daily_cosine_fit(spark, data_dir, settings=settings)
    return areas.area_amplitudes(fits_df, read_table(spark, data_dir, "sites"))


def langley_calibration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each channel's absolute calibration by extrapolating each morning's direct beam to zero air mass.

    One row per site, day and channel with steady morning samples between 2 and 6 air masses. ``v0`` is the channel's
    extrapolated top-of-atmosphere reading. Only mornings whose ``status`` is ``ok`` are reliable.
    """
    return photometry.calibrate_mornings(
        _load_beam_with_geometry(spark, data_dir, settings)
    )


def calibration_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each channel's sensitivity drift from its Langley calibrations, in percent per year.

    Output has the same form as ``channel_gain_drift`` and requires at least five valid mornings. Unlike a cross-channel
    comparison, this detects losses that affect all channels equally, such as a soiled diffuser.
    """
    calibrations_df = langley_calibration(spark, data_dir, settings=settings).where(
        F.col("status") == "ok"
    )
    return gains.yearly_drift(calibrations_df.withColumn("log_gain", F.log("v0")))


def aerosol_optical_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_days: int = 7,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mid-day aerosol optical depth per wavelength, using Langley calibrations from nearby days.

    One row per site, day and channel from 1 to 5. Depths are null without a valid morning within ``radius_days``.
    The ``angstrom`` exponent, shared by all channels of a day, is high for small particles and low for large ones.
    """
    return photometry.aerosol_depths(
        _load_beam_with_geometry(spark, data_dir, settings), radius_days, settings
    )


def _load_beam_with_geometry(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    beam_df, setups_df = (
        read_table(spark, data_dir, name) for name in ("beam_samples", "site_setups")
    )
    return photometry.with_solar_geometry(beam_df, setups_df, settings)
