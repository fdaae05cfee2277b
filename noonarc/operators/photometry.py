"""Langley calibration and aerosol optical depth retrieval from direct-beam measurements.

By the Beer-Lambert law, ``log(beam) = log(v0) - optical_depth * air_mass``. On a clear morning only the air mass
changes, so a linear fit gives ``v0``, the top-of-atmosphere reading. Given ``v0``, any sample yields an optical depth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions import sun
from noonarc.functions.clock import WHOLE_DAY, in_time_window
from noonarc.functions.values import is_finite
from noonarc.layout import CHANNEL_KEY, CURVE_KEY, DAY_KEY, SITE_KEY
from noonarc.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from noonarc.operators.medians import SKETCH_ACCURACY, clamp_to_bounds, median_bounds
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.tables import prune_to_days
from noonarc.workspace import new_folder_path

MORNING_AIR_MASSES = (2, 6)
MIN_MORNING_SAMPLES, MIN_AIR_MASS_SPAN = 5, 2
MAX_STEADY_RMSE = 0.01
AEROSOL_CHANNELS = (1, 5)  # Channel 6 lies in a water vapour absorption band.
# Rayleigh optical depth at one micrometre, and its wavelength exponent.
RAYLEIGH_DEPTH, RAYLEIGH_EXPONENT = 0.0088, -4.05


def with_solar_geometry(
    beam_df: DataFrame, setups_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep low-variance, positive beam samples from sites with valid coordinates and add their solar geometry.

    Returns:
        The curve key, ``frac``, ``wavelength_nm``, ``air_mass``, ``is_morning``, and ``log_beam``, which is
        corrected for the Earth-Sun distance.
    """
    valid_setups_df = setups_df.where(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(utc_offset) <= 14"
    )
    is_low_variance = F.col("beam_var").between(0, settings.max_sample_var)
    valid_samples_df = beam_df.where(
        in_time_window(WHOLE_DAY) & is_low_variance & _is_positive(F.col("beam"))
    )
    wavelength = F.when(
        F.col("channel") > 0, F.get("wavelengths_nm", F.col("channel") - 1)
    )
    return join_lookup(valid_samples_df, valid_setups_df, SITE_KEY).select(
        *CURVE_KEY,
        "frac",
        F.when(_is_positive(wavelength), wavelength).alias("wavelength_nm"),
        sun.air_mass().alias("air_mass"),
        sun.is_morning().alias("is_morning"),
        (F.log("beam") - F.log(sun.eccentricity_correction())).alias("log_beam"),
    )


def calibrate_mornings(samples_df: DataFrame) -> DataFrame:
    """Fit a Langley regression for each channel and morning, using partial aggregation before the shuffle.

    ``status`` is ``too_few`` if the sample count or air mass span is too small, and the fitted values are then null.
    It is ``unsteady`` if the RMSE exceeds ``MAX_STEADY_RMSE``, for example under thin cloud or changing haze.
    """
    return (
        samples_df.where(_in_morning_window())
        .groupBy(*CURVE_KEY, "wavelength_nm")
        .agg(*_langley_aggregates())
    )


def smooth_calibrations(calibrations_df: DataFrame, radius_days: int) -> DataFrame:
    """Compute each channel's rolling median ``v0`` over the ``ok`` calibrations within ``radius_days`` of each day."""
    day_offset = F.explode(F.sequence(F.lit(-radius_days), F.lit(radius_days))).alias(
        "shift"
    )
    return (
        calibrations_df.where(F.col("status") == "ok")
        .select(*CURVE_KEY, "v0", day_offset)
        .groupBy(*CHANNEL_KEY, F.try_add("day_no", "shift").alias("day_no"))
        .agg(F.median("v0").alias("v0"))
    )


def aerosol_depths(
    samples_df: DataFrame,
    radius_days: int,
    settings: Settings = DEFAULTS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each channel's median midday optical depth, its aerosol component, and the daily ``angstrom`` exponent.

    Aerosol depth is the total depth minus the Rayleigh depth. The Angstrom exponent measures how fast it decreases
    with wavelength: about 0 for dust, and 2 for fine smoke.

    One scan calibrates the mornings and counts the midday samples, and a second computes their medians. Only curves
    with more than ``accuracy`` samples need an extra scan, to compute bounds on their medians.
    """
    is_sunlit = (F.col("air_mass") > 0) & (F.col("air_mass") <= MORNING_AIR_MASSES[1])
    is_midday = in_time_window(settings.fit_window) & is_sunlit
    samples_df = samples_df.where(F.col("channel").between(*AEROSOL_CHANNELS))
    curves_df = new_folder_path(
        samples_df.groupBy(CURVE_KEY).agg(
            *_langley_aggregates(), F.count_if(is_midday).alias("n_midday")
        )
    )
    midday_counts_df = curves_df.where("n_midday > 0").select(*CURVE_KEY, "n_midday")
    calibrations_df = midday_counts_df.join(
        smooth_calibrations(curves_df, radius_days), CURVE_KEY, "left"
    )

    midday_df = samples_df.where(is_midday)
    depth = (F.log("v0") - F.col("log_beam")) / F.col("air_mass")
    is_large = F.col("n_midday") > accuracy
    if not curves_df.where(is_large).isEmpty():
        large_curves_df = join_lookup(
            prune_to_days(midday_df, curves_df.where(is_large)),
            calibrations_df.where(is_large),
            CURVE_KEY,
        )
        bounds_df = median_bounds(
            large_curves_df.withColumn("depth", depth), CURVE_KEY, "depth", accuracy
        )
        calibrations_df = calibrations_df.join(bounds_df, CURVE_KEY, "left")
        depth = clamp_to_bounds(depth)
    calibrated_samples_df = join_lookup(
        midday_df,
        calibrations_df,
        CURVE_KEY,
        "left",
        max_broadcast_rows,
        size="n_midday",
    )

    rayleigh_depth = RAYLEIGH_DEPTH * F.pow(
        F.col("wavelength_nm") / 1000, RAYLEIGH_EXPONENT
    )
    day_window = Window.partitionBy(DAY_KEY)
    log_wavelength = F.when(F.col("aerosol_depth") > 0, F.log("wavelength_nm"))
    has_multiple_wavelengths = F.min(log_wavelength).over(day_window) < F.max(
        log_wavelength
    ).over(day_window)
    slope = F.regr_slope(F.log("aerosol_depth"), log_wavelength).over(day_window)
    return (
        calibrated_samples_df.withColumn("depth", depth)
        .groupBy(*CURVE_KEY, "wavelength_nm")
        .agg(
            F.count("*").alias("n"),
            F.max("v0").alias("v0"),
            F.median("depth").alias("total_depth"),
        )
        .withColumn("aerosol_depth", F.col("total_depth") - rayleigh_depth)
        .withColumn("angstrom", F.when(has_multiple_wavelengths, 0.0 - slope))
    )


def _in_morning_window() -> Column:
    return F.col("is_morning") & F.col("air_mass").between(*MORNING_AIR_MASSES)


def _langley_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``calibrate_mornings``. Samples outside the morning window are ignored."""
    air_mass, log_beam = (
        F.when(_in_morning_window(), F.col(name)) for name in ("air_mass", "log_beam")
    )
    slope = F.try_divide(F.covar_pop(log_beam, air_mass), F.var_pop(air_mass))
    rmse = F.sqrt(
        F.greatest(
            F.var_pop(log_beam) - slope * F.covar_pop(log_beam, air_mass), F.lit(0.0)
        )
    )
    fit_cols = {
        "v0": F.exp(F.avg(log_beam) - slope * F.avg(air_mass)),
        "optical_depth": 0.0 - slope,
        "rmse": rmse,
    }
    has_enough_data = (F.count(air_mass) >= MIN_MORNING_SAMPLES) & (
        F.max(air_mass) - F.min(air_mass) >= MIN_AIR_MASS_SPAN
    )
    return [
        F.count(air_mass).alias("n"),
        F.when(~has_enough_data, "too_few")
        .when(rmse > MAX_STEADY_RMSE, "unsteady")
        .otherwise("ok")
        .alias("status"),
        *(
            F.when(has_enough_data, column).alias(name)
            for name, column in fit_cols.items()
        ),
    ]


def _is_positive(value: Column) -> Column:
    return (value > 0) & is_finite(value)
