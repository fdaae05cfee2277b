"""Goodness of fit of the daily cosines: per sample, by time of day, and across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import slot_of_day
from noonarc.functions.cosine import cosine_value
from noonarc.layout import CHANNEL_KEY, CURVE_KEY, DIFFUSE
from noonarc.operators.curves import STATUSES, fit_daily_curves, filter_fitted_curves
from noonarc.operators.joins import join_lookup
from noonarc.operators.medians import clamp_to_median_bounds
from noonarc.operators.screening import screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

HALF_HOURS_PER_DAY = 48


def sample_residuals(diffuse: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the screened samples of each fitted curve with its parameters, ``fitted`` and ``residual``."""
    fits = fit_daily_curves(diffuse, settings).drop("fit_error")
    screened = screen(diffuse, DIFFUSE, settings).select(*CURVE_KEY, "frac", "diffuse")
    return (
        filter_fitted_curves(join_lookup(screened, fits, CURVE_KEY, size="n"))
        .drop("n", "status")
        .withColumn("fitted", cosine_value())
        .withColumn("residual", F.col("fitted") - F.col("diffuse"))
    )


def residuals_by_half_hour(residuals: DataFrame) -> DataFrame:
    """Aggregate each channel's ``sample_residuals`` by half hour, as a percentage of each day's amplitude."""
    residual_pct = 100 * F.col("residual") / F.col("amplitude")
    daily_sums = residuals.groupBy(
        *CURVE_KEY, slot_of_day(HALF_HOURS_PER_DAY).alias("half_hour")
    ).agg(
        F.count("*").alias("n"),
        F.sum(residual_pct).alias("total"),
        F.sum(residual_pct * residual_pct).alias("squares"),
    )
    return daily_sums.groupBy(*CHANNEL_KEY, "half_hour").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_days"),
        (F.sum("total") / F.sum("n")).alias("mean_percent"),
        F.sqrt(F.sum("squares") / F.sum("n")).alias("rms_percent"),
    )


def roll_up_fits(fits: DataFrame) -> DataFrame:
    """Compute status counts and the median relative RMSE per site and channel, per site, per channel and overall.

    A null ``site_id`` or ``channel`` marks a total over that dimension. Every median is taken over individual curves.
    """
    relative_rmse = F.col("fit_error") * F.sqrt("n") / F.col("amplitude")
    exploded_fits = (
        new_folder_path(
            fits.select(*CHANNEL_KEY, "status", relative_rmse.alias("relative_rmse"))
        )
        .withColumn("site_id", F.explode(F.array("site_id", F.lit(None))))
        .withColumn("channel", F.explode(F.array("channel", F.lit(None))))
    )
    return (
        clamp_to_median_bounds(exploded_fits, CHANNEL_KEY, "relative_rmse")
        .groupBy(CHANNEL_KEY)
        .agg(
            F.count("*").alias("n_curves"),
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ),
            F.median("relative_rmse").alias("median_relative_rmse"),
        )
    )
