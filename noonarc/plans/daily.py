"""Daily aggregation jobs: sample filtering, cosine fits, summary statistics and the feature table."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.functions.clock import day_rank
from noonarc.layout import CURVE_KEY, DAY_KEY, DIFFUSE, RATIO, SITE_KEY, SKY
from noonarc.numerics.huber import MAX_STEPS
from noonarc.operators import curves, features, intervals
from noonarc.operators.daily import summarise_steady_days
from noonarc.operators.residuals import sample_residuals
from noonarc.operators.robust import fit_robust_curves
from noonarc.operators.screening import screen
from noonarc.operators.sketches import ratio_quartiles
from noonarc.operators.timeline import direct_irradiance
from noonarc.operators.versions import summarise_current_ratios
from noonarc.plans.inputs import feature_vectors
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.tables import read_samples, read_series
from noonarc.workspace import new_folder_path


def screen_sunny_diffuse(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the diffuse samples taken around midday under stable sky conditions.

    Each sample is filtered independently on its time and variability. Any non-null reading is accepted.
    """
    return screen(read_series(spark, data_dir, DIFFUSE), DIFFUSE, settings)


def screen_stable_ratio(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the direct-to-diffuse ratio samples taken around midday under stable sky conditions.

    Applies the same filter as ``screen_sunny_diffuse``.
    """
    return screen(read_series(spark, data_dir, RATIO), RATIO, settings)


def screen_clear_sky(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sky variability samples taken around midday under a clear sky.

    A sample exactly at the threshold counts as cloudy.
    """
    return screen(read_series(spark, data_dir, SKY), SKY, settings)


def daily_diffuse_series(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect each channel's screened samples into one sorted curve per day, for plotting or export.

    Returns one row per site, channel and day, with the parallel arrays ``fracs`` and ``readings``. ``day_rank`` numbers
    a channel's days from 1. Each curve must fit in a task's memory; ``daily_diffuse_parts`` has no such limit.
    """
    return curves.collect_ranked_curves(
        screen_sunny_diffuse(spark, data_dir, settings=settings)
    )


def daily_diffuse_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    slices_per_day: int = 24,
    max_samples: int = 10_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the daily curves into bounded chunks, for sampling rates too high to fit a whole day in one row.

    Returns one row per site, channel, day, ``time_slice`` and ``part``. Concatenating a curve's chunks in that order
    reproduces its arrays in ``daily_diffuse_series``.
    """
    return curves.split_curves(
        screen_sunny_diffuse(spark, data_dir, settings=settings),
        slices_per_day,
        max_samples,
    )


def daily_cosine_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    negative_branch: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a least-squares cosine to each channel's daily diffuse irradiance and report the fit status.

    Returns one row per site, day and channel with screened samples. ``amplitude``, ``omega``, ``phase`` and
    ``fit_error`` are null unless ``status`` is ``ok``. The failure statuses are ``too_few``, ``non_finite``,
    ``singular`` and ``not_converged``.

    Args:
        negative_branch: Express the same curves with a negative amplitude and a phase half a period earlier.
    """
    fits = curves.fit_daily_curves(read_series(spark, data_dir, DIFFUSE), settings)
    return curves.to_negative_amplitude(fits) if negative_branch else fits


def daily_amplitude_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = 0.9,
    replicates: int = 199,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate a confidence interval for each daily amplitude, to separate real deviations from uncertain fits.

    Returns one row per ``daily_cosine_fit`` cosine fitted on at least ten timestamps, with the amplitude's
    ``std_error`` and the interval's ``lower`` and ``upper`` bounds. These come from resampling the timestamps, which
    assumes independent noise but not normality or constant variance.
    """
    return intervals.amplitude_intervals(
        read_series(spark, data_dir, DIFFUSE), confidence, replicates, settings
    )


def robust_cosine_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    max_steps: int = MAX_STEPS,
    show_convergence: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the daily cosines with Huber loss to limit the influence of spikes and frozen readings.

    Returns one row per curve that has a least-squares fit. Residuals beyond 1% of the curve's typical reading are
    penalised linearly rather than quadratically; ``loss`` is the minimised total. Emits a ``RuntimeWarning`` if any
    fit has not converged after ``max_steps``.

    Args:
        show_convergence: Include the ``converged`` column, which shows whether each fit converged.
    """
    fits = new_folder_path(
        fit_robust_curves(
            read_series(spark, data_dir, DIFFUSE), settings, max_steps=max_steps
        )
    )
    if unconverged_count := fits.where("NOT converged").count():
        warnings.warn(
            f"{unconverged_count} fits were still improving after {max_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return fits if show_convergence else fits.drop("converged")


def shared_shape_fit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly fit each day's channels with one frequency and phase, since they share the same solar geometry.

    Returns six rows for each day on which every channel has an individual cosine fit. Only the amplitudes differ, and
    each channel's ``fit_error`` shows the effect of the constraint on its fit.
    """
    return curves.fit_shared_shapes(read_series(spark, data_dir, DIFFUSE), settings)


def sample_fit_residuals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the residuals of each daily cosine fit at its screened samples.

    Returns one row per sample of a fitted curve. ``residual`` is the ``fitted`` value minus the reading.
    """
    residuals = sample_residuals(read_series(spark, data_dir, DIFFUSE), settings)
    return residuals.select(*CURVE_KEY, "frac", "diffuse", "fitted", "residual")


def ratio_daily_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the stable direct-to-diffuse ratios for each day and channel with enough samples.

    Returns the mean and population standard deviation. Both are null if any ratio is NaN or infinite.
    """
    return summarise_steady_days(read_series(spark, data_dir, RATIO), RATIO, settings)


def cleaned_ratio_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily ratio statistics after deduplicating re-sent samples and dropping missing values.

    Like ``ratio_daily_summary``, but uses only the latest version for each timestamp, and only if that version
    is a valid, stable measurement.
    """
    return summarise_current_ratios(read_series(spark, data_dir, RATIO), settings)


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate daily ratio quartiles, which are robust to spikes and missing-value sentinels.

    Returns one row per day and channel with enough samples. Each quartile is an observed ratio, with a rank error of
    at most 1%.
    """
    return ratio_quartiles(read_series(spark, data_dir, RATIO), settings)


def sky_daily_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sky variability for each day with enough clear midday samples.

    Returns the mean and population standard deviation of the clear samples only.
    """
    return summarise_steady_days(read_series(spark, data_dir, SKY), SKY, settings)


def direct_beam_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_seconds: int = 60,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily direct and total irradiance with an as-of join of each diffuse sample to the latest prior ratio.

    Returns one row per site, day and channel. Direct irradiance is diffuse times ratio, and total is direct plus
    diffuse. The means cover the ``n_matched`` samples that have a ratio within ``max_age_seconds``.
    """
    samples = read_samples(spark, data_dir)
    return direct_irradiance(samples.diffuse, samples.ratio, max_age_seconds, settings)


def daily_feature_table(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the wide feature table for days that have all 38 features.

    Returns one row per site and complete day: four cosine features per channel, two ratio features per channel, and
    two sky features.
    """
    return features.wide_features(feature_vectors(spark, data_dir, settings))


def daily_features_long(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all available daily features in long format, including those of incomplete days.

    ``feature_no`` is the feature's 1-based position among the features of ``daily_feature_table``.
    """
    return features.long_features(
        features.daily_blocks(read_samples(spark, data_dir), settings)
    )


def labelled_day_vectors(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each complete day with its rank, train/test split, label and predictors.

    ``predictors`` holds every feature except the label, in the standard order, for use with other models.
    """
    split_name = F.when(features.is_training_day(settings), "train").otherwise("test")
    return features.label_days(
        feature_vectors(spark, data_dir, settings), settings.label_channel
    ).select(
        *DAY_KEY,
        day_rank(SITE_KEY).alias("day_rank"),
        split_name.alias("split_name"),
        "label",
        "predictors",
    )
