"""Jobs that evaluate alternative baseline models and analyse their input features."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from noonarc.numerics.regression import least_squares
from noonarc.operators import (
    baselines,
    feature_stats,
    fleet,
    model_selection,
    pooled,
    pooled_models,
)
from noonarc.operators.features import daily_blocks
from noonarc.operators.incomplete_days import complete_levels, score_incomplete_days
from noonarc.operators.mixed_model import train_mixed
from noonarc.plans.inputs import feature_vectors, training_vectors
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.filesystem import require_paths_absent
from noonarc.sources.results import publish_table
from noonarc.sources.tables import read_samples
from noonarc.workspace import new_folder_path, resolve_output_folder

logger = logging.getLogger(__name__)

POOLING_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10_000.0)


def all_channel_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each of the six channels against its own baseline.

    Returns the rows of ``anomaly_scores`` once per ``channel``, predicting its amplitude from all other features.
    """
    return model_selection.score_every_channel(
        feature_vectors(spark, data_dir, settings), settings
    )


def rolling_baseline_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 31,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each day against a baseline trained on a trailing window, so seasonal drift is not mistaken for a fault.

    Returns one row per complete day with at least two complete days (``n_train``) in the preceding ``history_days``.
    The training range in ``settings`` is ignored.
    """
    return baselines.rolling_scores(
        feature_vectors(spark, data_dir, settings), history_days, settings
    )


def ridge_baseline_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score days against a ridge regression baseline, which stays stable with fewer training days than predictors.

    Covers the same days as ``anomaly_scores``. Training minimises the mean squared error plus ``penalty`` times the
    sum of squared standardised slopes.
    """
    vectors = feature_vectors(spark, data_dir, settings)
    return baselines.score_sites(
        vectors, settings, partial(least_squares, penalty=penalty)
    )


def fleet_baseline_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score days against a single fleet-wide baseline, which has more training days than parameters.

    Returns one row per test day for each site with at least one training day. All sites share the slopes, but each
    uses its own training means.
    """
    return fleet.fleet_scores(feature_vectors(spark, data_dir, settings), settings)


def partly_pooled_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = POOLING_PENALTIES,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score days against partially pooled baselines, with the pooling strength selected from the data.

    Covers the same days as ``fleet_baseline_scores``. Each site's deviations from the shared slopes are regularised
    with the maximum-likelihood value in ``penalties``; a larger penalty pools more. ``fleet_score`` and ``site_score``
    are the day's scores under the fleet-wide and per-site baselines. Writes the ``scores`` and ``metrics`` tables and
    logs the metrics: each model's RMSE over the test days scored by all three.
    """
    folder = resolve_output_folder(spark, output_dir, "pooled")
    require_paths_absent(spark, f"{folder}/scores", f"{folder}/metrics")
    vectors = feature_vectors(spark, data_dir, settings)
    scores = publish_table(
        pooled.pooled_scores(vectors, penalties, settings), f"{folder}/scores"
    )
    metrics = publish_table(pooled.held_out_rmse(scores), f"{folder}/metrics").first()
    logger.info(
        "RMSE over %d test days: %s partly pooled, %s for the fleet, %s for each site alone",
        *metrics,
    )
    return scores


def pooled_baseline_slopes(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = POOLING_PENALTIES,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the partially pooled baselines, and report each slope with its uncertainty.

    Returns one row per predictor and site with at least one training day, in the original feature units.
    ``stored_baseline_scores`` can use the ``models`` table to reproduce ``partly_pooled_scores`` without retraining.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'pooled')}/models"
    require_paths_absent(spark, folder)
    models = pooled_models.train_pooled(
        training_vectors(spark, data_dir, settings), penalties, settings
    )
    return pooled_models.slope_table(publish_table(models, folder), settings)


def studentised_day_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = POOLING_PENALTIES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each day's studentised residual, to distinguish a faulty channel from unusual predictor values.

    Covers the test days of ``partly_pooled_scores``, plus a leave-one-out prediction for each training day. A large
    ``z_score`` on a training day indicates a fault in the training range. Such a day also distorts its site's other
    scores, so investigate the largest first. High ``leverage`` means the day is far from the training data, so its
    squared residual is unreliable.
    """
    vectors = new_folder_path(feature_vectors(spark, data_dir, settings))
    return pooled_models.studentised_scores(
        vectors, pooled_models.train_pooled(vectors, penalties, settings)
    )


def mixed_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.02,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score days against a mixed model that learns the shrinkage and pooling strength for each predictor group.

    Returns the rows of ``studentised_day_scores``, using variance components estimated per group instead of a single
    penalty. Writes three tables: ``scores``, ``models`` for use with ``stored_baseline_scores``, and ``components``,
    which shows which groups are predictive and which vary between instruments.
    """
    folder = resolve_output_folder(spark, output_dir, "mixed")
    require_paths_absent(
        spark, *(f"{folder}/{name}" for name in ("components", "models", "scores"))
    )
    vectors = new_folder_path(feature_vectors(spark, data_dir, settings))
    mixed_fit = train_mixed(vectors, tolerance, settings)
    publish_table(mixed_fit.components, f"{folder}/components")
    models = publish_table(mixed_fit.models, f"{folder}/models")
    return publish_table(
        pooled_models.studentised_scores(vectors, models), f"{folder}/scores"
    )


def pooling_penalty_search(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = POOLING_PENALTIES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate the pooling penalty, holding out one training day across all sites in each fold.

    Returns one row per ``partly_pooled_scores`` penalty, with the RMSE over the held-out days. That job selects by
    likelihood, which ignores the correlation between sites caused by shared weather. Pass it only the penalty marked
    ``is_best`` here.
    """
    return pooled.validate_penalties(
        training_vectors(spark, data_dir, settings), penalties, settings
    )


def incomplete_day_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = 8,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score days with missing features, so that cloudy or sparsely sampled periods are still monitored.

    Writes a table with one row per incomplete test day that has the scored amplitude, for sites where at least two
    training days have that amplitude. ``prediction`` is computed from the day's other available features, using
    ``rank`` latent factors learned from the fleet's training days.
    """
    feature_blocks = daily_blocks(read_samples(spark, data_dir), settings)
    return publish_table(
        score_incomplete_days(feature_blocks, rank, settings),
        resolve_output_folder(spark, output_dir, "incomplete-days"),
    )


def completed_daily_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = 8,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Impute missing daily levels (amplitudes, mean ratios and mean sky variability), with error estimates.

    Writes a table with one row per level and day that has the scored amplitude, for the sites in
    ``incomplete_day_scores``. Each ``estimate`` is computed from the day's other levels, so comparing it with
    ``observed``, where available, measures imputation accuracy.
    """
    feature_blocks = daily_blocks(read_samples(spark, data_dir), settings)
    return publish_table(
        complete_levels(feature_blocks, rank, settings),
        resolve_output_folder(spark, output_dir, "completed-levels"),
    )


def feature_subspace_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each day by its PCA reconstruction error, to detect a fault in any feature.

    Returns one row per test day for each site with at least two training days. Reconstruction uses the leading
    principal components of the fleet's training days, and ``worst_feature`` is the feature with the largest error.
    """
    return fleet.subspace_scores(
        feature_vectors(spark, data_dir, settings), components, settings
    )


def training_range_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    first_days: Sequence[int] = (0, 15, 30, 45, 60, 75, 90),
    length_days: int = 31,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the held-out errors of candidate training ranges, to help select a fault-free one.

    Returns one row per site and range with at least two training days and one test day, giving the RMSE and median
    absolute error over the test days.
    """
    vectors = feature_vectors(spark, data_dir, settings)
    training_ranges = [
        (first_day, first_day + length_days - 1) for first_day in first_days
    ]
    return model_selection.held_out_errors_by_range(
        vectors, training_ranges, settings
    ).drop("last_day_no")


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each instrument's ridge penalty by leave-one-out cross-validation over its training days.

    Returns one row per penalty and site with at least three training days. ``best`` marks the lowest
    ``validation_rmse``.
    """
    return model_selection.validate_penalties(
        training_vectors(spark, data_dir, settings), penalties, settings
    )


def sparse_baseline_slopes(
    spark: SparkSession,
    data_dir: str,
    *,
    l1: float = 0.05,
    l2: float = 0.025,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select a sparse set of features for each instrument's baseline using an elastic net.

    Returns one row per predictor and site with at least three training days. ``slope`` is in standard deviations, and
    is 0 for features that were not selected.
    """
    return model_selection.sparse_slopes(
        training_vectors(spark, data_dir, settings), l1, l2, settings
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise feature correlations per instrument, to identify predictive and redundant features.

    Returns one row per feature pair and site with at least three complete days. The correlation is null if either
    feature is constant.
    """
    return feature_stats.correlate_features(feature_vectors(spark, data_dir, settings))


def feature_shift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift since training, to detect stale baselines.

    Returns one row per feature and site with both training and test days. ``shift`` is the change in the mean, in
    training standard deviations. ``n_outside`` counts the test days outside the range of values seen in training.
    """
    return feature_stats.measure_shift(
        feature_vectors(spark, data_dir, settings), settings
    )
