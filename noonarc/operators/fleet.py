"""Pooled models trained on all instruments, with each instrument centred on its own training mean.

The pooled training matrix has a row per site and day, so it is never collected to the driver. Tasks reduce it to a
small factor (see ``factors``) with the same singular values and right singular vectors, to which the models are fitted.
The ``pyspark.ml`` estimators would square the condition number, and would not specify which solution is
returned when a small fleet leaves the fit underdetermined.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import as_vector, batch_udf
from noonarc.functions.values import has_variation
from noonarc.layout import DAY_KEY, FEATURE_NAMES, SITE_KEY, label_index
from noonarc.numerics.regression import least_squares, scaling_factors
from noonarc.operators.baselines import (
    MIN_TRAINING_DAYS,
    SCORE_COLUMNS,
    with_prediction,
)
from noonarc.operators.factors import merge_factors
from noonarc.operators.features import is_training_day
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

WIDTH = len(FEATURE_NAMES)
MIN_COMPONENT_VARIANCE = 1e-9


def fleet_scores(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score test days using a regression with fleet-wide slopes and a per-site intercept."""
    centred = new_folder_path(centre_on_training(days, 1, settings))
    label_idx = label_index(settings.label_channel)
    slopes = shared_slopes(
        compute_pooled_factor(centred.where(is_training_day(settings)))[0], label_idx
    )
    labelled = centred.where(~is_training_day(settings)).withColumn(
        "label", F.col("features")[label_idx]
    )
    return with_prediction(labelled, prediction(F.lit(slopes), label_idx)).select(
        *DAY_KEY, *SCORE_COLUMNS
    )


def shared_slopes(factor: np.ndarray, label_idx: int) -> np.ndarray:
    """Fit least-squares slopes of the label on all other features, in their original units. The label's slope is 0."""
    scaling = scaling_factors(np.linalg.norm(factor, axis=0))
    scaling[label_idx] = 0
    return least_squares(factor * scaling, factor[:, label_idx]) * scaling


def prediction(slopes: Column, label_idx: int) -> Column:
    """Predict the label from ``slopes`` for a row returned by ``centre_on_training``."""
    return F.col("means")[label_idx] + arrays.total(
        arrays.elementwise_product("centred", slopes)
    )


def subspace_scores(
    days: DataFrame, n_components: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score test days by their reconstruction error under the fleet's leading principal components."""
    centred = new_folder_path(
        centre_on_training(days, MIN_TRAINING_DAYS, settings).select(
            *DAY_KEY, "centred"
        )
    )
    factor, scaling = compute_pooled_factor(centred.where(is_training_day(settings)))
    _, singular_values, components = np.linalg.svd(
        factor * scaling, full_matrices=False
    )
    subspace = components[singular_values**2 > MIN_COMPONENT_VARIANCE][:n_components]

    @batch_udf("error DOUBLE, worst INT")
    def compute_reconstruction_error(features: np.ndarray) -> tuple:
        scaled = features.reshape(-1, WIDTH) * scaling
        squared_errors = (scaled - scaled @ subspace.T @ subspace) ** 2
        return squared_errors.sum(axis=1), squared_errors.argmax(axis=1)

    return (
        centred.where(~is_training_day(settings))
        .withColumn("miss", compute_reconstruction_error("centred"))
        .select(
            *DAY_KEY,
            F.col("miss.error").alias("reconstruction_error"),
            arrays.name_at(FEATURE_NAMES, "miss.worst").alias("worst_feature"),
        )
    )


def centre_on_training(days: DataFrame, min_days: int, settings: Settings) -> DataFrame:
    """Add ``n_train``, training ``means`` and ``centred`` features for sites with at least ``min_days`` training days."""

    def subtract_mean(value: Column, mean: Column) -> Column:
        """Centre a value, returning exactly 0 for a constant feature so that scaling cannot amplify rounding error."""
        return F.when(
            has_variation(F.least(value, mean), F.greatest(value, mean)), value - mean
        ).otherwise(0.0)

    return (
        days.withColumn("trained", F.when(is_training_day(settings), F.col("features")))
        .groupBy(SITE_KEY)
        .agg(
            F.count("trained").alias("n_train"),
            arrays.aggregate_elementwise("avg", "trained", WIDTH).alias("means"),
            arrays.collect_sorted_structs("day_no", "features").alias("days"),
        )
        .where(F.col("n_train") >= min_days)
        .select(*SITE_KEY, "n_train", "means", F.inline("days"))
        .withColumn("centred", F.zip_with("features", "means", subtract_mean))
    )


def compute_pooled_factor(centred: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the centred features of all sites to a covariance factor in one pass.

    Returns:
        A small ``factor`` such that ``factor.T @ factor`` is the covariance matrix, and the scale factors
        that give each feature unit standard deviation (0 for constant features).
    """
    vectors = centred.select("centred")
    merged = merge_factors(
        vectors,
        lambda batch: [(0, len(batch), as_vector(batch["centred"]).reshape(-1, WIDTH))],
    )
    n_days, triangular_factor = merged.get(0, (1, np.zeros((0, WIDTH))))
    factor = triangular_factor / np.sqrt(n_days)
    return factor, scaling_factors(np.linalg.norm(factor, axis=0))
