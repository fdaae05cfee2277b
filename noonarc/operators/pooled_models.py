"""Partially pooled baselines as a table of models with uncertainty estimates.

A large squared residual can indicate either an anomalous label or predictors far from the training data.
The covariance of a site's slopes distinguishes the two by giving every prediction its own standard error.

Each model is a row of ``baselines.MODEL_SCHEMA``, so it can be used wherever stored baselines are scored. It also has the
fleet's ``penalty``, ``noise_variance`` and ``fleet_slopes``, and the flattened ``covariance`` of its slopes at unit noise
variance. That takes 12 kB per site, so models are joined to per-site histories and never duplicated across daily rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import group_udf
from noonarc.layout import DAY_KEY, SITE_KEY, label_index, predictor_names
from noonarc.numerics import pooling
from noonarc.operators import fleet
from noonarc.operators.baselines import BASELINE_FIELDS
from noonarc.operators.features import is_training_day
from noonarc.operators.pooled import fit_fleet, require_positive_penalties
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

# Maps a site's scaled training days to its predictor slopes and their covariance.
PosteriorSolver = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def train_pooled(
    days_df: DataFrame, penalties: Sequence[float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a model for every site with a training day, using the REML-selected penalty. Test days are not used."""
    require_positive_penalties(penalties)
    label_idx = label_index(settings.label_channel)
    training_df, scaling = scaled_training(days_df, settings)
    penalty, common_fit, noise_variance = fit_fleet(
        training_df, scaling, label_idx, penalties
    )

    def solve_posterior(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slopes = pooling.site_slopes(rows, label_idx, common_fit.slopes, penalty)
        return np.delete(slopes, label_idx), pooling.site_covariance(
            rows, label_idx, common_fit, penalty
        )

    return site_models(training_df, scaling, solve_posterior, settings).select(
        "*",
        F.lit(float(penalty)).alias("penalty"),
        F.lit(noise_variance).alias("noise_variance"),
        F.lit(np.delete(common_fit.slopes * scaling, label_idx)).alias("fleet_slopes"),
    )


def scaled_training(
    days_df: DataFrame, settings: Settings
) -> tuple[DataFrame, np.ndarray]:
    """Return the centred training days and the scale factors that standardise the predictors but not the label."""
    training_df = new_folder_path(
        fleet.centre_on_training(days_df.where(is_training_day(settings)), 1, settings)
    )
    _, scaling = fleet.compute_pooled_factor(training_df)
    scaling[label_index(settings.label_channel)] = 1
    return training_df, scaling


def site_models(
    training_df: DataFrame,
    scaling: np.ndarray,
    solver: PosteriorSolver,
    settings: Settings,
) -> DataFrame:
    """Fit the site-specific model parameters, in the original feature units, from the output of ``scaled_training``."""
    label_idx = label_index(settings.label_channel)
    predictor_scaling = np.delete(scaling, label_idx)

    @group_udf(f"{BASELINE_FIELDS}, covariance ARRAY<DOUBLE>")
    def fit_site_model(history: np.ndarray, means: np.ndarray) -> tuple:
        slopes, covariance = solver(history * scaling)
        slopes = slopes * predictor_scaling
        covariance = covariance * np.outer(predictor_scaling, predictor_scaling)
        labels = history[:, label_idx]
        mse = np.mean((np.delete(history, label_idx, axis=1) @ slopes - labels) ** 2)
        label_variance = np.mean(labels**2)
        r2 = 1 - mse / label_variance if label_variance else None
        return (
            means[label_idx],
            np.delete(means, label_idx),
            slopes,
            mse**0.5,
            r2,
            covariance.ravel(),
        )

    first_day, last_day = (F.lit(day_no).cast("long") for day_no in settings.train_days)
    metadata_cols = (
        F.lit(settings.label_channel).alias("channel"),
        first_day.alias("first_day_no"),
        last_day.alias("last_day_no"),
    )
    return (
        training_df.groupBy(*SITE_KEY, "n_train", "means")
        .agg(arrays.collect_sorted_structs("day_no", "centred").alias("history"))
        .withColumn("model", fit_site_model("history.centred", "means"))
        .select(*SITE_KEY, *metadata_cols, "n_train", "model.*")
    )


def slope_table(models_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per site and predictor with the ``slope``, its ``std_error`` and the ``fleet_slope``."""
    feature_names = predictor_names(settings.label_channel)
    variances = F.transform(
        "slopes",
        lambda _, i: F.col("noise_variance")
        * F.get("covariance", i * (len(feature_names) + 1)),
    )
    terms = F.arrays_zip("slopes", variances.alias("variances"), "fleet_slopes")
    return models_df.select(
        *SITE_KEY, F.posexplode(terms).alias("position", "term")
    ).select(
        *SITE_KEY,
        arrays.name_at(feature_names, "position").alias("feature_name"),
        F.col("term.slopes").alias("slope"),
        F.sqrt("term.variances").alias("std_error"),
        F.col("term.fleet_slopes").alias("fleet_slope"),
    )


def studentised_scores(days_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute an out-of-sample prediction and a studentised residual for each day.

    Any day in a model's training range must have been in its training set. Such days get a closed-form leave-one-out
    prediction with the same scaling, penalty and noise variance. A site's only training day is dropped.

    Returns:
        The day key, ``is_training``, ``label`` and ``prediction``; the ``leverage``, which is the variance due to model
        uncertainty relative to the noise variance; the ``std_error`` combining both; and the ``z_score``, which is
        negative where the channel reads low, and null if the fleet's noise variance is zero.
    """

    @group_udf("labels ARRAY<DOUBLE>, rises ARRAY<DOUBLE>, leverages ARRAY<DOUBLE>")
    def predict(
        features: np.ndarray, channel: np.ndarray, *model_params: np.ndarray
    ) -> tuple:
        label_idx, (means, slopes, covariance) = (
            label_index(int(channel[0])),
            model_params,
        )
        centred = np.delete(features, label_idx, axis=1) - means
        return (
            features[:, label_idx],
            centred @ slopes,
            np.vecdot(centred @ covariance.reshape(len(means), -1), centred),
        )

    is_training = F.col("day_no").between(F.col("first_day_no"), F.col("last_day_no"))
    raw_leverage = 1 / F.col("n_train") + F.col("leverages")
    # An in-sample residual is shrunk by (1 - leverage), so dividing by that gives the leave-one-out residual.
    shrinkage = F.when(is_training, 1 - raw_leverage).otherwise(1.0)
    residual = (F.col("labels") - F.col("label_mean") - F.col("rises")) / shrinkage
    std_error = F.sqrt(F.col("noise_variance") * (1 + raw_leverage / shrinkage))
    return (
        days_df.groupBy(SITE_KEY)
        .agg(arrays.collect_sorted_structs("day_no", "features").alias("days"))
        .join(models_df.hint("shuffle_hash"), SITE_KEY)
        .withColumn(
            "fit",
            predict(
                "days.features", F.array("channel"), "means", "slopes", "covariance"
            ),
        )
        .select(
            "*",
            F.inline(
                F.arrays_zip("days.day_no", "fit.labels", "fit.rises", "fit.leverages")
            ),
        )
        .where(~is_training | (F.col("n_train") > 1))
        .select(
            *DAY_KEY,
            is_training.alias("is_training"),
            F.col("labels").alias("label"),
            (F.col("labels") - residual).alias("prediction"),
            (raw_leverage / shrinkage).alias("leverage"),
            std_error.alias("std_error"),
            F.try_divide(residual, std_error).alias("z_score"),
        )
    )
