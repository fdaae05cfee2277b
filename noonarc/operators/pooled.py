"""Partially pooled baselines that shrink each site's slopes towards the fleet's.

A single site has fewer training days than slopes, while one fleet-wide model ignores differences between instruments.
Here each site deviates from common slopes, with a penalty estimated from the between-site variation. All candidate
penalties are evaluated in one pass over the sites, and only one small matrix factor for each is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import group_udf, split_rows
from noonarc.layout import DAY_KEY, SITE_KEY, label_index
from noonarc.numerics import pooling
from noonarc.operators import fleet
from noonarc.operators.baselines import SCORE_COLUMNS, score_sites, with_prediction
from noonarc.operators.factors import Block, merge_factors
from noonarc.operators.features import is_training_day
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

MODEL_SCORES = {
    "pooled": "squared_residual",
    "fleet": "fleet_score",
    "site": "site_score",
}


class FleetFit(NamedTuple):
    """The REML-selected penalty, its common slopes, and the residual variance after fitting the site deviations."""

    penalty: float
    common: pooling.CommonFit
    noise_variance: float


def pooled_scores(
    days_df: DataFrame, penalties: Sequence[float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test days of every site that has a training day.

    Returns:
        The day key, the selected ``penalty``, the ``SCORE_COLUMNS``, and for comparison the day's squared residuals
        from the fleet-wide and per-site baselines. ``site_score`` is null for a site with a single training day.
    """
    require_positive_penalties(penalties)
    label_idx = label_index(settings.label_channel)
    is_training = is_training_day(settings)
    centred_df = new_folder_path(fleet.centre_on_training(days_df, 1, settings))
    factor, scaling = fleet.compute_pooled_factor(centred_df.where(is_training))
    scaling[label_idx] = 1
    penalty, common_fit, _ = fit_fleet(
        centred_df.where(is_training), scaling, label_idx, penalties
    )

    @group_udf("slopes ARRAY<DOUBLE>")
    def fit_site_slopes(history: np.ndarray) -> tuple:
        return (
            pooling.site_slopes(
                history * scaling, label_idx, common_fit.slopes, penalty
            )
            * scaling,
        )

    test_df = (
        centred_df.withColumn("label", F.col("features")[label_idx])
        .groupBy(*SITE_KEY, "means")
        .agg(
            arrays.collect_sorted_structs("day_no", "centred", where=is_training).alias(
                "history"
            ),
            arrays.collect_sorted_structs(
                "day_no", "label", "centred", where=~is_training
            ).alias("test_days"),
        )
        .withColumn("own", fit_site_slopes("history.centred"))
        .select(*SITE_KEY, "means", "own.slopes", F.inline("test_days"))
    )
    fleet_error = fleet.prediction(
        F.lit(fleet.shared_slopes(factor, label_idx)), label_idx
    ) - F.col("label")
    site_scores_df = score_sites(centred_df.select(*DAY_KEY, "features"), settings)
    return (
        with_prediction(test_df, fleet.prediction(F.col("slopes"), label_idx))
        .select(
            *DAY_KEY,
            F.lit(float(penalty)).alias("penalty"),
            *SCORE_COLUMNS,
            (fleet_error**2).alias("fleet_score"),
        )
        .join(
            site_scores_df.select(
                *DAY_KEY, F.col("squared_residual").alias("site_score")
            ),
            DAY_KEY,
            "left",
        )
    )


def held_out_rmse(scores_df: DataFrame) -> DataFrame:
    """Return one row with the ``n_days`` scored by all three models and each model's RMSE on them (null if none)."""
    rmse_cols = (
        F.sqrt(F.avg(score_col)).alias(f"{model}_rmse")
        for model, score_col in MODEL_SCORES.items()
    )
    return scores_df.dropna(subset=list(MODEL_SCORES.values())).agg(
        F.count("*").alias("n_days"), *rmse_cols
    )


def validate_penalties(
    days_df: DataFrame, penalties: Sequence[float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each penalty by leave-one-day-out cross-validation on the training days. Test days are not used.

    The likelihood assumes independent errors across sites, but shared weather correlates them. Each fold therefore
    holds out one day at all sites, then re-centres the data and refits the model. Only the predictor scaling is computed
    from all training days, so that penalties are comparable with those in ``pooled_scores``. One pass over the sites
    fits the common slopes for every fold and penalty, and a second computes the predictions.

    Returns:
        For each distinct ``penalty``, the ``n_days`` predicted, their ``held_out_rmse``, and an ``is_best`` flag.
        Ties go to the largest penalty. The result is empty unless some site has at least two training days.
    """
    require_positive_penalties(penalties)
    label_idx, penalties = label_index(settings.label_channel), sorted(
        set(map(float, penalties))
    )
    training_df = new_folder_path(
        fleet.centre_on_training(days_df, 1, settings).where(is_training_day(settings))
    )
    _, scaling = fleet.compute_pooled_factor(training_df)
    scaling[label_idx] = 1
    histories_df = new_folder_path(
        training_df.where(F.col("n_train") > 1)
        .withColumn("scaled", arrays.elementwise_product("centred", F.lit(scaling)))
        .groupBy(SITE_KEY)
        .agg(arrays.collect_sorted_structs("day_no", "scaled").alias("days"))
        .select("days.day_no", "days.scaled")
    )
    common_slopes = _leave_one_day_out_slopes(histories_df, label_idx, penalties)

    @group_udf("sums ARRAY<DOUBLE>")
    def sum_squared_errors(day_nos: np.ndarray, history: np.ndarray) -> tuple:
        sums = np.zeros(len(penalties))
        for day_no in day_nos.tolist():
            train_rows, (held_out_row,) = pooling.split_holdout(
                history, day_nos == day_no
            )
            slopes = [
                pooling.site_slopes(
                    train_rows, label_idx, common_slopes[day_no, penalty], penalty
                )
                for penalty in penalties
            ]
            sums += (slopes @ held_out_row - held_out_row[label_idx]) ** 2
        return (sums,)

    errors_df = new_folder_path(
        histories_df.select(
            F.size("day_no").alias("n"),
            sum_squared_errors("day_no", "scaled").alias("errors"),
        )
        .select(
            "n",
            F.inline(F.arrays_zip(F.lit(penalties), "errors.sums")).alias(
                "penalty", "error"
            ),
        )
        .groupBy("penalty")
        .agg(
            F.sum("n").alias("n_days"),
            F.sqrt(F.sum("error") / F.sum("n")).alias("held_out_rmse"),
        )
    )
    (best_penalty,) = errors_df.agg(
        F.min_by("penalty", F.struct("held_out_rmse", -F.col("penalty")))
    ).first()
    return errors_df.withColumn("is_best", F.col("penalty") == best_penalty)


def fit_fleet(
    training_df: DataFrame,
    scaling: np.ndarray,
    label_idx: int,
    penalties: Sequence[float],
) -> FleetFit:
    """Fit the parameters shared by all sites in one pass over their centred training days."""

    def whiten_sites(batch: pa.RecordBatch) -> Iterator[Block]:
        for history in split_rows(batch["history"]):
            for penalty_idx, whitened in enumerate(
                pooling.whiten_rows(history * scaling, label_idx, penalties)
            ):
                yield penalty_idx, *whitened

    histories_df = training_df.groupBy(SITE_KEY).agg(
        arrays.collect_sorted_structs("day_no", "centred")["centred"].alias("history")
    )
    factors = merge_factors(histories_df, whiten_sites)
    if not factors:
        return FleetFit(
            max(penalties),
            pooling.fit_common_slopes(0, np.zeros((1, len(scaling))), label_idx),
            0.0,
        )
    fits = {
        penalties[penalty_idx]: pooling.fit_common_slopes(*merged, label_idx)
        for penalty_idx, merged in factors.items()
    }
    (dof,) = training_df.agg(F.count("*") - F.count_distinct(*SITE_KEY)).first()
    penalty = pooling.select_penalty_by_reml(fits, dof)
    return FleetFit(penalty, fits[penalty], float(fits[penalty].loss / max(dof, 1)))


def require_positive_penalties(penalties: Sequence[float]) -> None:
    """Raise ``ValueError`` for empty or non-positive penalties, which leave the site deviations underdetermined."""
    if not penalties or min(penalties) <= 0:
        raise ValueError(
            f"The penalties must be one or more positive numbers, not {penalties}"
        )


def _leave_one_day_out_slopes(
    histories_df: DataFrame, label_idx: int, penalties: Sequence[float]
) -> dict[tuple[int, float], np.ndarray]:
    """Fit common slopes per (held-out day, penalty). The training range bounds the fold count for any fleet size."""
    fold_days = [
        day_no
        for (day_no,) in histories_df.select(F.explode("day_no")).distinct().collect()
    ]

    def whiten_folds(batch: pa.RecordBatch) -> Iterator[Block]:
        for day_nos, history in zip(*map(split_rows, batch.columns), strict=True):
            train_splits = (
                pooling.split_holdout(history, day_nos == day_no)[0]
                for day_no in fold_days
            )
            blocks = (
                whitened
                for train_rows in train_splits
                for whitened in pooling.whiten_rows(train_rows, label_idx, penalties)
            )
            for model_idx, whitened in enumerate(blocks):
                yield model_idx, *whitened

    factors = merge_factors(histories_df, whiten_folds)
    return {
        model_key: pooling.fit_common_slopes(*factors[model_idx], label_idx).slopes
        for model_idx, model_key in enumerate(product(fold_days, penalties))
    }
