"""Mixed-effects baselines with shared and site-specific variance components for each predictor group.

A single penalty must be weak enough to fit the amplitudes, so it under-regularises fit errors and spreads, which carry
little signal and have occasional outliers. Here each predictor group gets its own variances (see
``numerics.variance_components``). Each site is reduced once to a triangular QR factor of at most 38 rows. Every
iteration is one pass over those factors and collects only a fixed-size sum to the driver.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import group_udf, split_rows
from noonarc.layout import SITE_KEY, label_index, predictor_names
from noonarc.numerics.variance_components import (
    Estimate,
    Variances,
    estimate,
    site_posterior,
    site_terms,
)
from noonarc.operators.fleet import WIDTH
from noonarc.operators.pooled_models import scaled_training, site_models
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

MAX_STEPS = 200


class MixedModel(NamedTuple):
    """The result of ``train_mixed``.

    Attributes:
        models: One model per site with a training day, as in ``pooled_models`` but without a penalty.
        components: One row per predictor group (``kind``). ``shared_std`` and ``own_std`` are the standard deviations
            of the shared slopes and of the site deviations, in label units per predictor standard deviation.
            ``shared_freedom`` and ``own_freedom`` are their effective degrees of freedom.
    """

    models: DataFrame
    components: DataFrame


def train_mixed(
    days_df: DataFrame,
    tolerance: float,
    settings: Settings = DEFAULTS,
    max_steps: int = MAX_STEPS,
) -> MixedModel:
    """Estimate variance components from all sites' training days and use them to fit each site's model.

    Args:
        tolerance: Iteration stops once the deviance changes by no more than this. A change of 4 is marginally
            significant. A warning is issued if the fit does not converge within ``max_steps``.
    """
    label_idx = label_index(settings.label_channel)
    training_df, scaling = scaled_training(days_df, settings)
    predictor_groups = [
        name.rstrip("_0123456789") for name in predictor_names(settings.label_channel)
    ]
    group_names = list(dict.fromkeys(predictor_groups))
    group_masks = np.array(
        [[group == name for group in predictor_groups] for name in group_names], float
    )
    column_order = [*np.delete(range(WIDTH), label_idx), label_idx]

    @group_udf("triangle ARRAY<DOUBLE>")
    def compute_r_factor(history: np.ndarray) -> tuple:
        return (np.linalg.qr((history * scaling)[:, column_order], mode="r").ravel(),)

    factors_df = new_folder_path(
        training_df.groupBy(*SITE_KEY, "n_train")
        .agg(arrays.collect_sorted_structs("day_no", "centred").alias("history"))
        .select(
            "n_train", compute_r_factor("history.centred")["triangle"].alias("triangle")
        )
    )
    fit = _estimate_variances(factors_df, group_masks, tolerance, max_steps)
    models_df = site_models(
        training_df,
        scaling,
        lambda rows: site_posterior(rows[:, column_order], fit, group_masks),
        settings,
    )
    shared_params = {
        "noise_variance": float(fit.noise_variance),
        "fleet_slopes": fit.slopes * np.delete(scaling, label_idx),
    }
    components = pa.table(
        [
            group_names,
            *np.sqrt(fit.noise_variance * np.array(fit.variances)),
            *fit.freedom,
        ],
        ["kind", "shared_std", "own_std", "shared_freedom", "own_freedom"],
    )
    return MixedModel(
        models_df.withColumns(
            {name: F.lit(value) for name, value in shared_params.items()}
        ),
        days_df.sparkSession.createDataFrame(components),
    )


def _estimate_variances(
    factors_df: DataFrame, group_masks: np.ndarray, tolerance: float, max_steps: int
) -> Estimate:
    (dof,) = factors_df.agg(F.zeroifnull(F.sum(F.col("n_train") - 1))).first()

    def fit_with_variances(variances: Variances) -> Estimate:
        return estimate(
            _sum_site_terms(factors_df, variances, group_masks),
            dof,
            variances,
            group_masks,
        )

    fit = fit_with_variances(
        Variances(np.ones(len(group_masks)), np.full(len(group_masks), 0.01))
    )
    if not fit.noise_variance:
        return fit
    for _ in range(max_steps):
        previous_fit = fit
        fit = fit_with_variances(fit.improved)
        if abs(previous_fit.deviance - fit.deviance) <= tolerance:
            return fit
    warnings.warn(
        f"The variances were still changing after {max_steps} steps",
        RuntimeWarning,
        stacklevel=3,
    )
    return fit


def _sum_site_terms(
    factors_df: DataFrame, variances: Variances, group_masks: np.ndarray
) -> np.ndarray:
    """Sum the site terms within each partition, then combine the partial sums with a shuffle."""
    totals = site_terms(np.zeros((1, WIDTH)), variances, group_masks)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factors = (
            flat.reshape(-1, WIDTH)
            for batch in batches
            for flat in split_rows(batch["triangle"])
        )
        partial_sum = sum(
            site_terms(r_factor, variances, group_masks) for r_factor in r_factors
        )
        if np.ndim(partial_sum):
            yield pa.record_batch(
                {"cell": np.arange(len(partial_sum)), "term": partial_sum}
            )

    partial_sums_df = factors_df.select("triangle").mapInArrow(
        sum_partition, "cell BIGINT, term DOUBLE"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("term").alias("sum")).toArrow()
    )
    totals[cell_sums["cell"].to_numpy()] = cell_sums["sum"].to_numpy()
    return totals
