"""Model selection for baselines: compare labels, training ranges, penalties and features.

Variants are identified by an extra grouping key on the training sets, so each comparison takes one pass
over the complete days regardless of the number of variants.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs, name_at
from noonarc.functions.udfs import group_udf
from noonarc.layout import CHANNEL_KEY, CHANNELS, CURVE_KEY, SITE_KEY, predictor_names
from noonarc.numerics.regression import fit_elastic_net, leave_one_out_rmse
from noonarc.operators.baselines import (
    EXAMPLE_COLUMNS,
    MIN_TRAINING_DAYS,
    SCORE_COLUMNS,
    train_baselines,
    model_metrics,
    score_test_days,
)
from noonarc.operators.features import is_training_day, label_days
from noonarc.settings import DEFAULTS, Settings

RANGE_KEY = ["site_id", "first_day_no", "last_day_no"]
MIN_SELECTION_DAYS = (
    MIN_TRAINING_DAYS + 1
)  # Two days are too few to distinguish between candidates.


def score_every_channel(days_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score each channel's amplitude against its own baseline."""
    labelled_df = label_days(
        days_df.withColumn("channel", F.explode(F.lit(list(CHANNELS)))),
        F.col("channel"),
    )
    return score_test_days(
        train_baselines(labelled_df, CHANNEL_KEY, is_training_day(settings))
    ).select(*CURVE_KEY, *SCORE_COLUMNS)


def training_errors_by_range(
    days_df: DataFrame, ranges: Sequence[tuple[int, int]], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``model_metrics`` for each site and training range, with null errors where there is no model."""
    return model_metrics(_train_by_range(days_df, ranges, settings), RANGE_KEY)


def held_out_errors_by_range(
    days_df: DataFrame, ranges: Sequence[tuple[int, int]], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute test errors for each site and training range, using the days outside that range."""
    return (
        score_test_days(_train_by_range(days_df, ranges, settings))
        .groupBy(*RANGE_KEY, "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.sqrt(F.avg("squared_residual")).alias("test_rmse"),
            F.median(F.abs(F.col("prediction") - F.col("label"))).alias(
                "median_abs_error"
            ),
        )
    )


def validate_penalties(
    days_df: DataFrame, penalties: Sequence[float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the leave-one-day-out RMSE per site and ridge penalty. Ties for ``best`` go to the larger penalty."""
    penalties_desc = sorted({float(penalty) for penalty in penalties}, reverse=True)

    @group_udf("errors ARRAY<DOUBLE>, winner INT")
    def cross_validate(predictors: np.ndarray, labels: np.ndarray) -> tuple:
        errors = leave_one_out_rmse(predictors, labels, penalties_desc)
        return errors, errors.argmin()

    return (
        _collect_training_sets(days_df, settings)
        .withColumn("validated", cross_validate("history.predictors", "history.label"))
        .select(
            "*", F.posexplode("validated.errors").alias("position", "validation_rmse")
        )
        .select(
            *SITE_KEY,
            F.lit(penalties_desc)[F.col("position")].alias("penalty"),
            "n_train",
            "validation_rmse",
            (F.col("position") == F.col("validated.winner")).alias("best"),
        )
    )


def sparse_slopes(
    days_df: DataFrame, l1: float, l2: float, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit standardised elastic-net slopes for each site. Unselected features have slope 0."""
    if l1 < 0 or l2 <= 0:
        raise ValueError(
            "l1 must not be negative, and l2 must be positive for the slopes to be unique"
        )

    @group_udf("slopes ARRAY<DOUBLE>")
    def select_features(predictors: np.ndarray, labels: np.ndarray) -> tuple:
        return (fit_elastic_net(predictors, labels, l1, l2),)

    feature_name = name_at(predictor_names(settings.label_channel), "position").alias(
        "feature_name"
    )
    return (
        _collect_training_sets(days_df, settings)
        .withColumn("selected", select_features("history.predictors", "history.label"))
        .select("*", F.posexplode("selected.slopes").alias("position", "slope"))
        .select(*SITE_KEY, feature_name, "slope", "n_train")
    )


def _train_by_range(
    days_df: DataFrame, ranges: Sequence[tuple[int, int]], settings: Settings
) -> DataFrame:
    bounds = F.array(
        *(
            F.struct(F.lit(first), F.lit(last))
            for first, last in sorted(set(map(tuple, ranges)))
        )
    )
    range_structs = bounds.cast(
        "ARRAY<STRUCT<first_day_no: BIGINT, last_day_no: BIGINT>>"
    )
    labelled_df = label_days(days_df, settings.label_channel).select(
        "*", F.inline(range_structs)
    )
    return train_baselines(
        labelled_df,
        RANGE_KEY,
        F.col("day_no").between(F.col("first_day_no"), F.col("last_day_no")),
    )


def _collect_training_sets(days_df: DataFrame, settings: Settings) -> DataFrame:
    return (
        label_days(days_df.where(is_training_day(settings)), settings.label_channel)
        .groupBy(SITE_KEY)
        .agg(
            F.count("*").alias("n_train"),
            collect_sorted_structs(*EXAMPLE_COLUMNS).alias("history"),
        )
        .where(F.col("n_train") >= MIN_SELECTION_DAYS)
    )
