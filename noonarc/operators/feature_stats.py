"""Correlation and distribution shift diagnostics for each instrument's daily features."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs, name_at
from noonarc.functions.udfs import group_udf
from noonarc.functions.values import has_variation
from noonarc.layout import FEATURE_NAMES, SITE_KEY
from noonarc.numerics.regression import standardise
from noonarc.operators.baselines import MIN_TRAINING_DAYS
from noonarc.operators.features import is_training_day
from noonarc.settings import DEFAULTS, Settings

MIN_CORRELATION_DAYS = 3  # With only two days, the correlation is always +1 or -1.


def correlate_features(days: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair per site; null if either feature is constant.

    A site has at most one row per day, and all its correlations come from a single matrix product.
    """

    @group_udf("earlier ARRAY<BIGINT>, later ARRAY<BIGINT>, correlation ARRAY<DOUBLE>")
    def correlate(features: np.ndarray) -> tuple:
        scaled, scale_factors = standardise(features)
        scaled[:, scale_factors == 0] = np.nan
        row_idx, col_idx = np.triu_indices(len(FEATURE_NAMES), 1)
        return (
            row_idx,
            col_idx,
            (scaled.T @ scaled / len(features))[row_idx, col_idx].clip(-1, 1),
        )

    return (
        days.groupBy(SITE_KEY)
        .agg(
            F.count("*").alias("n_days"),
            collect_sorted_structs("day_no", "features").alias("history"),
        )
        .where(F.col("n_days") >= MIN_CORRELATION_DAYS)
        .withColumn("matrix", correlate("history.features"))
        .select(
            *SITE_KEY,
            "n_days",
            F.inline(
                F.arrays_zip("matrix.earlier", "matrix.later", "matrix.correlation")
            ),
        )
        .select(
            *SITE_KEY,
            name_at(FEATURE_NAMES, "earlier").alias("feature_a"),
            name_at(FEATURE_NAMES, "later").alias("feature_b"),
            "n_days",
            "correlation",
        )
    )


def measure_shift(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure each feature's distribution shift between training and test days, for each site that has both.

    ``shift`` is the change in the mean, in training standard deviations. ``n_outside`` counts the test days
    outside the range of the training values.
    """
    feature_window = Window.partitionBy(*SITE_KEY, "position")
    value = F.col("value")
    train_min = F.col("least")
    train_max = F.col("greatest")
    train_value = F.when(is_training_day(settings), value)
    test_value = F.when(~is_training_day(settings), value)
    shift = (F.col("test_mean") - F.col("train_mean")) / F.col("train_std")
    return (
        days.select(
            *SITE_KEY, "day_no", F.posexplode("features").alias("position", "value")
        )
        .withColumns(
            {
                "least": F.min(train_value).over(feature_window),
                "greatest": F.max(train_value).over(feature_window),
            }
        )
        .groupBy(*SITE_KEY, "position", "least", "greatest")
        .agg(
            F.count(train_value).alias("n_train"),
            F.avg(train_value).alias("train_mean"),
            F.stddev_pop(train_value).alias("train_std"),
            F.avg(test_value).alias("test_mean"),
            F.count_if(
                has_variation(value, train_min) | has_variation(train_max, value)
            ).alias("n_outside"),
        )
        .where((F.col("n_train") >= MIN_TRAINING_DAYS) & F.col("test_mean").isNotNull())
        .select(
            *SITE_KEY,
            name_at(FEATURE_NAMES, "position").alias("feature_name"),
            "train_mean",
            "train_std",
            "test_mean",
            F.when(has_variation(train_min, train_max), shift).alias("shift"),
            "n_outside",
        )
    )
