"""Score days with missing feature blocks using low-rank matrix completion.

Each block has a level: a channel's amplitude, its mean ratio, or the mean sky variability. A day's log levels,
relative to the site's baseline, depend on a few latent factors such as brightness and haze. The factors are learnt from
the whole fleet's training days, complete or not, and then used to impute the label from a day's other levels.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions import arrays
from noonarc.functions.udfs import as_vector, batch_udf
from noonarc.functions.values import is_finite
from noonarc.layout import CHANNELS, DAY_KEY, FAMILIES, FEATURE_NAMES, SITE_KEY
from noonarc.numerics.completion import (
    impute_missing,
    fit_covariance,
    predict_leave_one_out,
)
from noonarc.operators.baselines import (
    MIN_TRAINING_DAYS,
    SCORE_COLUMNS,
    with_prediction,
)
from noonarc.operators.features import is_training_day
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

# The start index of each block, whose first value is its level. The amplitudes come first.
LEVEL_INDICES = [
    FEATURE_NAMES.index(name)
    for family in FAMILIES
    for name in family.feature_names[:: len(family.values)]
]
# On a log scale: a level's typical deviation due to weather, an amplitude's typical deviation from its siblings, and
# the largest deviation weather can cause. A missing-value sentinel in the samples exceeds that limit.
WEATHER_SPREAD = 0.1
SIBLING_SPREAD = 0.01
MAX_WEATHER = 1.0
MAX_LOG = 300.0  # Keeps a prediction and its square finite.


def score_incomplete_days(
    blocks: DataFrame, rank: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score test days that have the label but not all features, at sites with at least two labelled training days.

    An amplitude that deviates from its siblings by more than the gain tolerance is treated as missing in both training
    and scoring, so that a faulty channel neither biases the model nor inflates another channel's score.

    Args:
        blocks: The output of ``daily_blocks``.
        rank: The number of latent factors.
    """
    label_idx = CHANNELS.index(settings.label_channel)
    is_training = is_training_day(settings)
    days, covariance = _days_and_covariance(blocks, rank, label_idx, settings)

    @batch_udf("level DOUBLE")
    def predict_label(levels: np.ndarray) -> tuple:
        predictors = np.where(
            np.arange(len(LEVEL_INDICES)) == label_idx,
            np.nan,
            levels.reshape(-1, len(LEVEL_INDICES)),
        )
        return (impute_missing(predictors, covariance)[:, label_idx],)

    test_days = days.where(~is_training & (F.col("n_features") < len(FEATURE_NAMES)))
    prediction = F.exp(
        F.least(
            F.zeroifnull(F.col("usual")[label_idx]) + F.col("expected.level"),
            F.lit(MAX_LOG),
        )
    )
    scored = with_prediction(
        test_days.withColumn("expected", predict_label("trusted")), prediction
    )
    return scored.select(*DAY_KEY, "n_features", *SCORE_COLUMNS)


def complete_levels(
    blocks: DataFrame, rank: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each level from the day's other trusted levels, using the same model as ``score_incomplete_days``.

    Covers all days that have the label, including training days and complete days. Levels never observed on a site's
    training days are omitted because they have no baseline. The label is trusted only if it agrees with its siblings.

    Returns:
        The day key and ``feature_name``; the ``observed`` value or null; its ``is_trusted`` flag; the
        ``estimate``; and ``log_error``, the standard error of the log estimate, which approximates the relative error.
    """
    days, covariance = _days_and_covariance(
        blocks, rank, CHANNELS.index(settings.label_channel), settings
    )

    @batch_udf("expected ARRAY<DOUBLE>, variance ARRAY<DOUBLE>")
    def predict_held_out_levels(levels: np.ndarray) -> tuple:
        return predict_leave_one_out(levels.reshape(-1, len(LEVEL_INDICES)), covariance)

    names = F.lit([FEATURE_NAMES[position] for position in LEVEL_INDICES]).alias(
        "feature_name"
    )
    return (
        days.withColumn("fit", predict_held_out_levels("trusted"))
        .select(
            *DAY_KEY,
            F.inline(
                F.arrays_zip(
                    names,
                    "observed",
                    "usual",
                    "trusted",
                    "fit.expected",
                    "fit.variance",
                )
            ),
        )
        .where(F.isnotnull("usual"))
        .select(
            *DAY_KEY,
            "feature_name",
            "observed",
            F.isnotnull("trusted").alias("is_trusted"),
            F.exp(F.least(F.col("usual") + F.col("expected"), F.lit(MAX_LOG))).alias(
                "estimate"
            ),
            F.sqrt("variance").alias("log_error"),
        )
    )


def _days_and_covariance(
    blocks: DataFrame, rank: int, label_idx: int, settings: Settings
) -> tuple[DataFrame, np.ndarray]:
    """Materialise daily ``observed``, ``usual`` and ``trusted`` levels, and fit the fleet covariance of ``trusted``."""
    if not 0 < rank < len(LEVEL_INDICES):
        raise ValueError(
            f"The rank must be from 1 to {len(LEVEL_INDICES) - 1}, not {rank}"
        )
    days = new_folder_path(
        _mask_implausible_levels(
            _relative_levels(blocks, label_idx, settings), label_idx, settings
        )
    )
    return days, _fit_fleet_covariance(days.where(is_training_day(settings)), rank)


def _relative_levels(
    blocks: DataFrame, label_idx: int, settings: Settings
) -> DataFrame:
    """Compute each day's log ``levels`` minus the baseline (``usual``), their medians over the site's training days.

    An amplitude's median is computed relative to the same day's label, so it is not biased by which days are missing.
    """
    site_window = Window.partitionBy(SITE_KEY)
    train_logs = F.when(is_training_day(settings), F.col("logs"))
    levels = F.expr(
        f"array({', '.join(f'max(values[0]) FILTER (WHERE position = {idx})' for idx in LEVEL_INDICES)})"
    )
    label_baseline = F.median(train_logs[label_idx]).over(site_window)

    def compute_baseline(i: int) -> Column:
        if i < len(CHANNELS):
            return label_baseline + F.median(
                train_logs[i] - train_logs[label_idx]
            ).over(site_window)
        return F.median(train_logs[i]).over(site_window)

    return (
        blocks.repartition(*SITE_KEY)
        .groupBy(DAY_KEY)
        .agg(F.sum(F.array_size("values")).alias("n_features"), levels.alias("levels"))
        .withColumn("label", F.col("levels")[label_idx])
        .where(F.isnotnull("label"))
        .withColumn(
            "logs",
            F.transform("levels", lambda level: F.when(is_finite(level), F.log(level))),
        )
        .select(
            *DAY_KEY,
            "n_features",
            "label",
            "logs",
            F.col("levels").alias("observed"),
            F.array(*map(compute_baseline, range(len(LEVEL_INDICES)))).alias("usual"),
            F.count_if(is_training_day(settings)).over(site_window).alias("n_train"),
        )
        .where(F.col("n_train") >= MIN_TRAINING_DAYS)
        .withColumn("levels", arrays.elementwise_difference("logs", "usual"))
        .drop("logs")
    )


def _mask_implausible_levels(
    days: DataFrame, label_idx: int, settings: Settings
) -> DataFrame:
    """Replace ``levels`` with ``trusted``, in which outliers are null. The reference median excludes the label."""
    siblings = F.filter(
        "levels",
        lambda level, i: (i < len(CHANNELS)) & (i != label_idx) & level.isNotNull(),
    )
    sibling_median = F.expr(
        "(get(siblings, (size(siblings) - 1) div 2) + get(siblings, size(siblings) div 2)) / 2"
    )

    def mask_outlier(level: Column, i: Column) -> Column:
        within_tolerance = F.abs(level - F.col("consensus")) <= settings.gain_tolerance
        return F.when(
            F.when(i < len(CHANNELS), within_tolerance).otherwise(
                F.abs(level) <= MAX_WEATHER
            ),
            level,
        )

    return (
        days.withColumn("siblings", F.sort_array(siblings))
        .withColumn("consensus", sibling_median)
        .withColumn("trusted", F.transform("levels", mask_outlier))
        .drop("levels", "siblings", "consensus")
    )


def _fit_fleet_covariance(train_days: DataFrame, rank: int) -> np.ndarray:
    """Fit the covariance of the trusted levels from one 750-byte row of sums per missingness pattern (at most 8,192)."""
    n_levels = len(LEVEL_INDICES)
    sums_sql = ", ".join(
        f"sum(trusted[{i}] * trusted[{j}])"
        for i, j in combinations_with_replacement(range(n_levels), 2)
    )
    by_pattern = train_days.groupBy(
        F.transform("trusted", lambda level: level.isNull())
    )
    patterns = by_pattern.agg(
        F.count("*").alias("n"), F.expr(f"array({sums_sql})").alias("sums")
    ).toArrow()

    products, (row_idx, col_idx) = np.zeros(
        (len(patterns), n_levels, n_levels)
    ), np.triu_indices(n_levels)
    upper_triangles = as_vector(patterns["sums"].combine_chunks()).reshape(
        -1, len(row_idx)
    )
    products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = upper_triangles
    is_amplitude = np.arange(n_levels) < len(CHANNELS)
    noise_stds = np.where(is_amplitude, SIBLING_SPREAD, WEATHER_SPREAD)
    prior = WEATHER_SPREAD**2 * np.outer(is_amplitude, is_amplitude) + np.diag(
        noise_stds**2
    )
    return fit_covariance(patterns["n"].to_numpy(), products, prior, rank)
