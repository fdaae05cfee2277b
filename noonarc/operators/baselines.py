"""Train per-instrument linear baselines and score days against them.

Each model is one row: its keys, ``n_train``, ``label_mean``, the predictors' ``means`` and ``slopes``, and the
training ``rmse`` and ``r2``. All models in the fleet are trained in one job. Each is trained on at most one row
per day, regardless of the number of samples. Scoring is a dot product evaluated in the JVM.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.functions import arrays
from noonarc.functions.udfs import group_udf
from noonarc.layout import DAY_KEY, FEATURE_NAMES, SITE_KEY, predictor_names
from noonarc.numerics.regression import SlopeSolver, fit_baseline, least_squares
from noonarc.operators.features import is_training_day, label_days
from noonarc.settings import DEFAULTS, Settings

MIN_TRAINING_DAYS = 2
EXACT_FIT_RMSE = (
    1e-4  # A training RMSE below this is treated as an exact fit and reported as 0.
)

EXAMPLE_COLUMNS = ["day_no", "label", "predictors"]
SCORE_COLUMNS = ["label", "prediction", "squared_residual"]

BASELINE_FIELDS = "label_mean DOUBLE, means ARRAY<DOUBLE>, slopes ARRAY<DOUBLE>, rmse DOUBLE, r2 DOUBLE"
MODEL_SCHEMA = f"site_id BIGINT, channel INT, first_day_no BIGINT, last_day_no BIGINT, n_train BIGINT, {BASELINE_FIELDS}"
SCORE_SCHEMA = "site_id BIGINT, day_no BIGINT, label DOUBLE, prediction DOUBLE, squared_residual DOUBLE"


def score_sites(
    days: DataFrame, settings: Settings = DEFAULTS, solver: SlopeSolver = least_squares
) -> DataFrame:
    """Train a model per site on its complete training days and score its other complete days, in one pass."""
    return site_scores(train_site_baselines(days, settings, solver))


def train_site_baselines(
    days: DataFrame, settings: Settings = DEFAULTS, solver: SlopeSolver = least_squares
) -> DataFrame:
    """Run ``train_baselines`` per site, adding the configured ``channel`` and training range to each model."""
    first_day, last_day = (F.lit(day_no).cast("long") for day_no in settings.train_days)
    baselines = train_baselines(
        label_days(days, settings.label_channel),
        SITE_KEY,
        is_training_day(settings),
        solver,
    )
    return baselines.withColumns(
        {
            "channel": F.lit(settings.label_channel),
            "first_day_no": first_day,
            "last_day_no": last_day,
        }
    )


def train_baselines(
    labelled: DataFrame,
    keys: list[str],
    is_training: Column,
    solver: SlopeSolver = least_squares,
) -> DataFrame:
    """Return one row per key, with a model fitted to its training days and the remaining days in ``test_days``.

    With fewer days than features the fit is underdetermined. The default solver picks the unique solution with
    the smallest standardised slopes. A constant predictor gets slope 0. With fewer than two training days,
    every model field except ``n_train`` is null. Unlabelled days are ignored.

    Row size is bounded by the number of days: about 300 bytes per day, or at most 11 MB for 100 years.
    """
    is_labelled = F.col("label").isNotNull()
    train_test_split = labelled.groupBy(keys).agg(
        arrays.collect_sorted_structs(
            *EXAMPLE_COLUMNS, where=is_labelled & is_training
        ).alias("history"),
        arrays.collect_sorted_structs(
            *EXAMPLE_COLUMNS, where=is_labelled & ~is_training
        ).alias("test_days"),
    )
    return _with_model(train_test_split, solver)


def site_models(baselines: DataFrame) -> DataFrame:
    """Return the models from ``train_site_baselines`` as ``MODEL_SCHEMA`` rows, skipping sites without one."""
    return baselines.where(has_model()).to(StructType.fromDDL(MODEL_SCHEMA))


def site_scores(baselines: DataFrame) -> DataFrame:
    """Score the test days from ``train_site_baselines`` and return ``SCORE_SCHEMA`` rows."""
    return score_test_days(baselines).select(*DAY_KEY, *SCORE_COLUMNS)


def score_test_days(baselines: DataFrame) -> DataFrame:
    """Explode the test days of each fitted ``train_baselines`` model, keeping the model and adding ``SCORE_COLUMNS``."""
    return _with_scores(
        baselines.where(has_model())
        .select("*", F.inline("test_days"))
        .drop("test_days")
    )


def score_with_models(days: DataFrame, models: DataFrame) -> DataFrame:
    """Score days with previously trained ``site_models``, replacing ``features`` with the ``SCORE_COLUMNS``.

    Scores are null for incomplete days, days within the model's training range, and sites without a model.
    """
    is_test_day = ~F.col("day_no").between(F.col("first_day_no"), F.col("last_day_no"))
    joined = days.join(models.hint("shuffle_hash"), SITE_KEY, "left")
    labelled = label_days(
        joined.withColumn("features", F.when(is_test_day, F.col("features"))),
        F.col("channel"),
    )
    return _with_scores(labelled).select(*days.drop("features").columns, *SCORE_COLUMNS)


def rolling_scores(
    days: DataFrame, lookback_days: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each day with a separate model trained on the preceding ``lookback_days`` days."""
    lookback_window = (
        Window.partitionBy(SITE_KEY).orderBy("day_no").rangeBetween(-lookback_days, -1)
    )
    history = F.collect_list(F.struct(*EXAMPLE_COLUMNS)).over(lookback_window)
    models = _with_model(
        label_days(days, settings.label_channel).withColumn("history", history),
        least_squares,
    )
    return _with_scores(models.where(has_model())).select(
        *DAY_KEY, "n_train", *SCORE_COLUMNS
    )


def has_model() -> Column:
    """Return whether a row had enough training days to fit a model."""
    return F.col("slopes").isNotNull()


def with_prediction(labelled: DataFrame, prediction: Column) -> DataFrame:
    """Add the label's ``prediction`` and its ``squared_residual``, which is the anomaly score."""
    predicted = labelled.withColumn("prediction", prediction)
    return predicted.withColumn(
        "squared_residual", F.pow(F.col("prediction") - F.col("label"), 2)
    )


def model_metrics(models: DataFrame, keys: list[str] = SITE_KEY) -> DataFrame:
    """Return each model's training metrics. For an ``underdetermined`` model they say little about unseen days."""
    return models.select(
        *keys,
        "n_train",
        (F.col("n_train") < len(FEATURE_NAMES)).alias("underdetermined"),
        F.when(F.col("rmse") < EXACT_FIT_RMSE, 0.0)
        .otherwise(F.col("rmse"))
        .alias("rmse"),
        "r2",
    )


def model_terms(models: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one coefficient row per site and term, including the intercept, in the original feature units."""
    intercept = F.col("label_mean") - arrays.total(
        arrays.elementwise_product("slopes", "means")
    )
    coefficients = F.posexplode(F.concat(F.array(intercept), "slopes")).alias(
        "position", "coefficient"
    )
    term = arrays.name_at(
        ("intercept", *predictor_names(settings.label_channel)), "position"
    )
    return models.select(*SITE_KEY, "n_train", coefficients).select(
        *SITE_KEY, term.alias("term"), "coefficient", "n_train"
    )


def top_contributions(
    scored: DataFrame, top_n: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predictors that move each ``score_test_days`` prediction furthest from the training mean."""
    candidates = F.transform(
        _contributions(),
        lambda contribution, position: F.struct(
            (0.0 - F.abs(contribution)).alias("order"),
            position.alias("position"),
            (contribution + 0.0).alias("contribution"),
        ),
    )
    top_predictors = F.posexplode(F.slice(F.sort_array(candidates), 1, top_n)).alias(
        "rank", "leader"
    )
    return scored.select(*DAY_KEY, "predictors", top_predictors).select(
        *DAY_KEY,
        (F.col("rank") + 1).alias("place"),
        arrays.name_at(
            predictor_names(settings.label_channel), "leader.position"
        ).alias("feature_name"),
        F.col("predictors")[F.col("leader.position")].alias("feature_value"),
        "leader.contribution",
    )


def _with_model(df: DataFrame, solver: SlopeSolver) -> DataFrame:
    """Replace the training examples in each row's ``history`` with the model fitted to them."""

    @group_udf(BASELINE_FIELDS)
    def fit_baseline_udf(predictors: np.ndarray, labels: np.ndarray) -> tuple:
        return fit_baseline(predictors, labels, solver)

    n_train = F.size("history").cast("long")
    model = fit_baseline_udf(
        F.when(n_train >= MIN_TRAINING_DAYS, F.col("history.predictors")),
        "history.label",
    )
    return (
        df.withColumns({"n_train": n_train, "model": model})
        .select("*", "model.*")
        .drop("history", "model")
    )


def _contributions() -> Column:
    return arrays.elementwise_product(
        "slopes", arrays.elementwise_difference("predictors", "means")
    )


def _with_scores(df: DataFrame) -> DataFrame:
    return with_prediction(df, F.col("label_mean") + arrays.total(_contributions()))
