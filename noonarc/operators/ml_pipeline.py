"""A single instrument's baseline as a ``pyspark.ml`` pipeline, for use with Spark's tuning and model persistence.

An estimator trains one model per job. For a fleet, use ``baselines``, which trains all models at once.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.layout import (
    DAY_KEY,
    FEATURE_NAMES,
    SITE_KEY,
    label_index,
    predictor_names,
)
from noonarc.operators.baselines import SCORE_COLUMNS, with_prediction
from noonarc.operators.features import is_training_day, wide_features
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path


def baseline_pipeline(
    settings: Settings = DEFAULTS, reg_param: float = 0.0
) -> Pipeline:
    """Build a linear regression pipeline for the output of ``pipeline_input``.

    With fewer days than features and no ``reg_param``, the regression has no unique solution, and the
    coefficients depend on where the solver stops after ``max_iter`` iterations.
    """
    assembler = VectorAssembler(
        inputCols=list(predictor_names(settings.label_channel)), outputCol="features"
    )
    return Pipeline(
        stages=[
            assembler,
            LinearRegression(maxIter=settings.max_iter, regParam=reg_param),
        ]
    )


def pipeline_input(days_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return complete days with a ``label`` column and one named column per predictor."""
    return wide_features(days_df).withColumnRenamed(
        FEATURE_NAMES[label_index(settings.label_channel)], "label"
    )


def fit_instrument(
    days_df: DataFrame, pipeline: Pipeline, settings: Settings = DEFAULTS
) -> PipelineModel:
    """Fit the pipeline on one site's training days. The ``summary`` of the last stage has the RMSE and R squared."""
    training_df = new_folder_path(
        pipeline_input(days_df.where(is_training_day(settings)), settings)
    )
    sites = training_df.select(SITE_KEY).distinct().take(2)
    if not sites:
        raise ValueError(
            f"No complete day lies in the training range {settings.train_days}"
        )
    if len(sites) > 1:
        raise ValueError(
            "The days belong to several sites, which one model would silently pool"
        )
    return pipeline.fit(training_df)


def score_instrument(
    days_df: DataFrame, model: PipelineModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the complete days outside the training range."""
    predictions_df = model.transform(
        pipeline_input(days_df.where(~is_training_day(settings)), settings)
    )
    return with_prediction(predictions_df, F.col("prediction")).select(
        *DAY_KEY, *SCORE_COLUMNS
    )
