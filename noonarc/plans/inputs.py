"""Input DataFrames shared by several job modules."""

from pyspark.sql import DataFrame, SparkSession

from noonarc.operators.features import daily_features, is_training_day
from noonarc.settings import Settings
from noonarc.sources.tables import read_samples


def feature_vectors(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the ``features`` vector for each complete day in ``data_dir``."""
    return daily_features(read_samples(spark, data_dir), settings)


def training_vectors(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the ``feature_vectors`` for the training days, reading only those days' samples."""
    return daily_features(
        read_samples(spark, data_dir).where(is_training_day(settings)), settings
    )
