"""Read and write Parquet result tables. Existing folders are never overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.sources.filesystem import exists


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(folder, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_stored(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if no batch has been written yet."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The filter lets the optimizer detect the empty relation and eliminate its joins."""
    return spark.createDataFrame([], schema).where(F.lit(False))
