"""Readers for the fleet's Parquet tables. Each is a file or folder named ``NAME.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.layout import FAMILIES, SampleFamily, Samples
from noonarc.sources.filesystem import qualify_path
from noonarc.sources.results import create_empty_df

SCHEMAS = {
    "diffuse_samples": (
        "site_id BIGINT, channel INT, day_no BIGINT, frac DOUBLE, diffuse_var DOUBLE, diffuse DOUBLE, "
        "received_at TIMESTAMP_NTZ"
    ),
    "ratio_samples": (
        "site_id BIGINT, channel INT, day_no BIGINT, frac DOUBLE, ratio DOUBLE, ratio_var DOUBLE, "
        "received_at TIMESTAMP_NTZ"
    ),
    "sky_samples": "site_id BIGINT, day_no BIGINT, frac DOUBLE, variability DOUBLE, received_at TIMESTAMP_NTZ",
    "raw_lines": (
        "line_id BIGINT, upload_id BIGINT, site_id BIGINT, file_name STRING, line_no BIGINT, "
        "line_text STRING, received_at TIMESTAMP_NTZ"
    ),
    "calendar_days": "site_id BIGINT, day_no BIGINT",
    "fault_reports": (
        "report_id BIGINT, site_id BIGINT, channel INT, first_day_no BIGINT, last_day_no BIGINT, remark STRING"
    ),
    "sites": "site_id BIGINT, site_name STRING, area_id BIGINT",
    "site_setups": "site_id BIGINT, latitude DOUBLE, longitude DOUBLE, utc_offset DOUBLE, wavelengths_nm ARRAY<DOUBLE>",
    "beam_samples": (
        "site_id BIGINT, channel INT, day_no BIGINT, frac DOUBLE, beam DOUBLE, beam_var DOUBLE, "
        "received_at TIMESTAMP_NTZ"
    ),
}

FILE_SCHEMA = "path STRING, length BIGINT, modified TIMESTAMP"

MAX_LISTED_DAYS = 1000
FILES_PER_BATCH = 1000
MAX_FILE_AGE = "36500d"  # By default, a stream skips a new file whose modification time is a week old.


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_series(spark: SparkSession, data_dir: str, family: SampleFamily) -> DataFrame:
    """Read the sample table for one family."""
    return read_table(spark, data_dir, family.table)


def read_samples(spark: SparkSession, data_dir: str) -> Samples:
    """Read the three sample tables."""
    return Samples(*(read_series(spark, data_dir, family) for family in FAMILIES))


def list_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files of the three sample tables as ``FILE_SCHEMA`` rows, with paths relative to ``data_dir``."""
    table_paths = [table_path(data_dir, family.table) for family in FAMILIES]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    relative_path = F.substr(
        "path", F.lit(len(qualify_path(spark, data_dir).rstrip("/")) + 2)
    )
    return files_df.select(
        relative_path.alias("path"),
        "length",
        F.col("modificationTime").alias("modified"),
    )


def read_sample_files(spark: SparkSession, data_dir: str, paths: list[str]) -> Samples:
    """Read samples from a subset of the paths returned by ``list_sample_files``."""

    def read_family(family: SampleFamily) -> DataFrame:
        base_path = table_path(data_dir, family.table)
        schema = StructType.fromDDL(SCHEMAS[family.table])
        files = [
            f"{data_dir}/{path}" for path in paths if path.startswith(family.table)
        ]
        if not files:
            return create_empty_df(spark, schema)
        options = {} if files == [base_path] else {"basePath": base_path}
        return spark.read.schema(schema).options(**options).parquet(*files)

    return Samples(*map(read_family, FAMILIES))


def prune_to_days(df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the days in ``days_df`` before joining them, so the scan can skip other days.

    This is only an I/O optimization. With more than ``MAX_LISTED_DAYS`` days, ``df`` is returned unfiltered.
    """
    days = days_df.select("day_no").dropna().distinct().take(MAX_LISTED_DAYS + 1)
    if len(days) > MAX_LISTED_DAYS:
        return df
    return df.where(
        f"day_no IN ({', '.join(str(day) for (day,) in days)})" if days else "false"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream. A backlog is processed over several micro-batches."""
    # The file source requires a folder or a glob. The braces make this a glob, which also matches a single file.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(glob_pattern)


def stream_samples(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> Samples:
    """Read the three sample tables as streams."""
    return Samples(
        *(
            stream_table(spark, data_dir, family.table, files_per_batch)
            for family in FAMILIES
        )
    )
