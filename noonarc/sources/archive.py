"""Versioned Parquet archive of all samples, partitioned as ``family=<name>/revision=<number>/day_no=<day>``.

Every write creates a revision, and each day is read from the latest committed revision that contains it. Overwriting
a day therefore never affects concurrent readers, and a failed write leaves the archive unchanged. Each revision
lists the current partitions in its ``_current_days`` manifest, so read cost does not grow with the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.functions.values import is_finite
from noonarc.layout import FAMILIES, SampleFamily, Samples
from noonarc.operators.screening import summarise_families
from noonarc.sources.filesystem import (
    create_marker,
    exists,
    list_names,
    read_lines,
    write_lines,
)
from noonarc.sources.results import create_empty_df
from noonarc.sources.tables import SCHEMAS
from noonarc.workspace import run_concurrently

FINISHED_MARKER = "_FINISHED"
DAY_MANIFEST = "_current_days"


def write_archive(samples: Samples, folder: str) -> None:
    """Archive samples unchanged, replacing only the day partitions present in each family's input.

    Samples with a null ``day_no`` form their own partition. Large partitions are split across several
    files, and small ones are written as a single file.
    """
    spark = samples.sky.sparkSession

    def write_revision(family: SampleFamily, series_df: DataFrame) -> str:
        family_folder = _family_folder(folder, family)
        revision = (
            f"revision={max(_list_revisions(spark, family_folder), default=0) + 1}"
        )
        path = f"{family_folder}/{revision}"
        series_df.hint("rebalance", "day_no").write.partitionBy("day_no").parquet(path)
        new_parts = [
            f"{revision}/{name}"
            for name in list_names(spark, path)
            if name.startswith("day_no=")
        ]
        by_day = {
            part.partition("/")[2]: part
            for part in [*(_current_days(spark, family_folder) or []), *new_parts]
        }
        write_lines(spark, f"{path}/{DAY_MANIFEST}", by_day.values())
        return path

    for revision_path in run_concurrently(spark, write_revision, FAMILIES, samples):
        create_marker(spark, f"{revision_path}/{FINISHED_MARKER}")


def read_archive(spark: SparkSession, folder: str) -> Samples:
    """Read the archived series. Filters on ``day_no`` use partition pruning."""

    def read_family(family: SampleFamily) -> DataFrame:
        family_folder = _family_folder(folder, family)
        schema = StructType.fromDDL(SCHEMAS[family.table])
        partitions = _current_days(spark, family_folder)
        if partitions is None:
            raise FileNotFoundError(f"Nothing has been archived in {family_folder}")
        if not partitions:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", family_folder)
        return reader.parquet(
            *(f"{family_folder}/{part}" for part in partitions)
        ).select(schema.names)

    return Samples(*run_concurrently(spark, read_family, FAMILIES))


def build_archive_manifest(archived: Samples) -> DataFrame:
    """Return each partition's row count, site count, and the count and range of its finite readings."""
    finite_reading = F.when(is_finite("reading"), F.col("reading"))

    def summarise_partitions(series_df: DataFrame) -> DataFrame:
        return series_df.groupBy("family", "day_no").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("site_id").alias("n_sites"),
            F.count(finite_reading).alias("n_finite"),
            F.min(finite_reading).alias("min_reading"),
            F.max(finite_reading).alias("max_reading"),
        )

    return summarise_families(archived, summarise_partitions)


def _family_folder(folder: str, family: SampleFamily) -> str:
    return f"{folder}/family={family.name}"


def _list_revisions(spark: SparkSession, family_folder: str) -> list[int]:
    names = list_names(spark, family_folder)
    return sorted(
        int(name.removeprefix("revision="))
        for name in names
        if name.startswith("revision=")
    )


def _current_days(spark: SparkSession, family_folder: str) -> list[str] | None:
    """Return the day partitions in the latest committed revision's manifest, or None if nothing is committed."""
    for revision in reversed(_list_revisions(spark, family_folder)):
        if exists(spark, f"{family_folder}/revision={revision}/{FINISHED_MARKER}"):
            return read_lines(
                spark, f"{family_folder}/revision={revision}/{DAY_MANIFEST}"
            )
    return None
