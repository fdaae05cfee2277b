"""Jobs that ingest raw files and store samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.operators import lines
from noonarc.operators.quality import count_screened
from noonarc.sources.archive import build_archive_manifest, read_archive, write_archive
from noonarc.sources.filesystem import require_paths_absent
from noonarc.sources.results import publish_table
from noonarc.sources.site_folders import (
    list_site_folders,
    read_site_files,
    read_site_folders,
)
from noonarc.sources.tables import read_samples, read_table, table_path
from noonarc.streaming.deliveries import DiffuseStore
from noonarc.workspace import resolve_output_folder, resolve_resumable_folder


def import_site_folders(
    spark: SparkSession, input_dir: str, data_dir: str
) -> DataFrame:
    """Import raw instrument files into the tables in ``data_dir`` that downstream jobs read.

    Writes ``calendar_days`` and the three sample tables, whose ``received_at`` is set to the current time. Parsing is
    as strict as in ``score_site_folders``. Returns the ``screening_funnel`` of the stored samples.
    """
    tables = {
        family.table: series.withColumn("received_at", F.localtimestamp())
        for family, series in read_site_folders(spark, input_dir).by_family()
    }
    tables["calendar_days"] = read_site_files(spark, input_dir, lines.CALENDAR_FILES)
    require_paths_absent(spark, *(table_path(data_dir, name) for name in tables))
    for name, df in tables.items():
        publish_table(df, table_path(data_dir, name))
    return count_screened(read_samples(spark, data_dir))


def check_site_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate that a folder has a consistent layout and all 13 files for every site, without reading the files.

    Returns the site IDs. A missing or misplaced file fails the job with its path; an empty file passes. Jobs that
    read site folders run the same check first.
    """
    return spark.createDataFrame(
        zip(list_site_folders(spark, input_dir).site_ids), "site_id BIGINT"
    )


def load_diffuse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of uploaded irradiance files into diffuse samples.

    Returns one row per line, with the channel taken from the file name. A line is valid if it starts with four
    numbers, the first of which is a whole day number. No screening or deduplication is applied.
    """
    return lines.load_lines(
        read_table(spark, data_dir, "raw_lines"), lines.DIFFUSE_FILES
    )


def load_ratio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of uploaded direct-to-diffuse files into ratio samples.

    Like ``load_diffuse_files``, but in these files the reading comes before its variability.
    """
    return lines.load_lines(read_table(spark, data_dir, "raw_lines"), lines.RATIO_FILES)


def load_sky_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of uploaded variability files into sky samples.

    Like ``load_diffuse_files``, but with three numbers per line and no channel.
    """
    return lines.load_lines(read_table(spark, data_dir, "raw_lines"), lines.SKY_FILES)


def load_calendar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each instrument's days in service from its uploaded calendar files.

    Returns one row per site and day, with the number of lines that list that day.
    """
    return lines.load_calendar(read_table(spark, data_dir, "raw_lines"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write invalid raw lines and their rejection reasons to a quarantine table, and return that table.

    Each row holds one unmodified line. The reason is ``unknown_file``, ``too_few_fields``, ``bad_number`` (with its
    ``field_no``) or ``bad_day``. Blank lines do not count as invalid.
    """
    rejected_lines = lines.rejected_lines(read_table(spark, data_dir, "raw_lines"))
    return publish_table(
        rejected_lines, resolve_output_folder(spark, output_dir, "quarantine")
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file would pass strict parsing, and report its first invalid line if not.

    Returns one row per upload, with its total, blank and invalid line counts. It is ``accepted`` if no line is invalid.
    """
    return lines.check_uploads(read_table(spark, data_dir, "raw_lines"))


def missing_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each instrument's 13 input files are missing, to distinguish failed uploads from inactivity.

    Returns one row per site and required file. ``status`` is ``absent`` if the file was never uploaded, ``refused`` if
    no upload of it was accepted, and ``present`` otherwise. A site is ready once all of its files are present.
    """
    return lines.required_file_statuses(
        validate_uploads(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def build_sample_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive all samples, partitioned by family and day, and return the archive manifest.

    The manifest has one row per family and day, including samples with no day. It gives the row and site counts, and
    the count and range of finite readings. Each day's partition can be read or overwritten independently.
    """
    folder = resolve_resumable_folder(spark, output_dir, "archive")
    write_archive(read_samples(spark, data_dir), folder)
    return build_archive_manifest(read_archive(spark, folder))


def upsert_diffuse_deliveries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded irradiance lines into the stored samples.

    Returns one row per site, channel and timestamp, holding the most recently received version. ``origin`` shows
    whether it was already ``stored``, or was ``updated`` or ``inserted`` by an upload. The merge is idempotent.
    """
    store = DiffuseStore(spark, resolve_resumable_folder(spark, output_dir, "diffuse"))
    store.merge(read_table(spark, data_dir, "diffuse_samples"))
    store.merge(
        lines.load_lines(
            read_table(spark, data_dir, "raw_lines"),
            lines.DIFFUSE_FILES,
            lines.PROVENANCE,
        )
    )
    return store.read()
