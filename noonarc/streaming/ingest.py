"""Streaming ingestion: parse raw lines and deduplicate redelivered samples."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import WHOLE_DAY, in_time_window
from noonarc.layout import DAY_KEY
from noonarc.operators.joins import join_lookup
from noonarc.operators.lines import (
    FILE_KINDS,
    PROVENANCE,
    file_family,
    load_lines,
    rejected_lines,
)
from noonarc.sources.results import read_stored
from noonarc.sources.tables import prune_to_days
from noonarc.streaming.job import StreamJob, append_rows, build_foreach_batch_writer
from noonarc.workspace import new_folder_path


def ingest_lines(lines_df: DataFrame, folder: str) -> StreamJob:
    """Write each raw line exactly once, to its family's typed table or to the ``quarantine`` table.

    Each table has its own streaming query, which uses Spark's exactly-once Parquet sink and parses only the
    lines from its own files. The job's result reports stored counts per site and family.
    """
    quarantine_job = append_rows(rejected_lines(lines_df), f"{folder}/quarantine")
    jobs = {
        kind: append_rows(
            load_lines(lines_df, kind, PROVENANCE), f"{folder}/{kind.family}"
        )
        for kind in FILE_KINDS
    }

    def summarise_ingestion() -> DataFrame:
        rejected_df = quarantine_job.result().select(
            "site_id", file_family().alias("family"), F.lit(None).alias("day_no")
        )
        loaded_dfs = (
            job.result().select("site_id", F.lit(kind.family).alias("family"), "day_no")
            for kind, job in jobs.items()
        )
        return (
            reduce(DataFrame.unionByName, loaded_dfs, rejected_df)
            .groupBy("site_id", "family")
            .agg(
                F.count("day_no").alias("n_loaded"),
                F.count_if(F.col("day_no").isNull()).alias("n_quarantined"),
                F.count_distinct("day_no").alias("n_days"),
            )
        )

    return StreamJob(
        [writer for job in (*jobs.values(), quarantine_job) for writer in job.writers],
        summarise_ingestion,
    )


def deduplicate_sky(sky_df: DataFrame, folder: str) -> StreamJob:
    """Store each distinct sky sample once, regardless of how often or how late duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep a second copy of every sample in the state store.
    Instead, each batch deduplicates against the target table, reading only the affected sites and days.
    Writes are idempotent: a batch replayed after a crash appends only the rows that are still missing.
    """
    samples_df = sky_df.where(in_time_window(WHOLE_DAY)).select(
        *DAY_KEY, "frac", "variability"
    )

    def read_target() -> DataFrame:
        return read_stored(sky_df.sparkSession, f"{folder}/table", samples_df.schema)

    def write_batch(_: int, batch_df: DataFrame) -> None:
        affected_days_df = new_folder_path(batch_df.select(DAY_KEY).distinct())
        existing_df = join_lookup(
            prune_to_days(read_target(), affected_days_df),
            affected_days_df,
            DAY_KEY,
            "left_semi",
        )
        # Force a sort-merge join: samples compress so well that Spark would otherwise broadcast millions of rows.
        new_df = batch_df.subtract(existing_df.hint("merge")).hint(
            "rebalance", "day_no"
        )
        new_df.sortWithinPartitions("day_no", "site_id").write.parquet(
            f"{folder}/table", "append", "day_no"
        )

    return StreamJob(
        [build_foreach_batch_writer(samples_df, f"{folder}/checkpoint", write_batch)],
        read_target,
    )
