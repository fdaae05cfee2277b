"""Helpers for reading a corpus and applying an operator's keep/drop decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.sources.tables import table_path
from noonarc.workspace import new_folder_path

MAX_BROADCAST_IDS = 1_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols`` from rows with a non-null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitized_text(), *extra_cols
    )


def with_join_hint(
    ids: DataFrame, n_rows: int, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Add a join hint to a narrow DataFrame so that joining on id never sorts the wide side.

    Broadcast it if it is small enough. Otherwise use a shuffle hash join, which shuffles the wide side once.
    """
    return ids.hint("broadcast" if n_rows <= max_broadcast_ids else "shuffle_hash")


def filter_documents(
    docs: DataFrame, keep_flags: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return one row of ``docs`` for each id flagged as ``kept``.

    Args:
        keep_flags: ``doc_id`` and ``kept`` for every row of ``docs`` with a non-null id.
    """
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_duplicated = new_folder_path(
        flags_by_id.where(~F.col("kept") | (F.col("n") > 1))
    )
    n_excluded, n_duplicated = dropped_or_duplicated.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    excluded_ids = with_join_hint(
        dropped_or_duplicated.select("doc_id"), n_excluded, max_broadcast_ids
    )
    unique_docs = docs.where(F.col("doc_id").isNotNull()).join(
        excluded_ids, "doc_id", "left_anti"
    )
    if not n_duplicated:
        return unique_docs
    duplicate_docs = docs.join(
        dropped_or_duplicated.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id"]))


def repeat_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id``, then return each document once per occurrence of its id in ``ids``."""
    unique_docs = filter_documents(
        docs, select_texts(docs).withColumn("kept", F.lit(True))
    )
    ids = new_folder_path(ids.select("doc_id"))
    return unique_docs.join(with_join_hint(ids, ids.count()), "doc_id")
