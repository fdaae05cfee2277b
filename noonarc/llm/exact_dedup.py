"""Exact deduplication by progressive refinement, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.llm.documents import filter_documents, select_texts
from noonarc.llm.id_filter import MAX_FILTER_BYTES, bloom_filter_by_ids
from noonarc.llm.skew import group_sizes, salted_join
from noonarc.workspace import new_folder_path

# Every run of ASCII white space but a lone blank, which is most of them and needs no replacing.
WHITESPACE_TO_NORMALISE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

# The same result in plain SQL, for DuckDB.
DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def normalise_whitespace(text: Column | str) -> Column:
    """A text with each run of ASCII white space replaced by one blank. Nothing is trimmed."""
    return F.regexp_replace(text, WHITESPACE_TO_NORMALISE, " ")


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 256,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    audit: bool = False,
) -> DataFrame:
    """Group the documents whose normalised texts are equal. Of each group, the smallest ``doc_id`` is kept.

    Documents are grouped by length, those that are not alone by a hash of their beginning, and only those that are
    still not alone are fetched again for a digest of their whole text. No text is ever shuffled.

    Null and empty texts form one group. A repeated row counts in its group's size and gets its verdict again.

    Args:
        max_filter_bytes: The most that is broadcast to tell the second scan which documents are still not alone.
        audit: Also give every row the SHA-256 of its normalised text, as ``text_sha256``. No verdict rests on it.

    Returns:
        ``doc_id, keep_id, group_size, kept`` for every row.
    """
    texts = select_texts(docs)
    audited = {"text_sha256": F.sha2("text", 256)} if audit else {}
    sketch = {
        "length": F.octet_length("text"),
        "prefix": F.xxhash64(F.substring("text", 1, prefix_chars)),
    }
    sketches = new_folder_path(
        texts.withColumn("text", normalise_whitespace("text"))
        .withColumns(sketch | audited)
        .drop("text")
    )
    survivors = sketches.drop(*audited)
    for keys in (["length"], ["length", "prefix"]):
        shared = new_folder_path(group_sizes(survivors, keys).where("n > 1"))
        survivors = new_folder_path(
            salted_join(survivors, shared, keys, ["doc_id"], "left_semi")
        )

    digests = new_folder_path(compute_digests(texts, survivors, max_filter_bytes))
    groups = new_folder_path(
        group_sizes(digests, ["digest"], F.min("doc_id").alias("keep_id"))
    )
    copies = salted_join(
        digests, groups.withColumn("group_size", F.col("n")), ["digest"], ["doc_id"]
    )
    group_of = copies.groupBy("doc_id").agg(
        F.min(F.struct("keep_id", "group_size")).alias("copies")
    )

    keep_id = F.coalesce("copies.keep_id", "doc_id")
    return sketches.join(group_of, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies.group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        *audited,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, unchanged. A repeated row stays once."""
    return filter_documents(docs, find_exact_duplicates(docs))


def compute_digests(
    texts: DataFrame, survivors: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The ``digest`` of each survivor's whole text. The few others that slip through end up in groups of one."""
    fetched = bloom_filter_by_ids(texts, survivors, max_filter_bytes)
    return fetched.select(
        "doc_id", F.unhex(F.sha2(normalise_whitespace("text"), 256)).alias("digest")
    )
