"""Line-level deduplication: align each document with earlier ones and remove the blocks of lines they share."""

from array import array
from bisect import bisect_left, bisect_right
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.llm.cutting import remove_ranges
from noonarc.llm.documents import select_texts
from noonarc.llm.patience import IndexedLines, find_common_blocks
from noonarc.llm.skew import SALT_COLUMN, group_sizes, salted_join
from noonarc.llm.tasks import map_rows
from noonarc.operators.joins import get_shuffle_partitions
from noonarc.workspace import new_folder_path

PADDING_CHARS = " \t\r\x0b\x0c"
MIN_BATCH_LINES = 256
PAIR_COLUMNS = ["doc_id", "earlier", "n_lines", "earlier_lines"]
BLOCKS_SCHEMA = "blocks ARRAY<STRUCT<doc_id: BIGINT, start: INT, end: INT>>"


class Outline:
    """A document's line hashes, indexed for reuse across alignments."""

    def __init__(
        self, doc_id: int, hashes: list[int], sizes: list[int], widths: list[int]
    ) -> None:
        self.doc_id = doc_id
        self.lines = IndexedLines(hashes)
        self.sizes = sizes
        self.edges = [0, *accumulate(width + 1 for width in widths)]
        self.edges[-1] -= 1

    def shared_blocks(
        self, other: "Outline", min_chars: int
    ) -> list[tuple[int, int, int]]:
        """Return the later document's ``doc_id`` and range for each common block of at least ``min_chars``."""
        earlier, later = (self, other) if self.doc_id < other.doc_id else (other, self)
        return [
            (later.doc_id, later.edges[block.start], later.edges[block.stop])
            for block in find_common_blocks(earlier.lines, later.lines)
            if sum(later.sizes[block.start : block.stop]) >= min_chars
        ]


def remove_aligned_blocks(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Align overlapping documents by patience diff and remove their common blocks from the one with the larger id.

    Lines are trimmed before comparison. The first document containing a line always keeps it. Line frequency only
    affects candidate selection, so a block is removed whether it occurs in two documents or millions. Null texts are
    returned empty. Repeated input rows are not deduplicated against each other, and each gets the same result.

    Args:
        min_chars: Minimum total length of shared lines to pair two documents, and minimum length of a removed block.

    Returns:
        For every row, ``doc_id``, the remaining ``text``, ``removed_chars`` and the ``removed`` ranges.
    """
    texts = select_texts(docs)
    signatures = new_folder_path(_compute_line_signatures(texts))
    pairs = find_candidate_pairs(signatures, min_chars)

    def align_batch(host: dict, guests: list[dict]) -> list:
        longer_doc = Outline(**host)
        return [
            [
                block
                for shorter_doc in guests
                for block in longer_doc.shared_blocks(Outline(**shorter_doc), min_chars)
            ]
        ]

    aligned = map_rows(
        build_alignment_batches(pairs, signatures),
        align_batch,
        ["host", "guests"],
        BLOCKS_SCHEMA,
    )
    return remove_ranges(texts, aligned.select(F.inline("blocks")))


def find_candidate_pairs(signatures: DataFrame, min_chars: int) -> DataFrame:
    """Return candidate pairs of ``doc_id`` and ``earlier``, with line counts ``n_lines`` and ``earlier_lines``.

    Documents sharing a line or shingle are paired only with the first document containing it, rather than all-to-all.
    Shingles find documents that share a block whose individual lines first occur elsewhere.
    """
    return (
        _pair_by_rarest_line(signatures, min_chars)
        .unionByName(_pair_by_shingle(signatures, min_chars))
        .distinct()
    )


def line_shingles(sizes: list[int], min_chars: int) -> set[tuple[int, int]]:
    """Return the line ranges to hash as shingles: the whole document, plus at most three per non-blank line.

    These are the shortest ranges of ``min_chars`` or more that start at the line with at least two or three non-blank
    lines, or end at it with at least two. Any large enough multi-line block is therefore covered by shingles within it.
    """
    nonblank_indices = [index for index, size in enumerate(sizes) if size]
    prefix_sums = [0, *accumulate(filter(None, sizes))]
    shingles = {(0, len(sizes))} if prefix_sums[-1] >= min_chars else set()
    for i in range(len(nonblank_indices)):
        min_stop = bisect_left(prefix_sums, prefix_sums[i] + min_chars)
        max_start = bisect_right(prefix_sums, prefix_sums[i + 1] - min_chars) - 1
        for start, stop in (
            (i, max(min_stop, i + 2)),
            (i, max(min_stop, i + 3)),
            (min(max_start, i - 1), i + 1),
        ):
            if start >= 0 and stop <= len(nonblank_indices):
                shingles.add((nonblank_indices[start], nonblank_indices[stop - 1] + 1))
    return shingles


def build_alignment_batches(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Group the pairs' signatures into rows of one longer document (``host``) and a batch of shorter ones (``guests``).

    A batch has about as many lines as the longer document. Row size is therefore independent of the number of
    candidates, and the cost of a pair is roughly proportional to the line count of its shorter document.
    """
    is_later_longer = F.col("n_lines") > F.col("earlier_lines")
    oriented_pairs = new_folder_path(
        pairs.select(
            F.when(is_later_longer, F.col("doc_id"))
            .otherwise(F.col("earlier"))
            .alias("host_id"),
            F.when(is_later_longer, F.col("earlier"))
            .otherwise(F.col("doc_id"))
            .alias("guest_id"),
            F.greatest("n_lines", "earlier_lines", F.lit(MIN_BATCH_LINES)).alias(
                "party_lines"
            ),
            F.least("n_lines", "earlier_lines").alias("guest_lines"),
        )
    )
    n_batches = F.ceil(F.sum("guest_lines") / F.max("party_lines")).alias("n_parties")
    batch_counts = new_folder_path(group_sizes(oriented_pairs, ["host_id"], n_batches))
    longer_docs, shorter_docs = (
        signatures.select(
            F.col("doc_id").alias(f"{role}_id"), F.struct("*").alias(role)
        )
        for role in ("host", "guest")
    )

    n_partitions = get_shuffle_partitions(signatures)
    batch_id = F.pmod(F.xxhash64("guest_id"), "n_parties")
    assigned_pairs = salted_join(
        oriented_pairs, batch_counts, ["host_id"], ["guest_id"]
    ).withColumn("party", batch_id)
    batches = (
        salted_join(
            assigned_pairs,
            shorter_docs,
            ["guest_id"],
            ["host_id"],
            sizes=group_sizes(oriented_pairs, ["guest_id"]),
        )
        .withColumn(SALT_COLUMN, F.col("party") % n_partitions)
        .repartition("host_id", SALT_COLUMN)
        .groupBy("host_id", SALT_COLUMN, "party")
        .agg(F.collect_list("guest").alias("guests"))
    )
    salts = F.explode(
        F.sequence(F.lit(0), F.least("n_parties", F.lit(n_partitions)) - 1)
    )
    replicated_docs = longer_docs.join(batch_counts, "host_id").withColumn(
        SALT_COLUMN, salts
    )
    return batches.join(replicated_docs.hint("merge"), ["host_id", SALT_COLUMN]).select(
        "host", "guests"
    )


def _pair_by_rarest_line(signatures: DataFrame, min_chars: int) -> DataFrame:
    """For each large enough span of duplicate lines, pair its document with the first one containing its rarest line.

    That document is the most likely to share the whole span; frequency ties go to the first line. A span may combine
    lines from several documents, so any other document in which enough of the lines first occur is paired too.
    """
    nonblank_lines = F.filter(
        F.arrays_zip("hashes", "sizes"), lambda line: line.sizes > 0
    )
    indexed_lines = F.transform(
        nonblank_lines,
        lambda line, i: F.struct(
            line.hashes.alias("hash"), line.sizes.alias("size"), i.alias("place")
        ),
    )
    # Sorting makes a document's duplicate lines adjacent.
    flagged_lines = F.transform(
        "lines",
        lambda line, i: line.withField(
            "again", line.hash.eqNullSafe(F.get("lines", i - 1).hash)
        ),
    )
    lines = signatures.select(
        "doc_id",
        F.size("hashes").alias("n_lines"),
        F.sort_array(indexed_lines).alias("lines"),
    )
    lines = lines.select("doc_id", "n_lines", F.inline(flagged_lines))

    doc_window = Window.partitionBy("doc_id").orderBy("place")
    span_window = Window.partitionBy("doc_id", "stretch")
    is_rarest = (
        F.col("place") == F.min(F.struct("n_holders", "place")).over(span_window).place
    )
    duplicate_lines = (
        _with_first_occurrence(lines, F.count_if(~F.col("again")).alias("n_holders"))
        .withColumn("stretch", F.col("place") - F.row_number().over(doc_window))
        .withColumn("leads", is_rarest & (F.sum("size").over(span_window) >= min_chars))
    )
    is_candidate = F.bool_or("leads") | (
        F.sum(F.when(~F.col("again"), F.col("size"))) >= min_chars
    )
    return (
        duplicate_lines.groupBy(PAIR_COLUMNS)
        .agg(is_candidate.alias("overlaps"))
        .where(F.col("overlaps"))
        .select(PAIR_COLUMNS)
    )


def _pair_by_shingle(signatures: DataFrame, min_chars: int) -> DataFrame:
    """Pair each document with the first one containing each of its ``line_shingles``, regardless of frequency."""

    def hash_shingles(hashes: list[int], sizes: list[int]) -> tuple:
        line_hashes = array("q", hashes)
        digests = {
            xxhash.xxh3_64_intdigest(line_hashes[start:stop])
            for start, stop in line_shingles(sizes, min_chars)
        }
        return len(line_hashes), [digest - 2**63 for digest in digests]

    shingle_hashes = map_rows(
        signatures.drop("widths"),
        hash_shingles,
        ["hashes", "sizes"],
        "n_lines INT, runs ARRAY<BIGINT>",
    )
    return _with_first_occurrence(
        shingle_hashes.select("doc_id", "n_lines", F.explode("runs").alias("hash"))
    ).select(PAIR_COLUMNS)


def _with_first_occurrence(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep rows whose ``hash`` occurs in an earlier document, adding the first such one and per-hash ``aggregates``."""
    first_occurrence = F.min("doc_id").alias("earlier"), F.min_by(
        "n_lines", "doc_id"
    ).alias("earlier_lines")
    duplicate_hashes = new_folder_path(
        group_sizes(df, ["hash"], *first_occurrence, *aggregates).where("n > 1")
    )
    return salted_join(df, duplicate_hashes, ["hash"], ["doc_id"]).where(
        "doc_id > earlier"
    )


def _compute_line_signatures(texts: DataFrame) -> DataFrame:
    """Compute each document's trimmed line hashes and lengths (``sizes``), and untrimmed lengths (``widths``)."""
    lines = texts.select("doc_id", F.split("text", "\n").alias("lines"))
    lines = lines.withColumn(
        "bare", F.transform("lines", lambda line: F.btrim(line, F.lit(PADDING_CHARS)))
    )
    signatures = lines.select(
        "doc_id",
        F.transform("bare", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("bare", lambda line: F.length(line)).alias("sizes"),
        F.transform("lines", lambda line: F.length(line)).alias("widths"),
    )
    return signatures.dropDuplicates(["doc_id"])
