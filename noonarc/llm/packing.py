"""Pack documents into as few training sequences as possible, without splitting documents that fit in one sequence."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.llm.documents import MAX_BROADCAST_IDS, with_join_hint
from noonarc.llm.packing_plan import PackingPattern, plan_packing
from noonarc.llm.skew import with_shuffled_offsets
from noonarc.sources.results import publish_table
from noonarc.workspace import new_scratch_folder

PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "from_rank",
        "to_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    max_broadcast_pieces: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``. Unused space is always at the end of a sequence.

    Spark computes a histogram of piece lengths, with at most ``capacity`` entries, from which ``plan_packing`` builds
    one plan for the whole corpus. Pieces are then ranked within each length and assigned to slots by rank.

    Pieces of equal length are placed in a deterministic pseudorandom order. Duplicate rows each get their own slot. The
    result reads the pieces from a ``new_scratch_folder``, so write it within a ``scratch_scope`` to ensure cleanup.

    Args:
        pieces: ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize_into_pieces``. Other columns are
            passed through.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    row_id_col = "_row".ljust(
        1 + max(map(len, pieces.columns)), "_"
    )  # Longer than any column name, to avoid collisions.
    spark = pieces.sparkSession
    key_cols = ["doc_id", "piece", row_id_col]
    # Stage as Parquet so that column pruning skips the token ids when computing placements.
    with_row_ids = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    staged = publish_table(with_row_ids, new_scratch_folder(spark, "pieces"))
    lengths = staged.select(*key_cols, "length")

    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = dict(lengths.groupBy(valid_length).count().collect())
    placements = (
        with_shuffled_offsets(
            lengths, "rank", "length", F.lit(1), F.xxhash64("doc_id", "piece"), key_cols
        )
        .join(
            F.broadcast(
                spark.createDataFrame(
                    _build_placement_table(plan_packing(counts, capacity))
                )
            ),
            "length",
        )
        .where("rank >= from_rank AND rank < to_rank")
        .selectExpr(
            row_id_col,
            "first_sequence + (rank - from_rank) div copies AS sequence_id",
            "first_offset + (rank - from_rank) % copies * length AS offset",
        )
    )
    return staged.join(
        with_join_hint(placements, sum(counts.values()), max_broadcast_pieces),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces per ``sequence_id``, and list their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_placement_table(plan: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, with the range of piece ranks assigned to it."""
    rows, next_rank, sequence_id = [], {}, 0
    for pattern in plan:
        offset = 0
        for length, copies in sorted(pattern.contents.items(), reverse=True):
            from_rank = next_rank.get(length, 0)
            next_rank[length] = from_rank + copies * pattern.sequences
            rows.append(
                dict(
                    zip(
                        PLACEMENT_SCHEMA.names,
                        (
                            length,
                            from_rank,
                            next_rank[length],
                            copies,
                            sequence_id,
                            offset,
                        ),
                        strict=True,
                    )
                )
            )
            offset += copies * length
        sequence_id += pattern.sequences
    return pa.Table.from_pylist(rows, PLACEMENT_SCHEMA)
