"""Filter wide rows by an id set of any size without shuffling them, using only built-in Spark functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 256 << 20
BLOCK_BYTES = 4096  # The size of Spark's bitmaps.
BITS_PER_ID = 24
MAX_PROBES = 4


def bloom_filter_by_ids(
    df: DataFrame, ids: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids``, plus false positives, using a broadcast blocked Bloom filter.

    The filter is capped at ``max_bytes``, with a minimum of one block. By default, the false positive rate is 1 in
    2,000 for up to 90 million ids and 1 in 8 for 500 million. ``ids`` is read twice.
    """
    n_ids = max(ids.count(), 1)
    n_blocks = max(
        1,
        min(math.ceil(n_ids * BITS_PER_ID / 8 / BLOCK_BYTES), max_bytes // BLOCK_BYTES),
    )
    n_probes = max(
        1, min(round(8 * BLOCK_BYTES * n_blocks / n_ids * math.log(2)), MAX_PROBES)
    )
    block_index = F.pmod(F.xxhash64("doc_id"), n_blocks)
    bit_positions = [
        F.pmod(F.xxhash64(F.lit(probe), "doc_id"), 8 * BLOCK_BYTES)
        for probe in range(n_probes)
    ]

    blocks = (
        ids.select("doc_id", block_index.alias("_block"))
        .repartition("_block")
        .withColumn("bit", F.explode(F.array(*bit_positions)))
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )
    has_all_bits = F.least(
        F.lit(True), *(_is_bit_set(position.cast("int")) for position in bit_positions)
    )
    return df.join(
        F.broadcast(blocks),
        (block_index == F.col("_block")) & has_all_bits,
        "left_semi",
    )


def _is_bit_set(position: Column) -> Column:
    byte = F.substring(F.col("_bitmap"), F.shiftright(position, 3) + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1
