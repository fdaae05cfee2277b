"""Pre-filters that isolate the rows that need a shuffle, so all other rows stay in their input partition.

A pre-filter may produce false positives, but never false negatives. Candidate rows still go through the
exact join or aggregation, so pre-filtering affects only performance, not results.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.workspace import new_folder_path

# Blocked Bloom filter: all of a key's bits are in one 64-bit word. At most this many (index, word) rows are broadcast.
BLOOM_FILTER_WORDS = 500_000
BITS_PER_KEY = 3

HOURS_PER_DAY = 24
WORDS_PER_HOUR = 8  # Roughly one bit per seven seconds.


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit ``key_hash`` may be in the single-column ``hashes_df``, and the rest."""
    bloom_df = new_folder_path(
        hashes_df.toDF("hash")
        .groupBy(_word_index(F.col("hash")).alias("sieve_word"))
        .agg(F.bit_or(_bit_mask(F.col("hash"))).alias("sieve_bits"))
    )
    row_hash = F.col("sieve_hash")
    joined_df = df.withColumn("sieve_hash", key_hash).join(
        F.broadcast(bloom_df), _word_index(row_hash) == bloom_df.sieve_word, "left"
    )
    is_candidate = F.isnotnull("sieve_bits") & (
        _bit_mask(row_hash).bitwiseAND(F.bitwise_not("sieve_bits")) == 0
    )
    # The nondeterministic predicate stops Spark from pushing a later semi or anti join and its shuffle below the filter.
    candidates_df = joined_df.where(is_candidate).where(F.spark_partition_id() >= 0)
    return candidates_df.select(df.columns), joined_df.where(~is_candidate).select(
        df.columns
    )


def hour_hash(keys: Sequence[str]) -> Column:
    """Hash ``keys`` together with the hour of day derived from ``frac``."""
    return F.xxhash64(*keys, F.floor(F.col("frac") * HOURS_PER_DAY))


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], min_copies: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Split samples with a valid time into those whose ``keys`` and ``frac`` may occur ``min_copies`` times, and the rest.

    Each sample sets the bit for its time slot in an hourly bitmap. Duplicates set the same bit, so an hour with as many
    set bits as samples has no duplicates. Hours are classified as a whole, and those from a logger that samples faster
    than the bitmap's resolution become candidates too.
    """
    bit_index = F.floor(F.col("frac") * HOURS_PER_DAY * (64 * WORDS_PER_HOUR)) % (
        64 * WORDS_PER_HOUR
    )
    word_exprs = (
        f"bit_or(if(tick >> 6 = {word}, shiftleft(1L, tick & 63), 0))"
        for word in range(WORDS_PER_HOUR)
    )
    n_set_bits = F.expr(" + ".join(f"bit_count({word})" for word in word_exprs))
    by_hour = df.withColumn("tick", bit_index.cast("int")).groupBy(
        hour_hash(keys).alias("hour")
    )
    candidate_hours_df = by_hour.agg((F.count("*") - n_set_bits).alias("excess")).where(
        F.col("excess") >= min_copies - 1
    )
    return split_by_bloom_filter(df, hour_hash(keys), candidate_hours_df.select("hour"))


def _word_index(key_hash: Column) -> Column:
    return F.pmod(key_hash, BLOOM_FILTER_WORDS)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
