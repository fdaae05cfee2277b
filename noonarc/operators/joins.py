"""Skew-aware joins between a lookup table with one row per key and a much larger table that may have hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.operators.sieves import split_by_bloom_filter
from noonarc.workspace import new_folder_path

# Lookup tables have only a few numeric columns, so this many rows stay below about 100 MB.
MAX_BROADCAST_ROWS = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    The lookup is materialised and counted, then broadcast if it is small enough. Otherwise only the hot keys
    are broadcast: those with more rows than the average partition, so they cannot outnumber the partitions.
    Their rows are joined without a shuffle, and the remaining, unskewed rows use a shuffle hash join.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        size: A lookup column holding each key's row count in ``df``. Avoids an extra pass to count the rows.
    """
    lookup = new_folder_path(lookup)
    if lookup.count() <= max_broadcast_rows:
        return _null_safe_join(df, F.broadcast(lookup), keys, how)
    return _join_large_lookup(df, lookup, keys, how, max_broadcast_rows, size)


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join like ``join_lookup`` when few rows match. A Bloom filter keeps most unmatched rows out of any shuffle."""
    lookup = new_folder_path(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return _null_safe_join(df, F.broadcast(lookup), keys, how)

    key_hashes = lookup.select(
        F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))
    )
    candidates, unmatched = split_by_bloom_filter(df, F.xxhash64(*keys), key_hashes)
    joined = _join_large_lookup(
        candidates, lookup, keys, how, MAX_BROADCAST_ROWS, size=None
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _join_large_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    max_broadcast_rows: int,
    size: str | None,
) -> DataFrame:
    key_counts = (
        lookup.select(*keys, F.col(size).alias("count"))
        if size
        else new_folder_path(df.groupBy(keys).count())
    )
    total_rows, max_key_rows = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    skew_threshold = total_rows / min(get_shuffle_partitions(df), max_broadcast_rows)
    if max_key_rows <= skew_threshold:
        return _null_safe_join(df, lookup.hint("shuffle_hash"), keys, how)

    hot_keys = F.broadcast(
        key_counts.where(F.col("count") > skew_threshold).select(keys)
    )
    hot_lookup = F.broadcast(_null_safe_join(lookup, hot_keys, keys, "left_semi"))
    hot_joined = _null_safe_join(
        _null_safe_join(df, hot_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    cold_joined = _null_safe_join(
        _null_safe_join(df, hot_keys, keys, "left_anti"),
        lookup.hint("shuffle_hash"),
        keys,
        how,
    )
    return hot_joined.unionByName(cold_joined)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
