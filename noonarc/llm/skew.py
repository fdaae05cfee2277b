"""Skew-resistant joins and running totals that stay distributed when one key holds a large fraction of the rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.operators.joins import get_shuffle_partitions
from noonarc.workspace import new_folder_path

SALT_COLUMN = "_salt"
MIN_ROWS_PER_SALT = 64
MAX_HOT_KEYS = 100_000


class Salting(NamedTuple):
    """The hot keys of a table and the number of salt buckets for each."""

    hot: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, sizes: DataFrame, keys: list[str]) -> "Salting":
        """Build a ``Salting`` from the per-key row counts ``n``. Keys must be fixed-width and non-null.

        A hot key holds more than ``1 / MAX_HOT_KEYS`` of all rows, so fewer than ``MAX_HOT_KEYS`` keys are broadcast.
        """
        total_rows = sizes.agg(F.sum("n")).first()[0] or 0
        num_salts = F.least(
            F.ceil(F.col("n") / MIN_ROWS_PER_SALT), F.lit(get_shuffle_partitions(sizes))
        )
        is_hot = F.col("n") > max(MIN_ROWS_PER_SALT, total_rows / MAX_HOT_KEYS)
        return cls(
            F.broadcast(
                sizes.where(is_hot).select(*keys, num_salts.alias(SALT_COLUMN))
            ),
            keys,
        )

    def deal(self, df: DataFrame, salt_by: list[str]) -> DataFrame:
        """Assign each row a salt by hashing ``salt_by``, the columns that vary among rows with the same key."""
        return self._with_salt_counts(df).withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(*salt_by), SALT_COLUMN)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_salt_counts(df).withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COLUMN) - 1))
        )

    def _with_salt_counts(self, df: DataFrame) -> DataFrame:
        return df.join(self.hot, self.keys, "left").fillna({SALT_COLUMN: 1})


def group_sizes(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Compute the row count ``n`` and any extra aggregates per key, with partial aggregation before the shuffle."""
    return df.groupBy(keys).agg(F.count("*").alias("n"), *aggregates)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key, applying ``Salting`` to the hot keys.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        sizes: Per-key row counts in column ``n``. Defaults to ``lookup_df``. Scanned multiple times.
    """
    salting = Salting.of(lookup_df if sizes is None else sizes, keys)
    return (
        salting.deal(df, salt_by)
        .join(salting.copy(lookup_df.drop("n")), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def with_offsets(
    df: DataFrame,
    output_col: str,
    key: str,
    weight: Column,
    bucket: Column,
    order_by: list,
) -> DataFrame:
    """Add ``output_col``, the exclusive running total of ``weight`` per key, ordered by ``bucket`` then ``order_by``.

    Each bucket is summed independently, and only the bucket totals are combined. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_lane", bucket)
    bucket_totals = bucketed.groupBy(key, "_lane").agg(F.sum(weight).alias("_before"))
    key_window = Window.partitionBy(key).orderBy("_lane")
    bucket_offsets = bucket_totals.withColumn(
        "_before", F.sum("_before").over(key_window) - F.col("_before")
    )
    bucket_window = (
        Window.partitionBy(key, "_lane")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("_before") + F.sum(weight).over(bucket_window) - weight
    return (
        bucketed.join(bucket_offsets, [key, "_lane"])
        .withColumn(output_col, offset)
        .drop("_lane", "_before")
    )


def with_shuffled_offsets(
    df: DataFrame,
    output_col: str,
    key: str,
    weight: Column,
    sort_hash: Column,
    tiebreakers: list,
) -> DataFrame:
    """Apply ``with_offsets`` ordered by the 64-bit ``sort_hash``. The order is independent of the number of buckets."""
    bucket = F.shiftright(sort_hash, 64 - get_shuffle_partitions(df).bit_length())
    return with_offsets(df, output_col, key, weight, bucket, [sort_hash, *tiebreakers])


def with_ranks(df: DataFrame, output_col: str, order_by: list) -> DataFrame:
    """Add a zero-based global row number. ``order_by`` must have no ties.

    Each range partition serves as a ``with_offsets`` bucket.
    """
    temp_cols = {"_table": F.lit(0), "_range": F.spark_partition_id()}
    partitioned = new_folder_path(
        df.repartitionByRange(*order_by).withColumns(temp_cols)
    )
    return with_offsets(
        partitioned, output_col, "_table", F.lit(1), F.col("_range"), order_by
    ).drop(*temp_cols)
