"""Exact medians of groups that may be too large for one task.

Spark's ``median`` keeps every distinct value of a group in memory. That is fine for a site's days,
but not for a fleet's curves or for the samples of a high-frequency logger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.operators.joins import join_lookup

# The quantile sketch has a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 50_000


def clamp_to_median_bounds(
    df: DataFrame, keys: list[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Clamp each large group's values to narrow bounds that are guaranteed to contain its median.

    Values at and adjacent to the median keep their ranks, so the exact median is unchanged.
    Values outside the bounds collapse to the two endpoints, which Spark counts in a partial
    aggregation before the shuffle. ``df`` is scanned twice.
    """
    bounds_df = median_bounds(df, keys, value_col, accuracy)
    return (
        join_lookup(df, bounds_df, keys, "left")
        .withColumn(value_col, clamp_to_bounds(F.col(value_col)))
        .drop("bracket")
    )


def median_bounds(
    df: DataFrame, keys: list[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return bounds on the median, as ``bracket``, for each group with more than ``accuracy`` non-null values."""
    margin = 4 / accuracy
    bounds = F.approx_percentile(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    stats_df = df.groupBy(keys).agg(
        F.count(value_col).alias("size"), bounds.alias("bracket")
    )
    return stats_df.where(F.col("size") > accuracy).drop("size")


def clamp_to_bounds(value: Column) -> Column:
    """Clamp a value to its row's ``bracket``, or leave it unchanged if ``bracket`` is null."""
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, F.col("bracket")[0]), F.col("bracket")[1]),
    )


def with_peer_median(
    df: DataFrame, keys: list[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Add ``n_peers`` and ``peer_median``: the count and exact median of the group's other rows.

    Excluding one row shifts the median by at most one rank, so a few order statistics per group
    are enough and no self-join is needed. Rows without a peer are dropped. ``value_col`` must not
    contain nulls, and ``df`` is scanned three times.
    """
    group_window = Window.partitionBy(keys)
    value_counts_df = (
        clamp_to_median_bounds(df.select(*keys, value_col), keys, value_col, accuracy)
        .groupBy(*keys, value_col)
        .count()
        .withColumn("reached", F.sum("count").over(group_window.orderBy(value_col)))
        .withColumn("n_peers", F.sum("count").over(group_window) - 1)
        .where(F.col("n_peers") > 0)
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("reached") >= rank, F.col(value_col)))

    def select_peer_value(middle_col: str) -> Column:
        return F.when(
            F.col(value_col) > F.col(middle_col), F.col(middle_col)
        ).otherwise(F.col(f"after_{middle_col}"))

    lower_rank = F.expr("(n_peers + 1) div 2")
    upper_rank = F.expr("n_peers div 2 + 1")
    order_stats_df = value_counts_df.groupBy(*keys, "n_peers").agg(
        value_at_rank(lower_rank).alias("lower"),
        value_at_rank(lower_rank + 1).alias("after_lower"),
        value_at_rank(upper_rank).alias("upper"),
        value_at_rank(upper_rank + 1).alias("after_upper"),
    )
    peer_median = (select_peer_value("lower") + select_peer_value("upper")) / 2
    return join_lookup(df, order_stats_df, keys).select(
        *df.columns, "n_peers", peer_median.alias("peer_median")
    )
