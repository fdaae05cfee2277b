"""Running aggregates over a globally ordered table, avoiding the single task of an unpartitioned window."""

import operator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.workspace import new_folder_path

# Per aggregate: (Spark aggregate within a range, Python reducer across ranges, Spark function merging the two).
_AGGREGATES = {
    "sum": (
        F.sum,
        operator.add,
        lambda offset, partial: F.zeroifnull(offset) + partial,
    ),
    "min": (F.min, min, F.least),
}


def partition_by_range(df: DataFrame, key: str) -> DataFrame:
    """Range-partition a table with one row per ``key`` into similar-sized partitions with ascending ``range_no``."""
    return new_folder_path(
        df.repartitionByRange(key).withColumn("range_no", F.spark_partition_id())
    )


def with_running_aggregate(
    partitioned_df: DataFrame,
    key: str,
    aggregate: str,
    descending: bool = False,
    **columns: Column,
) -> DataFrame:
    """Add the running ``sum`` or ``min`` of each of ``columns``, ordered by ``key`` and including the current row.

    Each range from ``partition_by_range`` is processed independently. Only one total per range, and so per task, is
    collected to the driver.
    """
    agg_fn, reduce_fn, merge_fn = _AGGREGATES[aggregate]
    totals = (
        partitioned_df.groupBy("range_no")
        .agg(*(agg_fn(column).alias(name) for name, column in columns.items()))
        .toArrow()
    )
    totals = totals.sort_by([("range_no", "descending" if descending else "ascending")])
    offsets = {
        f"carried_{name}": pa.array(
            [None, *accumulate(totals[name].to_pylist(), reduce_fn)][:-1],
            totals[name].type,
        )
        for name in columns
    }
    offsets_df = partitioned_df.sparkSession.createDataFrame(
        pa.table({"range_no": totals["range_no"], **offsets})
    )
    window = Window.partitionBy("range_no").orderBy(F.desc(key) if descending else key)
    running_cols = {
        name: merge_fn(F.col(f"carried_{name}"), agg_fn(column).over(window))
        for name, column in columns.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "range_no")
        .withColumns(running_cols)
        .drop(*offsets)
    )
