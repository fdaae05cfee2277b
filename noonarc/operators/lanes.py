"""Pivot channels into the columns of a single row.

An instrument logs all its channels at the same timestamps. Giving each channel a column slot (``lane``) in one row
per timestamp therefore leaves a sixth of the rows to shuffle and sort. Spark's ``pivot`` would not achieve this,
because it first shuffles by channel. Channels outside the standard six go into another group of lanes (``bank``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.layout import CHANNELS

LANES = range(len(CHANNELS))


def with_lanes(samples: DataFrame) -> DataFrame:
    """Add ``bank`` and ``lane`` columns such that ``bank + lane`` equals the sample's channel."""
    with_lane = samples.withColumn(
        "lane", F.pmod(F.col("channel").cast("long") - CHANNELS[0], len(LANES))
    )
    return with_lane.withColumn("bank", F.col("channel") - F.col("lane"))


def aggregate_in_lanes(
    samples: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and ``bank``. Each SQL aggregate produces one ``<name>_<lane>`` column per channel."""
    lane_aggregates = (
        F.expr(f"{aggregate} FILTER (WHERE lane = {lane}) AS {name}_{lane}")
        for name, aggregate in aggregates.items()
        for lane in LANES
    )
    return with_lanes(samples).groupBy(*keys, "bank").agg(*lane_aggregates)


def split_lanes(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per lane, including empty lanes, with ``id_cols``, ``channel`` and ``value_cols``."""
    structs_sql = ", ".join(
        f"struct({', '.join(f'{name}_{lane} AS {name}' for name in value_cols)})"
        for lane in LANES
    )
    return df.selectExpr(
        *id_cols, "bank", f"posexplode(array({structs_sql})) AS (lane, own)"
    ).selectExpr(*id_cols, "try_cast(bank + lane AS INT) AS channel", "own.*")
