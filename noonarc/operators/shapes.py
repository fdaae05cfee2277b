"""Detect outlier daily curve shapes with an exact nearest-neighbour search that avoids comparing all pairs.

Each shape is assigned to the cell of its nearest pivot, and each cell is hash-partitioned into blocks of bounded size.
Nearly every shape has a close neighbour in its own block and is ruled out. The remaining candidates are compared only
with cells whose distance lower bound is within their best distance so far.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.functions.arrays import collect_sorted_structs
from noonarc.functions.udfs import as_vector, batch_udf, group_udf
from noonarc.functions.values import is_measured
from noonarc.layout import CURVE_KEY, DIFFUSE
from noonarc.numerics.pivots import (
    choose_pivots,
    distance_lower_bounds,
    find_nearest_neighbours,
)
from noonarc.operators.joins import join_lookup
from noonarc.operators.screening import screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.results import create_empty_df
from noonarc.workspace import new_folder_path

STEPS_PER_DAY, FIRST_STEP, LAST_STEP = 100, 35, 65
GRID = np.arange(FIRST_STEP, LAST_STEP + 1) / STEPS_PER_DAY
MAX_GAP = 0.065  # Longest gap to interpolate across, as a fraction of a day.

BLOCK_SHAPES = 512
MAX_PIVOTS, SAMPLE_PER_PIVOT = 1024, 16
MAX_COPIES = (
    64  # Maximum number of tasks that the queries against one block are spread over.
)
CELL_KEY = ["channel", "cell"]
BLOCK_KEY = ["channel", "cell", "block"]
MATCH_SCHEMA = "site_id BIGINT, day_no BIGINT, channel INT, distance DOUBLE, nearest_site_id BIGINT, nearest_day_no BIGINT"


def daily_shapes(diffuse: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each curve's ``shape``: its valid screened readings, interpolated onto ``GRID`` and divided by their mean.

    Readings with the same timestamp are averaged. A curve is dropped if a grid point falls outside its time range or in
    a gap longer than ``MAX_GAP``, or if its mean is not positive. Only the first and last timestamps between adjacent
    grid points matter, so at most 64 points are collected per curve.
    """

    @group_udf("shape ARRAY<DOUBLE>")
    def interpolate_shape(fracs: np.ndarray, readings: np.ndarray) -> tuple:
        left_idx = np.searchsorted(fracs, GRID, "right") - 1
        right_idx = np.searchsorted(fracs, GRID)
        if (
            left_idx[0] < 0
            or right_idx[-1] == len(fracs)
            or (fracs[right_idx] - fracs[left_idx] > MAX_GAP).any()
        ):
            return (None,)
        values = np.interp(GRID, fracs, readings)
        return (values / values.mean() if 0 < values.mean() < math.inf else None,)

    nearest_step = F.floor(F.col("frac") * STEPS_PER_DAY + 0.5)
    step = nearest_step - (F.col("frac") < nearest_step / STEPS_PER_DAY).cast("int")
    first_point = F.struct(
        F.min("frac").alias("frac"), F.min_by("diffuse", "frac").alias("diffuse")
    )
    last_point = F.struct(
        F.max("frac").alias("frac"), F.max_by("diffuse", "frac").alias("diffuse")
    )
    return (
        screen(diffuse, DIFFUSE, settings)
        .where(
            is_measured("diffuse")
            & F.col("frac").between(GRID[0] - MAX_GAP, GRID[-1] + MAX_GAP)
        )
        .groupBy(*CURVE_KEY, "frac")
        .agg(F.avg("diffuse").alias("diffuse"))
        .groupBy(
            *CURVE_KEY,
            F.least(F.greatest(step, F.lit(FIRST_STEP - 1)), F.lit(LAST_STEP)),
        )
        .agg(F.array_distinct(F.array(first_point, last_point)).alias("ends"))
        .groupBy(CURVE_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("ends"))).alias("instants"))
        .select(
            *CURVE_KEY,
            interpolate_shape("instants.frac", "instants.diffuse")["shape"].alias(
                "shape"
            ),
        )
        .where(F.isnotnull("shape"))
    )


def find_outlier_shapes(
    shapes: DataFrame, min_distance: float, block_shapes: int = BLOCK_SHAPES
) -> DataFrame:
    """Return the shapes whose nearest neighbour is more than ``min_distance`` away, as rows of ``MATCH_SCHEMA``.

    Distance is the root mean squared difference. Neighbours are shapes of the same channel on other days, at any
    site. Shapes without neighbours are omitted. Ties are broken by lowest site ID, then by earliest day.
    """
    shapes = new_folder_path(
        shapes.withColumn(
            "shape", F.transform("shape", lambda value: value / math.sqrt(len(GRID)))
        )
    )
    n_shapes = shapes.count()
    if not n_shapes:
        return create_empty_df(shapes.sparkSession, MATCH_SCHEMA)
    pivots = _sample_pivots(shapes, n_shapes)
    blocks = new_folder_path(_build_blocks(shapes, pivots, block_shapes))

    local_matches = compare(
        blocks.select("channel", F.col("members").alias("visitors"), "members")
    )
    candidates = new_folder_path(
        local_matches.where(F.col("distance") > min_distance).select(
            *CURVE_KEY, "shape", "distance"
        )
    )
    matches = compare(_join_candidate_blocks(candidates, blocks, pivots, block_shapes))
    match = F.struct("distance", "nearest_site_id", "nearest_day_no")
    nearest = matches.groupBy(CURVE_KEY).agg(F.min(match).alias("best"))
    return nearest.select(*CURVE_KEY, "best.*").where(
        (F.col("distance") > min_distance) & (F.col("distance") < math.inf)
    )


def compare(meetings: DataFrame) -> DataFrame:
    """Return each query shape in a row's ``visitors`` with its nearest neighbour among the row's sorted ``members``."""
    schema = StructType.fromDDL(f"{MATCH_SCHEMA}, shape ARRAY<DOUBLE>")

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for channel, *groups in zip(
                *batch.select(["channel", "visitors", "members"]).columns, strict=True
            ):
                (sites, days, shapes), (member_sites, member_days, member_shapes) = (
                    group.values.flatten() for group in groups
                )
                is_other_day = as_vector(days)[:, None] != as_vector(member_days)
                indices, distances = find_nearest_neighbours(
                    _to_matrix(shapes), _to_matrix(member_shapes), is_other_day
                )
                query_cols = [sites, days, pa.repeat(channel, len(sites)), distances]
                yield pa.record_batch(
                    [
                        *query_cols,
                        member_sites.take(indices),
                        member_days.take(indices),
                        shapes,
                    ],
                    schema.names,
                )

    return meetings.mapInArrow(match_batches, schema)


def _sample_pivots(shapes: DataFrame, n_shapes: int) -> np.ndarray:
    """Choose pivots from a bounded sample. They affect pruning efficiency but never the result."""
    n_pivots = min(math.ceil(math.sqrt(n_shapes)), MAX_PIVOTS)
    key_hash = F.xxhash64(*CURVE_KEY)
    size = n_pivots * SAMPLE_PER_PIVOT
    oversampled = shapes.where(key_hash / 2.0**64 + 0.5 <= 2 * size / n_shapes)
    return choose_pivots(
        _to_matrix(
            oversampled.orderBy(key_hash)
            .limit(size)
            .toArrow()["shape"]
            .combine_chunks()
        ),
        n_pivots,
    )


def _build_blocks(
    shapes: DataFrame, pivots: np.ndarray, block_shapes: int
) -> DataFrame:
    """Group shapes into blocks, each with its ``members`` and ``radius``, their maximum distance from the pivot."""

    @batch_udf("cell INT, radius DOUBLE")
    def find_nearest_pivot(values: np.ndarray) -> tuple:
        return find_nearest_neighbours(values.reshape(-1, len(GRID)), pivots)

    assigned = new_folder_path(
        shapes.withColumn("place", find_nearest_pivot("shape")).select(
            *shapes.columns, "place.*"
        )
    )
    return (
        _split_cells(assigned, "block", block_shapes)
        .groupBy(BLOCK_KEY)
        .agg(
            collect_sorted_structs("site_id", "day_no", "shape").alias("members"),
            F.max("radius").alias("radius"),
            F.min("day_no").alias("first_day_no"),
            F.max("day_no").alias("last_day_no"),
        )
    )


def _join_candidate_blocks(
    candidates: DataFrame, blocks: DataFrame, pivots: np.ndarray, block_shapes: int
) -> DataFrame:
    """Join each query group (``visitors``) to the ``members`` of every block that may match or beat its best distances."""
    radii = np.zeros(len(pivots))
    for cell, radius in blocks.groupBy("cell").max("radius").collect():
        radii[cell] = radius

    @group_udf("cells ARRAY<BIGINT>")
    def find_candidate_cells(shape: np.ndarray, distance: np.ndarray) -> tuple:
        return (
            np.flatnonzero(
                distance_lower_bounds(shape[None], pivots, radii) <= distance
            ),
        )

    day_ranges = blocks.groupBy(CELL_KEY).agg(
        F.min("first_day_no").alias("first"), F.max("last_day_no").alias("last")
    )
    probes = candidates.withColumn(
        "reach", find_candidate_cells("shape", F.array("distance"))
    )
    probes = probes.select(
        *CURVE_KEY,
        "shape",
        F.explode(F.col("reach.cells").cast("array<int>")).alias("cell"),
    )
    queries = new_folder_path(
        join_lookup(probes, day_ranges, CELL_KEY).where(
            "day_no != first OR day_no != last"
        )
    )
    query_groups = _split_cells(queries, "party", block_shapes).groupBy(
        *CELL_KEY, "party"
    )
    query_groups = new_folder_path(
        query_groups.agg(
            collect_sorted_structs("site_id", "day_no", "shape").alias("visitors")
        )
    )

    # Salt the join by replicating each side across the other's buckets, so even one skewed cell spreads over the cluster.
    n_copies = F.least(F.max("party") + 1, F.lit(MAX_COPIES))
    salts = query_groups.groupBy(CELL_KEY).agg(
        F.sequence(F.lit(0), n_copies - 1).alias("copy")
    )
    salted_blocks = join_lookup(blocks, salts, CELL_KEY).withColumn(
        "copy", F.explode("copy")
    )
    salted_queries = join_lookup(
        query_groups,
        blocks.groupBy(CELL_KEY).agg(F.max("block").alias("block")),
        CELL_KEY,
    ).withColumns(
        {
            "block": F.explode(F.sequence(F.lit(0), "block")),
            "copy": F.col("party") % MAX_COPIES,
        }
    )
    return salted_queries.join(
        salted_blocks.hint("merge"), [*BLOCK_KEY, "copy"]
    ).select("channel", "visitors", "members")


def _split_cells(df: DataFrame, bucket_col: str, size: int) -> DataFrame:
    """Add ``bucket_col``, hashing each cell's rows into the fewest buckets that hold about ``size`` rows each."""
    with_counts = join_lookup(df, df.groupBy(CELL_KEY).count(), CELL_KEY, size="count")
    return with_counts.withColumn(
        bucket_col, F.pmod(F.xxhash64(*CURVE_KEY), F.ceil(F.col("count") / size))
    )


def _to_matrix(shapes: pa.Array) -> np.ndarray:
    return as_vector(shapes).reshape(-1, len(GRID))
