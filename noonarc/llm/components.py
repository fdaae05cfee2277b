"""Distributed connected components for graphs too large for a single machine.

Implements the alternating star algorithm (Kiveris et al. 2014, "Connected Components in MapReduce and Beyond").
Each task also runs union-find on its local edges, which eliminates most iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.llm.skew import group_sizes, salted_join
from noonarc.llm.tasks import Batches, map_batches
from noonarc.workspace import new_folder_path

EDGE_SCHEMA = "node BIGINT, parent BIGINT"
EDGES_PER_MERGE = 500_000


def connected_components(
    edges: DataFrame, links_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for each node connected to another.

    Args:
        edges: Undirected edges as ``node`` and ``parent``. Duplicates are allowed.
        links_per_merge: Approximate number of edges a task buffers at a time.
    """
    while True:
        merged_edges = _merge_within_partitions(edges, links_per_merge).repartition(
            "node"
        )
        edges = new_folder_path(_merge_within_partitions(merged_edges, links_per_merge))
        endpoints = edges.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        nodes = new_folder_path(
            group_sizes(endpoints, ["node"], F.min("parent").alias("component"))
        )
        # Converged once the graph is a star forest, where every non-root node has exactly one edge.
        if not nodes.where("component < node AND n > 1").count():
            return nodes.drop("n")
        grandparents = salted_join(
            edges, nodes.withColumnRenamed("node", "parent"), ["parent"], ["node"]
        )
        edges = grandparents.select("node", F.col("component").alias("parent"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build one edge from each non-root node to its root."""
    is_leaf = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _merge_within_partitions(edges: DataFrame, links_per_merge: int) -> DataFrame:
    def merge_edges(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_merge:
                # Carry over the last node, since its edges may continue in the next batch.
                star_edges = _contract_to_stars(buffer)
                buffer = [star_edges[-1:]]
                yield star_edges[:-1]
        if buffer:
            yield _contract_to_stars(buffer)

    # Sort on both columns so a retried task emits the same edges; some output may already have been fetched.
    return map_batches(
        edges.select("node", "parent").sortWithinPartitions("node", "parent"),
        merge_edges,
        EDGE_SCHEMA,
    )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "parent") for batch in batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(indices, 2))
    return build_star_edges(nodes, roots)
