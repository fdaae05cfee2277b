"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger 2001).

All vectors are sorted along several Hilbert curves, and each ordering is split into pages of equal row count. The
orderings store only a compact quantised code per vector. A query's code is compared with the pages around its position
on each curve, the best candidates from all curves are merged into one shortlist, and each shortlisted pair is reranked
once by exact distance.

The required window and shortlist sizes depend on the data: small for clustered vectors, large for uniformly distributed
ones. Both are therefore estimated from a few probe queries whose neighbours are found by brute force.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.arrays import total
from noonarc.llm.documents import MAX_BROADCAST_IDS, with_join_hint
from noonarc.llm.hilbert import Curves, fit_curves
from noonarc.llm.skew import SALT_COLUMN, Salting, group_sizes
from noonarc.llm.tasks import Batches, as_list_array, as_matrix, map_batches
from noonarc.llm.vector_codes import Quantiser, code_distances, codes_to_matrix
from noonarc.sources.results import create_empty_df
from noonarc.workspace import new_folder_path

MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
DISTANCES_PER_CHUNK = 1 << 20
MIN_PAGE_ROWS = 32
SHORTLIST_RECALL = 0.99


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a nearest neighbour search.

    Attributes:
        recall: Target fraction of the probe queries' true neighbours that the windows must cover.
        max_probes: Maximum number of queries searched by brute force to estimate recall.
        window: Minimum number of rows searched on each side of a query. Estimated from the data if not set.
        max_sample_rows: Maximum sample size for fitting the projections and the quantiser. All vectors are indexed.
        max_page_rows: Maximum number of vectors, and of queries, that a task compares at a time.
        max_broadcast_pairs: Maximum number of shortlisted pairs to broadcast. Above this, the vectors are shuffled.
    """

    k: int = 10
    curves: int = 6
    recall: float = 0.96
    max_probes: int = 64
    window: int | None = None
    max_sample_rows: int = 5000
    max_page_rows: int = 4096
    max_broadcast_pairs: int = MAX_BROADCAST_IDS
    seed: int = 42


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by Euclidean distance, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Vectors that are null, zero, or contain a null or non-finite component
    are ignored. Queries are only compared with vectors of the same dimension. Ties are broken by the smaller id. If a
    query has fewer than ``k`` candidates, all are returned. Duplicate rows count once.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id``, and the double-precision distance as ``score``.
    """
    indexed = filter_valid_vectors(vectors)
    query_df = filter_valid_vectors(queries)
    dimensions = query_df.select(F.size("vector")).distinct().collect()
    dim_filters = (F.size("vector") == dim for (dim,) in sorted(dimensions))
    matches = [
        _search_same_dimension(indexed.where(has_dim), query_df.where(has_dim), search)
        for has_dim in dim_filters
    ]
    return _merge_top_k(
        reduce(DataFrame.union, matches, _empty_matches(vectors)), search.k
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )


def exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Batches:
    """Yield each query's exact ``k`` nearest neighbours within a block of vectors.

    A matrix product selects the candidates, with a tolerance for rounding error. Their distances are then computed
    directly.
    """
    centred = vectors - vectors[0]
    squared_norms = (centred * centred).sum(axis=1)
    chunk_size = max(1, DISTANCES_PER_CHUNK // len(ids))
    kth = min(
        k, len(ids) - 1
    )  # Select k + 1 candidates, since one may be the query itself.
    for start in range(0, len(queries), chunk_size):
        block = queries[start : start + chunk_size] - vectors[0]
        approx_scores = squared_norms - 2 * block @ centred.T
        tolerance = 1e-12 * (squared_norms.max() + (block * block).sum(axis=1))
        is_candidate = (
            approx_scores
            <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        query_idx, vec_idx = np.nonzero(
            is_candidate & (ids != query_ids[start : start + chunk_size, None])
        )
        query_idx += start
        scores = np.concatenate(
            list(_iter_pair_distances(queries, query_idx, vectors, vec_idx))
        )
        order = np.lexsort((ids[vec_idx], scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": ids[vec_idx[top_k]],
                "score": scores[top_k],
            }
        )


def approximate_top_k(
    query_ids: np.ndarray,
    query_codes: np.ndarray,
    ids: np.ndarray,
    codes: np.ndarray,
    size: int,
) -> Batches:
    """Yield each query's ``size`` nearest matches within a block of codes. ``ids`` must be sorted ascending."""
    chunk_size, size = max(1, DISTANCES_PER_CHUNK // len(ids)), min(
        size + 1, len(ids)
    )  # One may be the query itself.
    for start in range(0, len(query_codes), chunk_size):
        distances = code_distances(
            query_codes[start : start + chunk_size], codes
        ).astype(np.int64)
        top_k = np.partition(
            distances * len(ids) + np.arange(len(ids)), size - 1, axis=1
        )[:, :size]
        pair_query_ids, (scores, vec_idx) = query_ids[
            start : start + chunk_size
        ].repeat(size), np.divmod(top_k.ravel(), len(ids))
        matches = pa.record_batch(
            {
                "query_id": pair_query_ids,
                "vec_id": ids[vec_idx],
                "score": scores.astype(float),
            }
        )
        yield matches.filter(pair_query_ids != ids[vec_idx])


def _search_same_dimension(
    indexed: DataFrame, asking: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return shortlisted pairs with exact distances for the queries in ``asking``. All vectors share one dimension."""
    _, sample = _sample_vectors(indexed, search.max_sample_rows)
    if not len(sample):
        return _empty_matches(indexed)
    asking = new_folder_path(asking.distinct())
    quantiser = Quantiser.fit(sample, search.seed)
    encoded = new_folder_path(
        _encode_vectors(
            indexed, asking, fit_curves(sample, search.curves, search.seed), quantiser
        )
    )
    positions = _compute_curve_positions(encoded, search)

    ground_truth = new_folder_path(_compute_ground_truth(indexed, asking, search))
    window = (
        search.window
        if search.window is not None
        else _estimate_window_size(ground_truth, positions, search.recall)
    )
    shortlist_size = max(_estimate_shortlist_size(ground_truth, encoded), 2 * search.k)
    matches = _search_windows(
        positions, max(window, search.k + 1), shortlist_size, search.max_page_rows
    )
    return _rerank(
        new_folder_path(
            _merge_top_k(matches, shortlist_size).select("query_id", "vec_id")
        ),
        indexed,
        asking,
        search,
    )


def _encode_vectors(
    indexed: DataFrame, asking: DataFrame, curves: Curves, quantiser: Quantiser
) -> DataFrame:
    """Compute the curve ``keys`` and quantised ``code`` of each distinct vector and query."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            keyed = batch.drop_columns("vector").append_column(
                "keys", as_list_array(curves.keys(vectors).T)
            )
            yield keyed.append_column("code", quantiser.codes(vectors))

    combined = indexed.withColumn("is_indexed", F.lit(True)).union(
        asking.withColumn("is_indexed", F.lit(False))
    )
    return map_batches(
        combined,
        encode,
        "id BIGINT, is_indexed BOOLEAN, keys ARRAY<BIGINT>, code BINARY",
    ).distinct()


def _compute_curve_positions(encoded: DataFrame, search: SearchConfig) -> DataFrame:
    """Compute each row's position on each curve: the number of preceding indexed vectors, including earlier curves.

    Equal keys are ordered by id, so a large group of identical vectors is partitioned like any other range. Queries sort
    before the vectors with the same key, next to the smallest ids. ``party`` identifies a bounded range of consecutive
    rows and is used to batch queries.
    """

    def add_partition_positions(batches: Batches) -> Batches:
        running_count = 0
        for batch in batches:
            is_indexed = batch["is_indexed"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "place", pa.array(running_count + is_indexed.cumsum() - is_indexed)
            )
            running_count += is_indexed.sum()

    sort_cols = ["curve", "key", "is_indexed", "id"]
    ordered = (
        encoded.select(
            "id", "is_indexed", "code", F.posexplode("keys").alias("curve", "key")
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .withColumns(
            {
                "key_range": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
        .drop("key")
    )
    local_positions = new_folder_path(
        map_batches(
            ordered, add_partition_positions, f"{ordered.schema.toDDL()}, place BIGINT"
        )
    )
    sizes = (
        local_positions.groupBy("key_range")
        .agg(F.count_if("is_indexed").alias("n"))
        .toArrow()
        .sort_by("key_range")
    )
    offsets = sizes["n"].to_numpy().cumsum() - sizes["n"].to_numpy()
    offsets_df = encoded.sparkSession.createDataFrame(
        pa.table({"key_range": sizes["key_range"], "before": offsets})
    )
    position = F.col("before") + F.col("place")
    batch_id = _integer_divide("serial", search.max_page_rows)
    # Safe to broadcast: there is one offset per shuffle partition.
    with_offsets = local_positions.join(F.broadcast(offsets_df), "key_range")
    return with_offsets.select(
        "id",
        "is_indexed",
        "code",
        "curve",
        position.alias("place"),
        batch_id.alias("party"),
    )


def _compute_ground_truth(
    indexed: DataFrame, asking: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find the exact neighbours of up to ``max_probes`` sampled queries by brute force."""
    probes = _sample_vectors(asking, search.max_probes)

    def compare_with_probes(batches: Batches) -> Batches:
        for batch in batches:
            yield from exact_top_k(
                *probes, batch["id"].to_numpy(), as_matrix(batch["vector"]), search.k
            )

    return _merge_top_k(
        map_batches(indexed, compare_with_probes, MATCHES_SCHEMA), search.k
    ).select("query_id", "vec_id")


def _join_pair_values(
    ground_truth: DataFrame, df: DataFrame, value_col: str, *join_keys: str
) -> DataFrame:
    """Join ``value_col`` onto each ground-truth pair, as ``start`` for the query and ``target`` for the neighbour."""
    queries = df.where("NOT is_indexed").select(
        F.col("id").alias("query_id"), *join_keys, F.col(value_col).alias("start")
    )
    vectors = df.where("is_indexed").select(
        F.col("id").alias("vec_id"), *join_keys, F.col(value_col).alias("target")
    )
    # Both broadcasts have at most probes * k * curves rows.
    return vectors.join(
        F.broadcast(queries.join(F.broadcast(ground_truth), "query_id")),
        ["vec_id", *join_keys],
    )


def _estimate_window_size(
    ground_truth: DataFrame, positions: DataFrame, recall: float
) -> int:
    """Estimate the window radius in rows that covers ``recall`` of the probes' true neighbours on at least one curve."""
    pair_positions = _join_pair_values(ground_truth, positions, "place", "curve")
    gaps = pair_positions.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("target") - F.col("start"))).alias("gap")
    )
    return math.ceil(gaps.agg(F.percentile("gap", recall)).first()[0] or 0)


def _estimate_shortlist_size(ground_truth: DataFrame, encoded: DataFrame) -> int:
    """Estimate the shortlist size that reaches ``SHORTLIST_RECALL`` when all vectors are ranked by code distance."""
    pairs = _join_pair_values(ground_truth, encoded, "code").toArrow()
    if not len(pairs):
        return 0
    query_codes, target_codes = (
        codes_to_matrix(pairs[column].combine_chunks())
        for column in ("start", "target")
    )
    target_distances = ((query_codes - target_codes) ** 2).sum(axis=1, keepdims=True)
    target_ids = pairs["vec_id"].to_numpy()[:, None]
    probe_codes, probe_idx = np.unique(query_codes, axis=0, return_inverse=True)

    def compute_partial_ranks(batches: Batches) -> Batches:
        ranks = np.zeros(len(target_distances), np.int64)
        chunk_size = max(1, DISTANCES_PER_CHUNK // len(target_distances))
        for block in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = code_distances(probe_codes, codes_to_matrix(block["code"]))[
                probe_idx
            ]
            ranks += (
                distances + (block["id"].to_numpy() > target_ids) <= target_distances
            ).sum(axis=1)
        yield pa.record_batch({"pair": np.flatnonzero(ranks), "rank": ranks[ranks > 0]})

    counts = map_batches(
        encoded.where("is_indexed").select("id", "code"),
        compute_partial_ranks,
        "pair BIGINT, rank BIGINT",
    )
    return math.ceil(
        counts.groupBy("pair")
        .sum("rank")
        .agg(F.percentile("sum(rank)", SHORTLIST_RECALL))
        .first()[0]
    )


def _search_windows(
    positions: DataFrame, window: int, size: int, max_page_rows: int
) -> DataFrame:
    """Return each query's top ``size`` matches by code distance from every page in its windows."""
    page_rows = min(max(math.ceil(window / 2), MIN_PAGE_ROWS), max_page_rows)
    page_radius = math.ceil(window / page_rows)
    paged = positions.withColumn("page", _integer_divide("place", page_rows))
    page_keys = ["curve", "page"]
    block = F.collect_list(F.struct("id", "code"))

    query_batches = (
        paged.where("NOT is_indexed")
        .groupBy(*page_keys, "party")
        .agg(block.alias("queries"))
    )
    nearby_pages = F.explode(
        F.sequence(F.col("page") - page_radius, F.col("page") + page_radius)
    )
    page_queries = new_folder_path(query_batches).withColumn("page", nearby_pages)
    salting = Salting.of(group_sizes(page_queries, page_keys), page_keys)
    pages = (
        salting.copy(paged.where("is_indexed"))
        .groupBy(*page_keys, SALT_COLUMN)
        .agg(block.alias("vectors"))
    )

    def compare_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for queries, vectors in zip(
                batch["queries"], batch["vectors"], strict=True
            ):
                yield from approximate_top_k(
                    *_unpack_codes(queries.values), *_unpack_codes(vectors.values), size
                )

    block_pairs = salting.deal(page_queries, ["party"]).join(
        pages.hint("merge"), [*page_keys, SALT_COLUMN]
    )
    return map_batches(
        block_pairs.select("queries", "vectors"), compare_blocks, MATCHES_SCHEMA
    )


def _rerank(
    pairs: DataFrame, indexed: DataFrame, asking: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compute the exact distance of each pair. Vectors on many shortlists are salted to avoid join skew."""
    salting = Salting.of(new_folder_path(group_sizes(pairs, ["vec_id"])), ["vec_id"])
    salted_pairs = with_join_hint(
        salting.deal(pairs, ["query_id"]), pairs.count(), search.max_broadcast_pairs
    )
    with_vectors = salting.copy(indexed.withColumnRenamed("id", "vec_id")).join(
        salted_pairs, ["vec_id", SALT_COLUMN]
    )
    squared_diffs = F.zip_with(
        "query", "vector", lambda x, y: (x.cast("double") - y) ** 2
    )
    joined = with_vectors.join(
        asking.toDF("query_id", "query").hint("shuffle_hash"), "query_id"
    )
    return joined.select(
        "query_id", "vec_id", F.sqrt(total(squared_diffs)).alias("score")
    )


def _empty_matches(df: DataFrame) -> DataFrame:
    return create_empty_df(df.sparkSession, MATCHES_SCHEMA)


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct matches across curves. Tasks prune to a local top ``k`` before the shuffle."""
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(nearest_first)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def _sample_vectors(df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample the ids and vectors with the smallest id hashes. A prefilter drops most rows to keep the sort small."""
    is_candidate = F.xxhash64("id") / 2.0**64 + 0.5 <= (2 * limit + 50) / max(
        df.count(), 1
    )
    sample = (
        df.where(is_candidate).orderBy(F.xxhash64("id"), "id").limit(limit).toArrow()
    )
    return sample["id"].to_numpy(), as_matrix(sample["vector"].combine_chunks())


def _iter_pair_distances(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, vec_idx: np.ndarray
) -> Iterator[np.ndarray]:
    chunk_size = max(1, DISTANCES_PER_CHUNK // vectors.shape[1])
    for start in range(0, len(query_idx) + 1, chunk_size):
        differences = (
            queries[query_idx[start : start + chunk_size]]
            - vectors[vec_idx[start : start + chunk_size]]
        )
        yield np.sqrt((differences * differences).sum(axis=1))


def _unpack_codes(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    sorted_block = block.sort(by="id")
    return sorted_block.field("id").to_numpy(), codes_to_matrix(
        sorted_block.field("code")
    )


def _integer_divide(column: str, divisor: int) -> Column:
    return F.expr(f"{column} div {divisor}")
