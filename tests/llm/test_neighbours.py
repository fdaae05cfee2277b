"""Tests for Hilbert curve keys and the approximate nearest neighbour search built on them."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from noonarc.llm import jobs, neighbours
from noonarc.llm.hilbert import hilbert_keys
from noonarc.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.comparing import assert_same_rows
from tests.made_up import make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10 against a brute-force search, asserting that ranks and scores are exact."""
    by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    hits = 0
    assert list(by_query.groups) == list(query_ids)
    for query_id, rows in by_query:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert (
            list(rows["rank"]) == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(rows.score, distances[rows.vec_id], rtol=1e-13)
        hits += len(set(rows.vec_id) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def search(spark, vectors: np.ndarray, **options) -> float:
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), SearchConfig(**options)
    )
    return recall(result_df, vectors, range(0, len(vectors), 20))


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_job_recall_is_at_least_90_percent(spark, delivered_dir):
    table = pq.read_table(f"{delivered_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(
            jobs.embedding_neighbours(spark, delivered_dir),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_window_calibrated_on_few_probes_generalises_to_other_queries(spark):
    vectors = np.random.default_rng(0).normal(size=(5000, 48))
    assert (
        search(
            spark,
            vectors,
            max_probes=25,
            max_sample_rows=500,
            max_page_rows=40,
            max_broadcast_pairs=0,
        )
        >= 0.9
    )


def test_narrow_window_has_high_recall_on_low_rank_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = 1000 + rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32))
    vectors[1::3] = vectors[1]
    assert search(spark, vectors, curves=6, window=32) >= 0.95


def test_job_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark, odd_corpus_dir):
    outlier_distance = float(np.float32(3e38)) * 2**0.5
    duplicate_ids = (0, 100, 200)
    expected = [
        (1000, rank, vec_id, outlier_distance)
        for rank, vec_id in enumerate(duplicate_ids, start=1)
    ]
    for query_id in duplicate_ids:
        first, second = (vec_id for vec_id in duplicate_ids if vec_id != query_id)
        expected += [
            (query_id, 1, first, 0.0),
            (query_id, 2, second, 0.0),
            (query_id, 3, 1000, outlier_distance),
        ]
    assert_same_rows(jobs.embedding_neighbours(spark, odd_corpus_dir), expected)


def test_queries_only_match_vectors_of_the_same_dimension(spark):
    rows_2d = [(i, [1.0, float(i)]) for i in range(4)]
    rows_3d = [(100 + i, [1.0, 0.0, 2.0 * i]) for i in range(3)]
    queries_df = make_df(spark, SCHEMA, [rows_2d[0], rows_3d[0], (200, [1.0])])
    expected = [(0, i, i, float(i)) for i in (1, 2, 3)] + [
        (100, i, 100 + i, 2.0 * i) for i in (1, 2)
    ]
    assert_same_rows(
        find_nearest_neighbours(make_df(spark, SCHEMA, rows_2d + rows_3d), queries_df),
        expected,
    )


def test_reranks_few_pairs_and_keeps_recall_when_codes_collide_in_tight_clusters(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    original_rerank = neighbours._rerank
    pair_counts = []

    def spy_rerank(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_rerank(pairs_df, *args)

    monkeypatch.setattr(neighbours, "_rerank", spy_rerank)
    vectors = rng.normal(size=(41, 24))[np.arange(4000) % 41] + rng.normal(
        0, 1e-4, (4000, 24)
    )
    assert search(spark, vectors) >= 0.9 and pair_counts[0] < 0.03 * 200 * 4000


@pytest.mark.parametrize("condition", ["true", "false"])
def test_single_vector_has_no_neighbours_with_or_without_queries(spark, condition):
    vectors_df = make_df(spark, SCHEMA, [(0, [1.0, 2.0])])
    assert (
        find_nearest_neighbours(vectors_df, vectors_df.where(condition)).collect() == []
    )
