"""Tests for embedding whitening."""

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from noonarc.llm import jobs
from noonarc.llm.whitening import (
    apply_whitening,
    read_whitening,
    whiten,
    write_whitening,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.made_up import make_df
from tests.plans import explain_plan

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_whitening_job_matches_reference_decomposition(spark, delivered_dir):
    table = pq.read_table(f"{delivered_dir}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist())
    expected = zip(
        table["vec_id"].to_pylist(),
        brute_force.whitened(vectors, vectors, 8)[0],
        strict=True,
    )
    assert_same_rows(
        jobs.whitened_embeddings(spark, delivered_dir).select("vec_id", "whitened"),
        list(expected),
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_count_copies_controls_duplicate_weighting_far_from_origin(spark, count_copies):
    rng = np.random.default_rng(0)
    vectors = 1e7 + rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6))
    vectors[::3] = vectors[0]
    result = whiten(
        make_df(spark, SCHEMA, enumerate(vectors)),
        components=4,
        count_copies=count_copies,
    )
    expected, variance_ratios = brute_force.whitened(
        vectors, vectors if count_copies else np.unique(vectors, axis=0), 4
    )
    assert_same_rows(
        result.rows(),
        [(i, 6, 1 if i % 3 else 300, row) for i, row in enumerate(expected)],
        1e-6,
    )
    assert result.distinct.count() == 601 and result.identity_errors[6] < 1e-12
    assert result.models[6].explained == pytest.approx(variance_ratios)


def test_drops_invalid_vectors_and_fits_one_model_per_vector_length(spark):
    invalid = [None, [1.0, None], [nan, 1.0], [1.0, -inf]]
    valid = [[0.0, 0.0], [0.0, -0.0], [3.0, 4.0], [3.0, 4.0], [], [0.1], [0.1], [0.1]]
    rows = [*enumerate(valid + invalid), (None, [9.0, 9.0]), (4, [])]
    expected = [(i, 2, 2, [sign]) for i, sign in enumerate([-1.0, -1.0, 1.0, 1.0])]
    expected += [(4, 0, 2, [])] * 2 + [(i, 1, 3, []) for i in (5, 6, 7)]
    assert_same_rows(whiten(make_df(spark, SCHEMA, rows)).rows(), expected)


def test_equal_variance_components_yield_identity_covariance(spark):
    vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    whitened = np.array(
        [
            row.whitened
            for row in whiten(make_df(spark, SCHEMA, enumerate(vectors)))
            .rows()
            .collect()
        ]
    )
    np.testing.assert_allclose(whitened.T @ whitened / 4, np.eye(2), atol=1e-12)


def test_whitening_job_handles_extreme_values_and_column_name_collisions(
    spark, odd_corpus_dir
):
    rows = jobs.whitened_embeddings(spark, odd_corpus_dir).collect()
    assert sorted(row.vec_id for row in rows) == [0, 0, 100, 200, 400, 500, 900, 1000]
    assert np.var(
        [row.whitened[0] for row in rows if row.dimensions == 2]
    ) == pytest.approx(1)


def test_saved_model_projects_new_vectors_into_fitted_space(spark, tmp_path):
    rng = np.random.default_rng(1)
    train_vectors, new_vectors = np.split(
        1e5 + rng.normal(size=(240, 5)) @ rng.normal(size=(5, 5)), [200]
    )
    fitted = whiten(
        make_df(spark, SCHEMA, [*enumerate(train_vectors), (200, []), (201, [1.0])]),
        components=3,
    )
    write_whitening(spark, fitted.models, f"{tmp_path}/fit")

    edge_cases = [
        (50, None),
        (51, [nan] * 5),
        (None, [1.0]),
        (52, []),
        (53, [2.0]),
        (54, [1.0, 2.0]),
        (54, [1.0, 2.0]),
    ]
    df = make_df(spark, SCHEMA, [*enumerate(new_vectors), *edge_cases]).selectExpr(
        "*", "0 AS vector", "0 AS whitened"
    )
    result = apply_whitening(df, read_whitening(spark, f"{tmp_path}/fit"))
    expected = [
        (i, 5, row)
        for i, row in enumerate(brute_force.whitened(new_vectors, train_vectors, 3)[0])
    ]
    assert_same_rows(
        result,
        [*expected, (52, 0, []), (53, 1, []), (54, 2, None), (54, 2, None)],
        1e-6,
    )
    assert "Exchange" not in explain_plan(result)
    assert apply_whitening(make_df(spark, SCHEMA, []), fitted.models).isEmpty()
