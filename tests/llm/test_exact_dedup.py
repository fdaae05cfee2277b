"""Tests for exact deduplication."""

import hashlib
import re

import duckdb
import pytest

from noonarc.llm import jobs
from noonarc.llm.documents import filter_documents
from noonarc.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    compute_digests,
    find_exact_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents
from tests.plans import explain_plan, recorded_plans


def test_job_matches_reference_sql(spark, delivered_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{delivered_dir}/documents.parquet'")
        expected = conn.sql(DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_duplicate_groups(spark, delivered_dir), expected)


def test_job_matches_full_text_comparison(spark, corpus_dir, corpus):
    texts = [(doc_id, re.sub("[ \t-\r]+", " ", text)) for doc_id, text in corpus]
    expected = [
        (
            doc_id,
            min(matching_ids),
            len(matching_ids),
            doc_id == min(matching_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
        for matching_ids in [
            [other_id for other_id, other_text in texts if other_text == text]
        ]
    ]
    assert_same_rows(jobs.exact_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("max_broadcast_ids", "max_filter_bytes"), [(0, 0), (1000, 2**20)]
)
def test_each_refinement_stage_separates_non_duplicates(
    spark, max_broadcast_ids, max_filter_bytes
):
    texts = [
        "ab c",
        "ab \t\r\n c",
        "ab\x0bc",
        "ab c",
        "ab c ",
        "xb c",
        "ab d",
        None,
        "",
        " ",
        *["hot"] * 200,
    ]
    keep_ids = [0, 0, 0, 3, 4, 5, 6, 7, 7, 9, *[10] * 200]
    df = documents(spark, texts)
    groups_df = find_exact_duplicates(
        df, prefix_chars=2, max_filter_bytes=max_filter_bytes
    ).checkpoint()
    assert_same_rows(
        groups_df,
        [
            (i, keep_id, keep_ids.count(keep_id), i == keep_id)
            for i, keep_id in enumerate(keep_ids)
        ],
    )
    assert_same_rows(
        filter_documents(df, groups_df, max_broadcast_ids),
        df.where(df.doc_id.isin(*set(keep_ids))),
    )


@pytest.mark.parametrize(
    ("max_filter_bytes", "max_others"), [(2**20, 60), (8192, 2500)]
)
def test_compute_digests_hashes_all_candidates_with_bounded_false_positives(
    spark, max_filter_bytes, max_others
):
    texts_df = spark.range(-25_000, 25_000).selectExpr(
        "id * 1000003 AS doc_id", "string(id) AS text"
    )
    digests_df = compute_digests(
        texts_df, texts_df.where("doc_id % 5 = 0"), max_filter_bytes
    )
    n_candidates, n_false_positives = digests_df.selectExpr(
        "count_if(doc_id % 5 = 0)", "count_if(doc_id % 5 != 0)"
    ).first()
    assert n_candidates == 10_000 and n_false_positives <= max_others
    assert re.search(r"sha2.*\n.*BroadcastHashJoin", explain_plan(digests_df, "simple"))


def test_job_scans_documents_twice(spark, odd_corpus_dir):
    with recorded_plans() as plans:
        plans.append(
            explain_plan(jobs.exact_duplicate_groups(spark, odd_corpus_dir), "simple")
        )
    assert "".join(plans).count("FileScan") == 2
