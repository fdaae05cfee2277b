"""Tests for the corpus pipeline, its stages and the invariants shared by all jobs."""

import logging
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path
from textwrap import dedent

import pytest

import corpus_pipeline
from noonarc.llm import jobs
from noonarc.llm.documents import read_corpus_table
from noonarc.llm.simhash import compute_simhash
from noonarc.plans.catalog import get_jobs
from noonarc.sources.filesystem import list_names
from noonarc.workspace import get_checkpoint_folder
from tests.llm.made_up import write_corpus
from tests.plans import UNSCALABLE_NODE_PATTERN, explain_plan, recorded_plans

JOBS = get_jobs(jobs) | {"pipeline": corpus_pipeline.run}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, for_each_name):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"), {})
    return for_each_name(lambda name: JOBS[name](spark, data_dir).collect())


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", {100, 101, 102, 104}),
        ("exact_dedup", {101, 106}),
        ("near_dedup", {101, 102, 106}),
    ],
)
def test_filter_stage_emits_retained_edge_case_rows_once_and_unchanged(
    spark, odd_corpus_dir, stage, dropped
):
    docs_df = read_corpus_table(spark, odd_corpus_dir)
    expected = {row for row in docs_df.collect() if row.doc_id not in {None, *dropped}}
    assert Counter(STAGES[stage](spark, docs_df, odd_corpus_dir).collect()) == Counter(
        expected
    )


def test_source_mixing_upsamples_small_sources_and_drops_blank_texts(
    spark, odd_corpus_dir
):
    docs_df = read_corpus_table(spark, odd_corpus_dir)
    rows = corpus_pipeline.source_mixing(spark, docs_df, odd_corpus_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert set(rows) <= set(docs_df.collect())
    assert [doc_counts[doc_id] for doc_id in (1, -(2**63), 100, 101, 102, None)] == [
        2,
        2,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("job", [jobs.exact_duplicate_groups, jobs.source_mix])
def test_exact_dedup_and_mixing_run_no_python_on_executors(spark, odd_corpus_dir, job):
    with recorded_plans() as plans:
        plans.append(explain_plan(job(spark, odd_corpus_dir), "simple"))
    assert len(plans) > 1 and not re.search(
        f"Python|Pandas|Arrow|{UNSCALABLE_NODE_PATTERN}", "".join(plans)
    )


def test_each_stage_consumes_previous_stage_output(
    spark, delivered_dir, tmp_path, caplog
):
    existing_dirs = list_names(spark, get_checkpoint_folder(spark))
    with recorded_plans() as plans, caplog.at_level(
        logging.INFO, corpus_pipeline.logger.name
    ):
        pieces = corpus_pipeline.run(spark, delivered_dir, str(tmp_path)).collect()
    assert not re.search(UNSCALABLE_NODE_PATTERN, "".join(plans))
    docs = read_corpus_table(spark, delivered_dir).collect()
    identified, exact_deduped, near_deduped, mixed = (
        spark.read.parquet(f"{tmp_path}/{name}").collect() for name in [*STAGES][:4]
    )

    assert set(identified) <= set(docs) and len(identified) >= 0.99 * len(docs)
    first_row_by_text = {
        re.sub("[ \t-\r]+", " ", row.text): row
        for row in sorted(identified, reverse=True)
    }
    assert sorted(exact_deduped) == sorted(first_row_by_text.values())
    fingerprints = [
        compute_simhash(row.text.encode(), 3) % 2**64 for row in near_deduped
    ]
    assert set(mixed) < set(near_deduped) <= set(exact_deduped)
    assert all(
        (value ^ other).bit_count() > 3
        for i, value in enumerate(fingerprints)
        for other in fingerprints[:i]
    )
    n_words, n_mixed_words = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_words, rel=0.01)
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )

    row_counts = [
        len(rows)
        for rows in (docs, identified, exact_deduped, near_deduped, mixed, pieces)
    ]
    assert [record.args for record in caplog.records] == list(
        zip(STAGES, row_counts, row_counts[1:], strict=False)
    )
    assert all(
        name.startswith("rdd-")
        for name in {*list_names(spark, get_checkpoint_folder(spark))}
        - {*existing_dirs}
    )


def test_cli_runs_job_without_package_installed_on_executors(odd_corpus_dir, tmp_path):
    script = "import runpy, sys; sys.path.append(sys.argv.pop()); runpy.run_module('noonarc.llm', run_name='__main__')"
    args = [
        "text_languages",
        odd_corpus_dir,
        "--master",
        "local[2]",
        Path(corpus_pipeline.__file__).parent,
    ]
    result = subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        capture_output=True,
        timeout=300,
    )
    assert b"confidence" in result.stdout, result.stderr.decode()


def test_jobs_with_broadcast_models_run_without_package_installed_on_executors(
    odd_corpus_dir, tmp_path
):
    script = dedent("""
        import sys
        sys.path.append(sys.argv[1])
        from noonarc.llm import jobs
        from noonarc.session import build_session
        for job in (jobs.whitened_embeddings, jobs.piece_round_trips):
            assert job(build_session("local[2]", {"spark.sql.shuffle.partitions": "2"}), sys.argv[2]).collect()
    """)
    args = [Path(corpus_pipeline.__file__).parent, odd_corpus_dir]
    result = subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr.decode()
