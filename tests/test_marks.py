"""Tests for quality flags on published samples."""

from collections import Counter
from math import nan

import numpy as np
import pytest

from noonarc.layout import DIFFUSE
from noonarc.operators import joins
from noonarc.operators.marks import Findings, QualityFlag, flag_samples
from noonarc.plans import findings
from tests.comparing import assert_same_rows
from tests.made_up import arrival_time, make_diffuse_rows, make_df
from tests.plans import count_shuffled_rows

PERIOD_SCHEMA = "site_id BIGINT, channel INT, first_day_no BIGINT, last_day_no BIGINT"
RUN_SCHEMA = (
    "site_id BIGINT, channel INT, day_no BIGINT, from_frac DOUBLE, to_frac DOUBLE"
)


def test_flag_ranges_are_inclusive_and_overlaps_count_once(spark):
    reports = [
        (1, 1, 30, 31),
        (1, 1, 30, 30),
        (1, None, 31, 32),
        (1, 7, 50, None),
        (1, 1, 45, 40),
        (1, 1, None, 99),
    ]
    quality_findings = Findings(
        frozen_runs=make_df(
            spark, RUN_SCHEMA, [(1, 1, 5, 0.4, 0.45), (1, 1, 5, 0.6, 0.65)]
        ),
        gain_faults=make_df(spark, PERIOD_SCHEMA, [(1, 1, 10, 12)]),
        episodes=make_df(spark, PERIOD_SCHEMA, [(1, None, 12, 20)]).drop("channel"),
        reports=make_df(spark, PERIOD_SCHEMA, reports),
    )
    cases = [
        (1, 5, frac, 1.0, 8 * (frac in (0.4, 0.45, 0.62)))
        for frac in (0.39, 0.4, 0.45, 0.5, 0.62)
    ]
    quality_by_day = {
        0: 4,
        9: 0,
        10: 16,
        12: 48,
        20: 32,
        21: 0,
        30: 64,
        31: 64,
        32: 64,
        33: 0,
        42: 0,
        45: 0,
        None: 1,
    }
    cases += [
        (1, day_no, 0.5, 1.0, quality) for day_no, quality in quality_by_day.items()
    ]
    cases += [
        (7, day_no, 0.5, 1.0, quality)
        for day_no, quality in {12: 32, 30: 0, 32: 64, 2**62: 64}.items()
    ]
    cases += [(1, 5, nan, 1.0, 1), (1, 5, 0.41, -9999.0, 9), (1, -1, None, None, 5)]
    cases += [(2, 1, 0.5, float(i), 4) for i in range(5)] + [
        (2, 2, 0.5, float(i), 0) for i in range(4)
    ]
    cases += [(2, 3, 0.5, 1.0, 0)] * 6
    samples = [
        (1, channel, day_no, frac, 0.05, value, arrival_time(1))
        for channel, day_no, frac, value, _ in cases
    ]
    samples += [
        (2, 1, 1, 0.5, variability, 1.0, arrival_time(1))
        for variability in (None, nan, -0.01, 0.051)
    ]
    expected = [(1, *case) for case in cases] + [(2, 1, 1, 0.5, 1.0, 2)] * 4
    assert_same_rows(
        flag_samples(
            make_df(spark, DIFFUSE.table, samples), quality_findings, min_stalled=5
        ),
        expected,
    )


def test_report_counts_match_published_rows_and_output_is_not_overwritten(
    spark, odd_dir, tmp_path
):
    rows = findings.publish_quality_marks(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    counts = Counter(
        (*row[:2], flag)
        for row in rows
        for flag in ["all", *(QualityFlag(row.quality) or ["none"])]
    )
    expected = [
        (*key, *(counts[*key, flag] for flag in ["all", *QualityFlag, "none"]))
        for key in {row[:2] for row in rows}
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)
    assert {flag for *_, flag in counts} == {"all", *QualityFlag, "none"}
    with pytest.raises(FileExistsError):
        findings.publish_quality_marks(spark, odd_dir, output_dir=str(tmp_path))


@pytest.mark.parametrize("max_broadcast_rows", [1, joins.MAX_BROADCAST_ROWS])
def test_samples_without_findings_are_not_shuffled(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = [
        row
        for day_no in range(1, 41)
        for row in make_diffuse_rows(
            0.5 + np.arange(100) / 2500, [1.0] * 100, 1, day_no
        )
    ]
    samples = make_df(
        spark, DIFFUSE.table, rows + make_diffuse_rows([0.4] * 5, range(5))
    )
    empty_df = make_df(spark, PERIOD_SCHEMA, [])
    quality_findings = Findings(
        make_df(spark, RUN_SCHEMA, []),
        make_df(spark, PERIOD_SCHEMA, [(1, 1, 7, 8)]),
        empty_df.drop("channel"),
        empty_df,
    )
    assert_same_rows(
        flag_samples(samples, quality_findings, 5).groupBy("quality").count(),
        [(0, 3800), (4, 5), (16, 200)],
    )
    assert (
        count_shuffled_rows(lambda: flag_samples(samples, quality_findings, 5))
        < len(rows) / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    df = make_df(
        spark,
        "key INT, id INT",
        [(key, i) for i, key in enumerate([0] * 60 + [*range(2000)])],
    )
    lookup = make_df(
        spark, "key BIGINT, found INT", [(key, -key) for key in range(0, 20, 2)]
    )
    assert_same_rows(
        joins.join_sparse_lookup(df, lookup, ["key"], how), df.join(lookup, "key", how)
    )
    assert (
        count_shuffled_rows(lambda: joins.join_sparse_lookup(df, lookup, ["key"], how))
        < 200
    )
