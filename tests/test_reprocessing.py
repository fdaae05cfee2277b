"""Tests for rescoring historical data after corrections are merged."""

import logging

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from noonarc.layout import Samples
from noonarc.operators.alarms import compare_alarms
from noonarc.operators.versions import corrected_samples
from tests.comparing import assert_same_rows
from tests.made_up import arrival_time, make_samples, make_diffuse_rows, make_df
from tests.plans import count_shuffled_rows


def test_classifies_alarm_changes_including_days_missing_from_one_run(spark):
    schema = "site_id BIGINT, day_no BIGINT, squared_residual DOUBLE, flagged BOOLEAN"
    old = make_df(
        spark,
        schema,
        [(1, 1, 9.0, True), (1, 2, 9.0, True), (1, 3, 1.0, False), (1, 4, 9.0, True)],
    )
    new = make_df(
        spark,
        schema,
        [(1, 1, 8.0, True), (1, 2, 2.0, False), (1, 3, 8.0, True), (1, 5, 2.0, False)],
    )
    expected = [
        (9.0, 8.0, "kept"),
        (9.0, 2.0, "cleared"),
        (1.0, 8.0, "raised"),
        (9.0, None, "cleared"),
    ]
    expected.append((None, 2.0, "none"))
    assert_same_rows(
        compare_alarms(old, new),
        [(1, day, *row) for day, row in enumerate(expected, start=1)],
    )


def test_shuffles_only_hours_with_corrections(spark):
    rows = make_diffuse_rows(np.arange(2400) / 2400, [1.0] * 2400)
    corrections = [
        (*rows[i][:5], reading, arrival_time(2))
        for i, reading in ((1210, 2.0), (1211, -9999.0))
    ]
    stored, incoming = (
        make_samples(spark, {"diffuse_samples": batch}) for batch in (rows, corrections)
    )
    incoming = Samples(*(df.withColumn("line_id", F.lit(1)) for df in incoming))
    assert_same_rows(
        corrected_samples(stored, incoming).diffuse,
        rows[:1210] + corrections[:1] + rows[1212:],
        0,
    )
    assert (
        count_shuffled_rows(lambda: corrected_samples(stored, incoming).diffuse)
        < len(rows) / 5
    )
