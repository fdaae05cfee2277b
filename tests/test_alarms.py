"""Tests for alarms, episodes and corrections derived from scores, and their evaluation against fault reports."""

from math import inf, nan

import numpy as np
from pyspark.sql import functions as F

from noonarc.layout import CHANNELS, DIFFUSE
from noonarc.operators import alarms, faults
from noonarc.operators.baselines import SCORE_SCHEMA
from noonarc.plans import calibration, findings
from tests.brute_force import roc_auc
from tests.comparing import assert_same_rows
from tests.made_up import (
    LOW_RATE_SETTINGS,
    make_diffuse_rows,
    append_tables,
    make_df,
    union_tables,
    make_low_rate_days,
)

FLAG_SCHEMA = "site_id BIGINT, day_no BIGINT, departure DOUBLE, flagged BOOLEAN"
GAIN_SCHEMA = "site_id BIGINT, day_no BIGINT, channel INT, relative_gain DOUBLE"


def make_scores_df(spark, residuals: dict[int, float]):
    return make_df(
        spark,
        SCORE_SCHEMA,
        [(1, day, 100 + resid, 100, resid**2) for day, resid in residuals.items()],
    )


def make_reports_df(spark, reports: list[tuple]):
    """Build synthetic fault reports for site 1 from (channel, first day, last day) tuples."""
    return make_df(
        spark,
        "fault_reports",
        [(i, 1, *report, None) for i, report in enumerate(reports)],
    )


def test_injected_faults_are_detected_and_attributed_to_correct_channels(
    spark, odd_dir
):
    periods = calibration.gain_fault_periods(spark, odd_dir)
    assert_same_rows(
        periods, [(1, 1, 70, 74, 3, 3, 0.7), (2, 3, 64, 66, 2, 2, 1.3)], tolerance=0.01
    )
    causes = (
        findings.alarm_causes(spark, odd_dir)
        .where("cause != 'unexplained'")
        .drop("departure")
    )
    assert_same_rows(
        causes,
        [(1, day, 1, 0.7, "scored_channel") for day in (70, 72, 74)],
        tolerance=0.01,
    )


def test_alarm_from_faulty_predictor_is_attributed_to_other_channel(spark, tmp_path):
    data_dir = append_tables(
        tmp_path,
        union_tables(
            make_low_rate_days(1, range(30, 75)), make_low_rate_days(1, [75], {4: 0.4})
        ),
    )
    causes = findings.alarm_causes(spark, data_dir, settings=LOW_RATE_SETTINGS).where(
        "cause != 'unexplained'"
    )
    assert_same_rows(
        causes.drop("departure"), [(1, 75, 4, 0.4, "other_channel")], tolerance=0.01
    )


def test_outlier_does_not_inflate_alarm_threshold(spark):
    flags = alarms.flag_scores(
        make_scores_df(spark, {1: -1, 2: 0, 3: 1, 4: 2, 5: -1e6}), 3.5
    )
    expected = [
        (day, resid / 1.4826, day == 5)
        for day, resid in enumerate([-1, 0, 1, 2, -1e6], start=1)
    ]
    assert_same_rows(flags.select("day_no", "robust_z", "flagged"), expected)


def test_no_alarms_when_mad_is_zero(spark):
    flags = alarms.flag_scores(make_scores_df(spark, {1: 2, 2: 2, 3: 50}), 3.5)
    assert_same_rows(flags.select("robust_z", "flagged"), [(None, False)] * 3)


def test_top_scores_break_ties_by_earliest_day(spark):
    top_scores = alarms.get_top_scores(
        make_scores_df(spark, {4: 3, 2: -3, 9: 5, 1: 1}), 2
    )
    assert_same_rows(top_scores.select("place", "day_no"), [(1, 9), (2, 2)])


def test_episode_ends_at_unflagged_day_or_long_gap(spark):
    days = [
        (1, -4, True),
        (8, 4, True),
        (16, 5, True),
        (17, 0, False),
        (18, 6, True),
        (19, -8, True),
    ]
    episodes = alarms.merge_episodes(
        make_df(spark, FLAG_SCHEMA, [(1, *day) for day in days]), 7
    )
    assert_same_rows(
        episodes,
        [(1, 1, 8, 2, 0.0, 1), (1, 16, 16, 1, 5.0, 16), (1, 18, 19, 2, -1.0, 19)],
    )


def test_marks_days_and_channels_covered_by_fault_reports(spark):
    reports = make_reports_df(
        spark,
        [(1, 2, 5), (1, 3, 3), (1, 8, 6), (1, None, 9), (2, 9, None), (None, 7, 7)],
    )
    rows = [(1, day, channel) for day in range(1, 11) for channel in (1, 2)]
    labelled = faults.mark_reported_faults(
        make_df(spark, "site_id BIGINT, day_no BIGINT, channel INT", rows), reports
    )
    fault_days_by_channel = {1: {2, 3, 4, 5, 7}, 2: {7, 9, 10}}
    assert_same_rows(
        labelled, [(*row, row[1] in fault_days_by_channel[row[2]]) for row in rows]
    )


def test_roc_auc_counts_tied_scores_as_half(spark):
    flags = alarms.flag_scores(make_scores_df(spark, {1: 1, 2: 2, 3: -2, 4: 90}), 3.5)
    assert_same_rows(
        alarms.evaluate_detection(flags, make_reports_df(spark, [(1, 3, 4)]), 1),
        [(1, 4, 2, 1, 1, 3.5 / 4)],
    )
    assert_same_rows(
        alarms.evaluate_detection(flags, make_reports_df(spark, [(1, 1, 4)]), 1),
        [(1, 4, 4, 1, 1, None)],
    )


def test_rescaling_skips_invalid_readings_and_out_of_range_factors(spark):
    flags = make_scores_df(spark, {1: -50, 2: -51}).withColumn("flagged", F.lit(True))
    readings = [10.0, -9999.0, nan, inf, None]
    diffuse = make_df(
        spark,
        DIFFUSE.table,
        make_diffuse_rows([0.1] * 5, readings)
        + make_diffuse_rows([0.1], [10.0], day_no=2),
    )
    corrected = alarms.rescale_flagged_days(diffuse, flags, 1).select(
        "day_no", "factor", "corrected"
    )
    assert_same_rows(
        corrected,
        [(1, 2.0, value) for value in (20.0, *readings[1:])] + [(2, 1.0, 10.0)],
    )


def test_classifier_ignores_held_out_labels_and_handles_uninformative_labels(spark):
    def predict_probabilities(reports: list[tuple]):
        return faults.classify_days(gains, make_reports_df(spark, reports), 20).drop(
            "faulty"
        )

    rows = [
        (1, day, c, 0.7 if c == 1 and 5 <= day <= 9 else 1 + day * c / 1e4)
        for day in range(30)
        for c in CHANNELS
    ]
    gains = make_df(spark, GAIN_SCHEMA, rows)
    assert_same_rows(
        predict_probabilities([(1, 5, 9)]),
        predict_probabilities([(1, 5, 9), (None, 21, None)]),
    )
    assert predict_probabilities([(None, 21, None)]).select(
        "fault_probability"
    ).distinct().collect() == [(0.0,)]

    top_with_wrong_labels = (
        predict_probabilities([(4, 12, 18)])
        .orderBy(F.desc("fault_probability"))
        .take(5)
    )
    assert {(row.channel, row.day_no) for row in top_with_wrong_labels} == {
        (1, day) for day in range(5, 10)
    }


def test_classifier_maintains_auc_when_report_channel_is_null(spark):
    drift = np.outer(np.linspace(-1, 1, 100), [0.0, 0.02, 0.0, -0.02, 0.01, -0.01])
    log_gains = drift + np.random.default_rng(5).normal(0, 0.004, drift.shape)
    log_gains[20:35, 0] -= 0.3
    log_gains[80:90, 2] += 0.15
    relative_gains = np.exp((log_gains - log_gains.mean(axis=1, keepdims=True)) * 6 / 5)
    rows = [
        (1, day, CHANNELS[i], gain) for (day, i), gain in np.ndenumerate(relative_gains)
    ]
    reports = make_reports_df(spark, [(1, 20, 34), (None, 80, 89)])
    gains = make_df(spark, GAIN_SCHEMA, rows)
    held_out = (
        faults.classify_days(gains, reports, 70)
        .where("held_out")
        .toPandas()
        .merge(gains.toPandas())
    )
    model_auc, baseline_auc = (
        roc_auc(y_score.to_numpy(), held_out.faulty.to_numpy())
        for y_score in (
            held_out.fault_probability,
            np.log(held_out.relative_gain).abs(),
        )
    )
    assert model_auc > baseline_auc - 0.01
