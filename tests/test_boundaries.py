"""Boundary tests for audits and reports, using small inputs with hand-computed results."""

from math import inf, nan, sqrt

import numpy as np

from noonarc.layout import CHANNELS
from noonarc.operators import alarms, gains, residuals
from noonarc.operators.baselines import SCORE_SCHEMA
from noonarc.plans import audits, daily, ingest, streams
from tests.comparing import assert_same_rows
from tests.made_up import (
    clear_sky_irradiance,
    arrival_time,
    make_diffuse_rows,
    append_tables,
    make_df,
)

FIT_SCHEMA = "site_id BIGINT, day_no BIGINT, channel INT, n BIGINT, status STRING, amplitude DOUBLE, fit_error DOUBLE"
NOW = arrival_time(1)


def test_rejected_upload_reports_only_first_invalid_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    uploads = [
        ("variability_data.csv", ["1,0.5,NaN", "1,0.5,-9999,extra", None, " \t\r"]),
        ("variability_data.csv", ["", "1,0.5", "1.5,0.5,0.2", "1,0.5,0.2"]),
        ("Variability_data.csv", ["", "1,0.5,0.2"]),
    ]
    lines = [
        (10 * upload_id + line_no, upload_id, 1, file_name, line_no, text, NOW)
        for upload_id, (file_name, file_lines) in enumerate(uploads)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    result = ingest.validate_uploads(
        spark, append_tables(tmp_path, {"raw_lines": lines[::-1]})
    )
    expected = [
        (0, 4, 2, 0, None, None, True),
        (1, 4, 1, 2, 2, "too_few_fields", False),
    ]
    assert_same_rows(
        result.drop("site_id", "file_name"),
        [*expected, (2, 2, 1, 1, 2, "unknown_file", False)],
    )


def test_screening_funnel_counts_each_sample_under_first_failed_rule(spark, tmp_path):
    null_rows = [(None, 0.5, 0.0), (1, 0.1, None)]
    out_of_window = [(1, 0.2999, 9.0), (1, 0.7001, 0.0), (1, nan, 0.0)]
    rows = [
        *null_rows,
        *out_of_window,
        (1, 0.5, nan),
        (1, 0.5, 1.0),
        (1, 0.5, 0.0501),
        (1, 0.3, 0.05),
        (1, 0.7, -9999.0),
    ]
    tables = {
        "ratio_samples": [
            (1, 4, day, frac, nan, variability, NOW) for day, frac, variability in rows
        ],
        "sky_samples": [(1, *row, NOW) for row in rows],
    }
    expected = [("ratio", 1, 4, 10, 2, 3, 3, 2), ("sky", 1, 0, 10, 2, 3, 2, 3)]
    assert_same_rows(
        audits.screening_funnel(spark, append_tables(tmp_path, tables)), expected
    )


def test_screening_sweep_thresholds_are_inclusive(spark, tmp_path):
    rows = [(1, channel, 1, 0.7, nan, 0.02, NOW) for channel in CHANNELS] * 49
    rows += [
        (1, channel, 1, 0.3, 2.0, 0.05 if channel == 6 else 0.03, NOW)
        for channel in CHANNELS
    ]
    rows += [(1, 6, 1, 0.5, None, 0.02, NOW), (1, 6, 1, 0.5, 2.0, 0.2, NOW)]
    retained_counts = {
        0.02: (0, 0, 0),
        0.03: (5, 250, 0),
        0.05: (6, 300, 1),
        0.1: (6, 300, 1),
        0.2: (6, 301, 1),
    }
    expected = [
        (threshold, 50, *counts) for threshold, counts in retained_counts.items()
    ]
    expected += [
        (threshold, min_samples, 0, 0, 0)
        for threshold in retained_counts
        for min_samples in (500, 1000, 1100)
    ]
    assert_same_rows(
        audits.screening_threshold_sweep(
            spark, append_tables(tmp_path, {"ratio_samples": rows})
        ),
        expected,
    )


def test_quality_profile_counts_duplicates_only_for_valid_sample_times(spark, tmp_path):
    valid_time_rows = [
        (1, 0.0, None),
        (1, -0.0, nan),
        (1, 1.0, -inf),
        (1, 1.0, -9999.0),
        (1, 1.0, -2.0),
        (2, 1.0, 5.0),
    ]
    invalid_time_rows = [(None, 0.5, 1.0), (1, 1.5, 7.0)] * 2
    rows = [(1, 1, *row, 0.0, NOW) for row in valid_time_rows + invalid_time_rows]
    rows += [(1, 2, 1, 1.0, nan, 0.0, NOW), (1, 7, None, None, 3.0, 0.0, NOW)]
    expected = [
        (1, 10, 1, 2, 1, -2.0, 7.0, 3),
        (2, 1, 0, 1, 0, None, None, 0),
        (7, 1, 0, 0, 0, 3.0, 3.0, 0),
    ]
    profile = audits.sample_quality_profile(
        spark, append_tables(tmp_path, {"ratio_samples": rows})
    )
    assert_same_rows(profile, [("ratio", 1, *row) for row in expected])


def test_arrival_delay_increments_at_midnight_and_can_be_negative(spark, tmp_path):
    arrivals = [
        (5, arrival_time(5, -0.001)),
        (5, arrival_time(5, 0)),
        (5, arrival_time(5, 23.999)),
        (9, arrival_time(9)),
        (None, NOW),
    ]
    rows = [
        (1, day, None, None, received_at)
        for day, received_at in [*arrivals, (5, arrival_time(5, 24))]
    ]
    expected = [
        ("sky", 1, -1, 1, 1, 0.2),
        ("sky", 1, 0, 3, 2, 0.8),
        ("sky", 1, 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        audits.late_arrival_report(
            spark, append_tables(tmp_path, {"sky_samples": rows})
        ),
        expected,
    )


def test_rollup_computes_median_over_curves_at_every_level(spark):
    fits = [
        (1, day, 1, 4, "ok", 10.0, error) for day, error in enumerate([0.5, 1.0, 1.5])
    ]
    fits += [(1, 0, 2, 9, "ok", 3.0, 8.0), (2, 0, 2, 2, "too_few", None, None)]
    rollup = residuals.roll_up_fits(make_df(spark, FIT_SCHEMA, fits))
    expected = [
        (1, 1, 3, 0, 0.2),
        (1, 2, 1, 0, 8.0),
        (2, 2, 1, 1, None),
        (1, None, 4, 0, 0.25),
        (2, None, 1, 1, None),
    ]
    expected += [(None, 1, 3, 0, 0.2), (None, 2, 2, 1, 8.0), (None, None, 5, 1, 0.25)]
    assert_same_rows(
        rollup.select(
            "site_id", "channel", "n_curves", "n_too_few", "median_relative_rmse"
        ),
        expected,
    )


def test_residuals_are_fitted_minus_observed_and_aggregate_by_half_hour(
    spark, tmp_path
):
    fracs = np.array([0.375, 0.4999, 0.5, 0.625])
    errors = (2.0, -1.0, -1.0)
    rows = [
        row
        for day, amplitude in ((1, 100), (2, 200))
        for error in errors
        for row in make_diffuse_rows(
            fracs, clear_sky_irradiance(fracs, amplitude) - error, day_no=day
        )
    ]
    data_dir = append_tables(
        tmp_path,
        {
            "diffuse_samples": rows
            + make_diffuse_rows([0.5], [1.0], day_no=3)
            + make_diffuse_rows([0.29], [1.0])
        },
    )
    noon_residuals = (
        daily.sample_fit_residuals(spark, data_dir)
        .where("frac = 0.5")
        .select("day_no", "fitted", "residual")
    )
    assert_same_rows(
        noon_residuals,
        [(day, 100.0 * day, error) for day in (1, 2) for error in errors],
    )
    expected = [
        (1, 1, half_hour, 6, 2, 0.0, sqrt((6 + 6 / 4) / 6))
        for half_hour in (18, 23, 24, 30)
    ]
    assert_same_rows(audits.diurnal_residual_profile(spark, data_dir), expected)


def test_score_window_uses_day_range_not_row_count(spark):
    scores = make_df(
        spark,
        SCORE_SCHEMA,
        [(site, day, 0, 0, day) for site, day in ((1, 1), (1, 8), (1, 16), (2, 9))],
    )
    expected = [
        (1, 1, 2, 9.0, sqrt(4.5)),
        (1, 8, 2, 9.0, sqrt(4.5)),
        (1, 16, 1, 16.0, 4.0),
        (2, 9, 1, 9.0, 3.0),
    ]
    assert_same_rows(alarms.sum_nearby_scores(scores, 7), expected)


def test_imputes_single_missing_amplitude_given_at_least_three_complete_days(spark):
    def make_fits(site_id: int, day_no: int, channels: tuple[int, ...]) -> list[tuple]:
        return [
            (
                site_id,
                day_no,
                c,
                9,
                "ok",
                3.0 * day_no**2 if c == 1 else float(day_no),
                0.0,
            )
            for c in channels
        ]

    complete = [
        row
        for site, last_day in ((1, 3), (2, 2))
        for day in range(1, last_day + 1)
        for row in make_fits(site, day, CHANNELS)
    ]
    incomplete = (
        make_fits(1, 10, CHANNELS[1:])
        + make_fits(1, 11, CHANNELS[2:])
        + make_fits(2, 10, CHANNELS[1:])
        + make_fits(3, 10, CHANNELS[:5])
    )
    expected = [(1, 10, 1, 3, 300.0), (2, 10, 1, 2, None), (3, 10, 6, 0, None)]
    assert_same_rows(
        gains.estimate_missing_amplitudes(
            make_df(spark, FIT_SCHEMA, complete + incomplete)
        ),
        expected,
    )


def test_sky_windows_are_start_inclusive_and_stay_within_day(spark, tmp_path):
    samples = [
        (0, 0.0),
        (3599.4, 1.0),
        (3599.6, 0.5),
        (86399, 3.0),
        (86399.6, 0.2),
        (10, -0.1),
        (10, inf),
    ]
    data_dir = append_tables(
        tmp_path,
        {
            "sky_samples": [
                (1, 1, second / 86400, value, NOW) for second, value in samples
            ]
        },
    )
    expected = [
        (0, 2, 0.5, 0.5),
        (1800, 2, 0.5, 0.75),
        (3600, 1, 1.0, 0.5),
        (82800, 1, 0.0, 3.0),
    ]
    assert_same_rows(
        streams.stream_sky_windows(spark, data_dir), [(1, 1, *row) for row in expected]
    )
