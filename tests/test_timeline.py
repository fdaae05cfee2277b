"""Test time-series operators at exact boundaries and at rates of several samples per second."""

import numpy as np
import pytest

from noonarc.layout import DIFFUSE, RATIO, SKY
from noonarc.operators import timeline
from noonarc.operators.regimes import cluster_regimes, sky_profiles
from noonarc.plans.catalog import JOBS
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    arrival_time,
    make_samples,
    make_diffuse_rows,
    append_tables,
    make_df,
)


def make_sky_df(spark, variabilities: list[tuple[int, float]]):
    return make_df(
        spark,
        SKY.table,
        [
            (1, 1, second / 86400, value, arrival_time(1))
            for second, value in variabilities
        ],
    )


def test_interval_equal_to_threshold_is_not_a_gap(spark):
    sky = make_sky_df(spark, [(26820, None), (27720, 0.2), (28621, 5.0)])
    assert_same_rows(
        timeline.find_gaps(sky, 900),
        [(1, 1, 27720, 28621, 901), (1, 1, 28621, 60480, 31859)],
    )


def test_single_cloudy_sample_or_gap_ends_clear_spell(spark):
    seconds = [*range(30000, 38101, 900), *range(39001, 42602, 900)]
    spells = timeline.find_clear_spells(
        make_sky_df(spark, [*((s, 0.2) for s in seconds), (34500, 1.0)]), 3600, 900
    )
    assert_same_rows(
        spells, [(1, 1, 30000, 33600, 5, 0.2), (1, 1, 39001, 42601, 5, 0.2)]
    )


def test_sub_second_value_change_ends_frozen_run(spark):
    fracs = [0.4, 0.45, 0.499999, 0.5, 0.500001, 0.55, 0.6]
    runs = timeline.find_frozen_runs(
        make_df(spark, DIFFUSE.table, make_diffuse_rows(fracs, [7, 7, 7, 8, 7, 7, 7])),
        3,
        0.02,
    )
    assert_same_rows(
        runs, [(1, 1, 1, 0.4, 0.499999, 3, 7.0), (1, 1, 1, 0.500001, 0.6, 3, 7.0)]
    )


def test_ratio_as_of_join_matches_from_same_second_through_max_age(spark):
    diffuse = make_df(
        spark,
        DIFFUSE.table,
        make_diffuse_rows(
            np.array([39999, 40000, 40060, 40061]) / 86400, [1, 10, 20, 1]
        ),
    )
    ratio = make_df(
        spark,
        RATIO.table,
        [
            (1, 1, 1, 40000 / 86400, value, 0.01, arrival_time(1))
            for value in (2.0, 4.0)
        ],
    )
    assert_same_rows(
        timeline.direct_irradiance(diffuse, ratio, 60), [(1, 1, 1, 4, 2, 45.0, 60.0)]
    )


def test_spike_does_not_cause_precision_loss_in_later_windows(spark):
    seconds = np.arange(30000, 40000, 300)
    levels = [100 + day / 7 for day in range(12)]
    rows = [
        row
        for day, level in enumerate(levels)
        for row in make_diffuse_rows(
            seconds / 86400, np.where(seconds == 30000, 1e12, level), day_no=day
        )
    ]
    later_windows = timeline.moving_variability(
        make_df(spark, DIFFUSE.table, rows), 900
    ).where("second_no > 30900")
    expected = [(day, level, 0.0) for day, level in enumerate(levels)] * 30
    assert_same_rows(
        later_windows.select("day_no", "moving_mean", "moving_variability"),
        expected,
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    ("levels", "regimes"),
    [([0.2] * 3, [1] * 3), ([3, 0.2, 3], [2, 1, 2]), ([3, 2, 0.2], [3, 2, 1])],
)
def test_regime_count_is_capped_by_distinct_daily_profiles(spark, levels, regimes):
    sky = make_df(
        spark,
        SKY.table,
        [(1, day, 0.5, level, arrival_time(1)) for day, level in enumerate(levels)],
    )
    assert_same_rows(
        cluster_regimes(sky_profiles(sky), 3).select("day_no", "regime"),
        list(enumerate(regimes)),
    )


@pytest.fixture(scope="module")
def fast_dir(spark, tmp_path_factory) -> str:
    """Return a directory of synthetic logger data with sub-second bursts and stuck-value runs of random length."""
    rng = np.random.default_rng(3)
    fracs = (
        0.295
        + np.cumsum(rng.choice([0, 0.2, 1, 70], 9000, p=[0.1, 0.6, 0.28, 0.02])) / 86400
    )
    stuck_readings = rng.integers(1, 4, 9000)[
        np.cumsum(rng.random(9000) < np.repeat([0.002, 0.2, 0.0005], 3000))
    ]
    sky = [
        (1, 1, frac, 2.0 * (i == 8000), arrival_time(1)) for i, frac in enumerate(fracs)
    ]
    diffuse = make_diffuse_rows(fracs, stuck_readings) + make_diffuse_rows(
        fracs[::7], rng.normal(50, 1, len(fracs[::7])), channel=2
    )
    ratio = [
        (1, i % 2 + 1, 1, frac, rng.normal(4), 0.01, arrival_time(1))
        for i, frac in enumerate(fracs[::9])
    ]
    tables = {"sky_samples": sky, "diffuse_samples": diffuse, "ratio_samples": ratio}
    return append_tables(tmp_path_factory.mktemp("fast"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "sampling_gaps",
        "clear_sky_spells",
        "stuck_sensor_runs",
        "moving_diffuse_variability",
        "direct_beam_daily",
    ],
)
def test_job_matches_reference_sql_at_high_sample_rate(spark, fast_dir, name):
    assert_same_rows(JOBS[name](spark, fast_dir), run_sql(name, fast_dir))


def test_detects_clock_stalls_and_restarts_in_every_series_and_ignores_duplicates(
    spark,
):
    received_at = arrival_time(9)
    stall_rows = [(5, 0.4, float(reading)) for reading in range(5)]
    restart_rows = [(0, 0.1, 1.0), (0, 0.2, 1.0), (0, None, 1.0)]
    non_fault_rows = (
        [(1, 0.6, 3.0)] * 9
        + [(6, 0.4, float(i)) for i in range(4)]
        + [(7, None, float(i)) for i in range(5)]
    )
    rows = stall_rows + restart_rows + non_fault_rows
    tables = {
        DIFFUSE.table: [
            (1, 2, day, frac, 0.01, reading, received_at) for day, frac, reading in rows
        ],
        RATIO.table: [(1, 6, *row, 0.01, received_at) for row in rows],
        SKY.table: [(1, *row, received_at) for row in rows]
        + [(1, 6, 0.4, 9.0, arrival_time(10))],
    }
    expected = [
        (family, 1, channel, received_at, *fault)
        for family, channel in (("diffuse", 2), ("ratio", 6), ("sky", 0))
        for fault in ((5, "stalled", 5, 0.4, 0.4), (0, "restarted", 3, 0.1, 0.2))
    ]
    assert_same_rows(
        timeline.find_clock_faults(make_samples(spark, tables), 5), expected
    )


def test_moving_window_partition_size_stays_bounded_as_site_count_grows(
    spark, monkeypatch
):
    def get_max_partition_size(n_sites: int) -> int:
        rows = [
            row
            for site_id in range(n_sites)
            for row in make_diffuse_rows([0.4, 0.5], [1.0, 2.0], site_id)
        ]
        windows = timeline.moving_variability(make_df(spark, DIFFUSE.table, rows), 900)
        return np.bincount(
            windows.selectExpr("spark_partition_id()", "n").toArrow()[0]
        ).max()

    monkeypatch.setattr(timeline, "SAMPLES_PER_WINDOW_TASK", 200, raising=False)
    assert max(get_max_partition_size(800), get_max_partition_size(3200)) < 300
