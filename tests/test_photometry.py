"""Tests for Langley calibration on synthetic beam samples with known ground truth."""

from math import exp

from noonarc.operators import photometry
from noonarc.plans import calibration
from noonarc.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import append_tables, make_clear_beam_rows
from tests.plans import capture_plans, count_nodes

SETUPS = [(1, 0.0, 30.0, 2.0, [500.0, 1000.0])]


def test_clear_morning_recovers_top_of_atmosphere_signal(spark, tmp_path):
    clear, hazy, short, sparse = (
        make_clear_beam_rows(1, day, 1, 1500, 0.3) for day in (81, 82, 83, 84)
    )
    hazy = [
        (*row[:4], row[4] * (1.03 if i % 2 else 1), *row[5:])
        for i, row in enumerate(hazy)
    ]
    beam = clear + hazy + short[9:] + sparse[5:16:3]
    fits = calibration.langley_calibration(
        spark, append_tables(tmp_path, {"beam_samples": beam, "site_setups": SETUPS})
    )
    expected_statuses = [
        (81, 11, "ok"),
        (82, 11, "unsteady"),
        (83, 7, "too_few"),
        (84, 4, "too_few"),
    ]
    assert_same_rows(fits.select("day_no", "n", "status"), expected_statuses)
    values = fits.where("day_no != 82").select(
        "day_no", "wavelength_nm", "v0", "optical_depth", "rmse"
    )
    assert_same_rows(
        values,
        [
            (81, 500.0, 1500.0, 0.3, 0.0),
            *((day, 500.0, None, None, None) for day in (83, 84)),
        ],
    )


def test_aerosol_depth_uses_calibration_up_to_seven_days_old(spark, tmp_path):
    aerosol = {1: 0.2, 2: 0.05}
    rayleigh = {1: 0.0088 * 2**4.05, 2: 0.0088}
    beam = [
        row
        for day, first_sample in ((81, 0), (88, 49), (89, 49))
        for channel in aerosol
        for row in make_clear_beam_rows(
            1, day, channel, 1500, aerosol[channel] + rayleigh[channel]
        )[first_sample:]
    ]
    depths = calibration.aerosol_optical_depth(
        spark, append_tables(tmp_path, {"beam_samples": beam, "site_setups": SETUPS})
    )
    expected = [
        (day, channel, n, 1500.0, aerosol[channel], 2.0)
        for day, n in ((81, 81), (88, 41))
        for channel in aerosol
    ]
    expected += [(89, channel, 41, None, None, None) for channel in aerosol]
    assert_same_rows(
        depths.select("day_no", "channel", "n", "v0", "aerosol_depth", "angstrom"),
        expected,
    )


def test_detects_drift_common_to_all_channels_despite_outlier_day(spark, tmp_path):
    beam = [
        row
        for day in range(10, 80, 10)
        for channel in (1, 2)
        for row in make_clear_beam_rows(
            1,
            day,
            channel,
            (900 if day == 70 else 1500) * exp(-0.04 * day / 365),
            day / 200,
        )
    ]
    drift = calibration.calibration_drift(
        spark, append_tables(tmp_path, {"beam_samples": beam, "site_setups": SETUPS})
    )
    assert_same_rows(drift, [(1, channel, 7, 10, 70, -4.0) for channel in (1, 2)])


def test_shuffle_join_scans_beam_twice_and_long_curves_match_sql_reference(
    spark, odd_dir
):
    samples = photometry.with_solar_geometry(
        *(read_table(spark, odd_dir, name) for name in ("beam_samples", "site_setups"))
    )
    plan = capture_plans(
        lambda: photometry.aerosol_depths(samples, 7, max_broadcast_rows=8)
    )
    assert [
        count_nodes(plan, node) for node in ("Scan parquet", "ShuffledHashJoin")
    ] == [2, 1]
    result = photometry.aerosol_depths(samples, 7, max_broadcast_rows=8, accuracy=40)
    assert_same_rows(result, run_sql("aerosol_optical_depth", odd_dir))
