"""Tests for daily cosine fits: least-squares, robust, and with a shape shared across channels."""

from math import inf, nan, sqrt

import numpy as np
import pytest

from noonarc import Settings
from noonarc.layout import CHANNELS, DIFFUSE, FIT_VALUES
from noonarc.numerics import cosine
from noonarc.operators.curves import (
    split_curves,
    fit_daily_curves,
    fit_shared_shapes,
    to_negative_amplitude,
    collect_ranked_curves,
)
from noonarc.operators.robust import fit_robust_curves
from noonarc.plans import daily
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import (
    clear_sky_irradiance,
    make_diffuse_rows,
    append_tables,
    make_df,
)

FRACS = np.arange(30, 71) / 100


def make_samples_df(spark, curves):
    """Build a diffuse samples DataFrame with one day per curve, starting at day 0."""
    rows = [
        row
        for day, (fracs, readings) in enumerate(curves)
        for row in make_diffuse_rows(fracs, readings, day_no=day)
    ]
    return make_df(spark, DIFFUSE.table, rows)


def make_corrupted_curves(count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate noisy cosine curves, each with a gap and one injected defect."""
    curves = []
    for seed in range(count):
        rng = np.random.default_rng(seed)
        fracs = np.delete(
            FRACS, slice(start := rng.integers(30), start + rng.integers(20))
        )
        readings = clear_sky_irradiance(
            fracs, rng.uniform(50, 400), rng.uniform(5, 6.3)
        ) + rng.normal(0, 0.7, len(fracs))
        segment = slice(
            start := rng.integers(len(fracs) - 4), start + rng.integers(4, 14)
        )
        match seed % 7:
            case 0:
                readings[start] *= 3
            case 1:
                readings[start] = -9999
            case 2:
                readings[segment] = readings[start]
            case 3:
                fracs[segment] = fracs[start]
            case 4:
                fracs = fracs[segment]
                readings = readings[segment]
            case 5:
                fracs = np.append(fracs, fracs[segment])
                readings = np.append(readings, 1.2 * readings[segment])
            case 6:
                readings = rng.normal(0, 0.3, len(fracs))
        curves.append((fracs, readings))
    return curves


def test_recovers_parameters_of_noiseless_cosine(spark):
    fits = fit_daily_curves(
        make_samples_df(spark, [(FRACS, clear_sky_irradiance(FRACS))])
    )
    assert_same_rows(fits, [(1, 0, 1, 41, "ok", 200.0, 5.5, 0.5, 0.0)], tolerance=1e-11)
    assert_same_rows(
        to_negative_amplitude(fits).select(*FIT_VALUES),
        [(-200.0, 5.5, -0.0711987, 0.0)],
    )


def test_fit_error_is_residual_norm_divided_by_sample_count(spark):
    paired_curve = np.tile(FRACS, 2), np.append(
        clear_sky_irradiance(FRACS) + 1, clear_sky_irradiance(FRACS) - 1
    )
    fits = fit_daily_curves(make_samples_df(spark, [paired_curve]))
    assert_same_rows(fits.select(*FIT_VALUES), [(200.0, 5.5, 0.5, sqrt(82) / 82)])


def test_fit_has_positive_amplitude_and_phase_nearest_noon(spark):
    fits = fit_daily_curves(
        make_samples_df(spark, [(FRACS, clear_sky_irradiance(FRACS, -80, 10, 0.52))])
    )
    assert_same_rows(fits.select(*FIT_VALUES), [(80.0, 10.0, 0.52 - np.pi / 10, 0.0)])


def test_fit_status_reports_failure_reason(spark):
    cases = [
        ("too_few", [0.4, 0.6], [1.0, nan]),
        ("non_finite", [0.5] * 3, [1.0, 2.0, nan]),
        ("non_finite", [0.4, 0.5, 0.6], [1.0, 2.0, -inf]),
        ("singular", [0.5] * 10, range(10)),
        ("singular", [0.4, 0.6] * 5, range(10)),
        ("singular", FRACS, 0 * FRACS + 7),
        ("not_converged", FRACS, clear_sky_irradiance(FRACS, omega=0.9)),
        ("not_converged", FRACS, clear_sky_irradiance(FRACS, omega=12.1)),
        ("not_converged", FRACS, clear_sky_irradiance(FRACS, amplitude=1e200)),
        ("ok", [0.4] * 50 + [0.5] + [0.6] * 50, [170.0] * 50 + [200.0] + [171.0] * 50),
    ]
    fits = (
        fit_daily_curves(make_samples_df(spark, [case[1:] for case in cases]))
        .orderBy("day_no")
        .collect()
    )
    assert [fit.status for fit in fits] == [case[0] for case in cases]
    assert all(
        (fit[name] is None) == (fit.status != "ok")
        for fit in fits
        for name in FIT_VALUES
    )


def test_fit_does_not_converge_on_burst_of_noisy_samples(spark):
    rng = np.random.default_rng(4)
    bursts = [
        (rng.uniform(0.31, 0.69) + np.arange(5) * 1e-7, rng.normal(150, 0.5, 5))
        for _ in range(200)
    ]
    assert_same_rows(
        fit_daily_curves(make_samples_df(spark, bursts)).groupBy("status").count(),
        [("not_converged", 200)],
    )


def test_fit_finds_global_minimum_over_frequency_range(spark):
    curves = make_corrupted_curves(140)
    for fit in fit_daily_curves(
        make_samples_df(spark, curves).repartition(5)
    ).collect():
        omega, sse = brute_force.least_squared_error(*curves[fit.day_no])
        assert fit.status == ("ok" if 1.0001 < omega < 11.9999 else "not_converged")
        if fit.status == "ok":
            assert (fit.omega, fit.fit_error) == pytest.approx(
                (omega, sqrt(sse) / fit.n), rel=1e-5
            )


def test_scaling_readings_scales_only_amplitude_and_error(spark):
    samples = make_samples_df(spark, make_corrupted_curves(21))
    tripled = fit_daily_curves(
        samples.withColumn("diffuse", 3 * samples.diffuse).orderBy("diffuse")
    )
    rescaled = tripled.withColumns(
        {"amplitude": tripled.amplitude / 3, "fit_error": tripled.fit_error / 3}
    )
    assert_same_rows(rescaled, fit_daily_curves(samples))


def test_fit_is_exact_with_wider_window_and_higher_frequencies(spark):
    fracs = np.linspace(0.05, 1.0, 200)
    settings = Settings(fit_window=(0.05, 1.0), omega_range=(2.0, 30.0))
    fits = fit_daily_curves(
        make_samples_df(spark, [(fracs, clear_sky_irradiance(fracs, 50, 27, 0.45))]),
        settings,
    )
    assert_same_rows(
        fits.select(*FIT_VALUES), [(50.0, 27.0, 0.45, 0.0)], tolerance=1e-10
    )


def test_robust_fit_minimises_huber_loss(spark):
    gapped_fracs = np.delete(FRACS, slice(10, 32))
    curve_with_sentinel = gapped_fracs, np.where(
        gapped_fracs == 0.68, -9999, clear_sky_irradiance(gapped_fracs)
    )
    curves = [curve_with_sentinel, *make_corrupted_curves(42)]
    fits = fit_robust_curves(make_samples_df(spark, curves)).collect()
    assert len(fits) > 30
    for fit in fits:
        fracs, readings = curves[fit.day_no]
        residuals = (
            clear_sky_irradiance(fracs, fit.amplitude, fit.omega, fit.phase) - readings
        )
        assert fit.loss == pytest.approx(
            brute_force.huber_loss(residuals, readings), rel=1e-9
        )
        assert fit.loss <= brute_force.least_huber_loss(fracs, readings) * (1 + 1e-9)
        assert abs(fit.phase - 0.5) <= np.pi / fit.omega


def test_distributed_robust_fit_matches_single_task_fit(spark):
    rng = np.random.default_rng(1)
    fracs = np.linspace(0.3, 0.7, 3000)
    spiky_readings = (
        clear_sky_irradiance(fracs)
        + rng.normal(0, 1, len(fracs))
        + 400 * (rng.random(len(fracs)) < 0.03)
    )
    curve_with_duplicates = tuple(
        np.append(values, [values[-1]] * 3000) for values in make_corrupted_curves(1)[0]
    )
    samples = make_samples_df(
        spark,
        [
            (fracs, spiky_readings),
            (fracs, 0 * fracs),
            curve_with_duplicates,
            *make_corrupted_curves(3),
        ],
    )
    distributed = fit_robust_curves(samples, max_gathered=500).toArrow()
    assert_same_rows(distributed, fit_robust_curves(samples))
    assert distributed.sort_by("day_no")["amplitude"][0].as_py() == pytest.approx(
        200, rel=1e-3
    )


def test_distributed_and_single_task_fits_converge_to_same_local_minimum(spark):
    rng = np.random.default_rng(0)
    fracs = np.linspace(0.3, 0.7, 600)
    samples = make_samples_df(
        spark, [(fracs, rng.normal(0, 0.3, 600)) for _ in range(150)]
    )
    single_task = fit_robust_curves(samples).toArrow()
    distributed = fit_robust_curves(samples, max_gathered=500).toArrow()
    assert len(single_task) >= 30 and all(distributed["converged"].to_pylist())
    assert_same_rows(
        distributed.select(["day_no", "loss"]),
        single_task.select(["day_no", "loss"]),
        tolerance=1e-11,
    )
    assert_same_rows(distributed, single_task, tolerance=1e-3)


@pytest.mark.parametrize("max_gathered", [20, 1000])
def test_robust_fit_reports_not_converged_at_max_steps(spark, max_gathered):
    fit = fit_robust_curves(
        make_samples_df(spark, make_corrupted_curves(1)),
        max_gathered=max_gathered,
        max_steps=2,
    ).first()
    assert fit.converged is False


def test_robust_job_warns_on_unconverged_fits(spark, tmp_path):
    data_dir = append_tables(
        tmp_path, {DIFFUSE.table: make_diffuse_rows(*make_corrupted_curves(1)[0])}
    )
    with pytest.warns(
        RuntimeWarning, match="1 fits were still improving after 2 steps"
    ):
        assert (
            not daily.robust_cosine_fit(
                spark, data_dir, max_steps=2, show_convergence=True
            )
            .first()
            .converged
        )


def test_least_squares_fit_reports_not_converged_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(cosine, "MAX_ITERATIONS", 1)
    fit = fit_daily_curves(
        make_samples_df(spark, [(FRACS, clear_sky_irradiance(FRACS, omega=5.6))])
    ).first()
    assert (fit.status, fit.omega) == ("not_converged", None)


def test_shared_shape_fit_allows_negative_amplitude_and_requires_all_channels(spark):
    amplitudes = dict(
        zip(CHANNELS, (100.0, 120.0, -140.0, 160.0, 180.0, 200.0), strict=True)
    )
    rows = [
        row
        for day, channels in ((1, CHANNELS), (2, CHANNELS[1:]))
        for channel in channels
        for row in make_diffuse_rows(
            FRACS[channel:],
            clear_sky_irradiance(FRACS[channel:], amplitudes[channel], 6, 0.48),
            1,
            day,
            channel,
        )
    ]
    expected = [
        (1, 1, channel, 41 - channel, amplitude, 6.0, 0.48, 0.0)
        for channel, amplitude in amplitudes.items()
    ]
    assert_same_rows(fit_shared_shapes(make_df(spark, DIFFUSE.table, rows)), expected)


def test_negative_branch_returns_equivalent_curve(spark, tmp_path):
    data_dir = append_tables(
        tmp_path,
        {
            DIFFUSE.table: make_diffuse_rows(FRACS, clear_sky_irradiance(FRACS))
            + make_diffuse_rows([0.5], [1.0], day_no=2)
        },
    )
    fitted, unfitted = (
        daily.daily_cosine_fit(spark, data_dir, negative_branch=True)
        .orderBy("day_no")
        .collect()
    )
    assert fitted.amplitude == pytest.approx(-200)
    assert clear_sky_irradiance(
        FRACS, fitted.amplitude, fitted.omega, fitted.phase
    ) == pytest.approx(clear_sky_irradiance(FRACS))
    assert (unfitted.status, unfitted.amplitude, unfitted.phase) == (
        "too_few",
        None,
        None,
    )


def test_collected_curves_keep_times_and_readings_aligned(spark):
    rows = make_diffuse_rows(
        [0.6, 0.4, 0.4, 0.4], [1.0, nan, 3.0, 3.0], day_no=9
    ) + make_diffuse_rows([0.5], [2.0], day_no=-1)
    expected = [
        (1, 1, -1, 1, 1, [0.5], [2.0]),
        (1, 1, 9, 2, 4, [0.4, 0.4, 0.4, 0.6], [3.0, 3.0, nan, 1.0]),
    ]
    assert_same_rows(
        collect_ranked_curves(make_df(spark, DIFFUSE.table, rows)), expected
    )


def test_curve_chunks_respect_size_limit_and_concatenate_to_full_curve(spark):
    duplicate_time_rows = make_diffuse_rows(
        [0.5] * 40, [7.0] * 23 + [nan] * 3 + [*range(14)]
    )
    samples = make_df(
        spark,
        DIFFUSE.table,
        make_diffuse_rows(FRACS, clear_sky_irradiance(FRACS)) * 2 + duplicate_time_rows,
    ).repartition(3)
    chunks = split_curves(samples, 24, 5).orderBy("time_slice", "part").collect()
    full_curve = collect_ranked_curves(samples).first()
    assert all(1 <= chunk.n == len(chunk.fracs) <= 5 for chunk in chunks)
    for name in ("fracs", "readings"):
        np.testing.assert_array_equal(
            np.concatenate([chunk[name] for chunk in chunks]), full_curve[name]
        )
