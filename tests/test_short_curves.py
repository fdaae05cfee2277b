"""Test cosine fits of curves spanning seconds or minutes against a 60-digit precision reference."""

from decimal import Decimal, localcontext
from math import atan2, factorial, hypot, pi, sqrt

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from noonarc.layout import CHANNELS, DIFFUSE
from noonarc.numerics.short_cosine import (
    FRAME_SIZE,
    TIME_TERMS,
    VALUE_TERMS,
    merge_local_sums,
)
from noonarc.operators.curves import fit_daily_curves, fit_shared_shapes
from noonarc.operators.features import daily_features
from noonarc.operators.robust import fit_robust_curves
from noonarc.plans import audits, daily
from noonarc.sources.tables import stream_table
from noonarc.streaming.curves import CurveStore
from noonarc.streaming.daily import track_curves
from noonarc.streaming.refresh import ScoreStore
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import (
    LOW_RATE_SETTINGS,
    clear_sky_irradiance,
    arrival_time,
    make_samples,
    make_diffuse_rows,
    append_tables,
    make_df,
    union_tables,
    make_low_rate_days,
)
from tests.plans import explain_plan, recorded_plans


def high_precision_fit(fracs: np.ndarray, readings: np.ndarray) -> tuple:
    """Fit a cosine at 60-digit precision and return its status, amplitude, frequency, phase and fit error."""
    times, values = (
        np.array(list(map(Decimal, column))) for column in (fracs, readings)
    )

    def solve_least_squares(omega: float) -> tuple:
        angles = (times - times[0]) * Decimal(omega)
        cos, sin = (
            sum(
                (-1) ** (k // 2) * angles**k / factorial(k)
                for k in range(first_power, 16, 2)
            )
            for first_power in (2, 1)
        )
        cos += 1
        determinant = (cos @ cos) * (sin @ sin) - (cos @ sin) ** 2
        a = ((cos @ values) * (sin @ sin) - (sin @ values) * (cos @ sin)) / determinant
        b = ((sin @ values) * (cos @ cos) - (cos @ values) * (cos @ sin)) / determinant
        return sum((a * cos + b * sin - values) ** 2), a, b

    with localcontext(prec=60):
        omega = brute_force.minimise(
            lambda candidate: solve_least_squares(candidate)[0], 1, 12, points=12
        )
        squared_error, a, b = map(float, solve_least_squares(omega))
    if not 1.000001 < omega < 11.999999:
        return "not_converged", None, None, None, None
    phase = (
        0.5
        + ((fracs[0] - 0.5) * omega + atan2(b, a) + pi) % (2 * pi) / omega
        - pi / omega
    )
    return "ok", hypot(a, b), omega, phase, sqrt(squared_error) / len(fracs)


@pytest.fixture(scope="module")
def bursts() -> tuple[list[tuple], list[tuple]]:
    """Return samples and high-precision reference fits for curves spanning one second to twenty minutes."""
    rng = np.random.default_rng(0)
    samples = []
    expected = []
    for day_no, seconds in enumerate(np.geomspace(1, 1200, 120)):
        span = seconds / 86_400
        fracs = rng.uniform(0.31, 0.67) + span * np.append(
            [0, 1], rng.random(rng.integers(1, 8))
        )
        # Noise on the scale of the curvature puts some minima inside the search range and others at its bounds.
        readings = clear_sky_irradiance(fracs, 200, rng.uniform(2, 9)) + rng.normal(
            0, 1000 * span**2, len(fracs)
        )
        samples += make_diffuse_rows(fracs, readings, day_no=day_no)
        expected.append(
            (1, day_no, 1, len(fracs), *high_precision_fit(fracs, readings))
        )
    assert 40 < sum(row[4] == "ok" for row in expected) < 100
    return samples, expected


@pytest.fixture(scope="module")
def deliveries() -> list[dict]:
    """Return two deliveries, a month apart, each with half of a one-second curve for channel 2 on day 61."""
    tables = make_low_rate_days(1, [30, 40, 50, 61])
    fracs = 0.62 + np.linspace(0, 1e-5, 8)
    tables[DIFFUSE.table] = [
        row for row in tables[DIFFUSE.table] if row[1:3] != (2, 61)
    ]
    burst_rows = make_diffuse_rows(
        fracs, clear_sky_irradiance(fracs), day_no=61, channel=2
    )
    late_rows = [(*row[:-1], arrival_time(95)) for row in burst_rows[4:]]
    return [
        union_tables(tables, {DIFFUSE.table: burst_rows[:4]}),
        {DIFFUSE.table: late_rows},
    ]


def compute_local_moments(
    points: np.ndarray, value_center: float, time_center: float, half_span: float
) -> np.ndarray:
    powers = np.vander(
        (points[:, 0] - time_center) / (half_span or 1), TIME_TERMS, True
    )
    deviations = points[:, 1] - value_center
    return np.hstack(
        [
            value_center,
            time_center,
            half_span,
            powers.sum(axis=0),
            deviations @ powers[:, :VALUE_TERMS],
            deviations @ deviations,
        ]
    )


def test_short_curve_fits_match_high_precision_reference(spark, bursts):
    samples, expected = bursts
    assert_same_rows(
        fit_daily_curves(make_df(spark, DIFFUSE.table, samples).repartition(3)),
        expected,
        tolerance=1e-6,
    )


def test_features_include_short_curve_fit_and_rescan_only_its_day(spark, tmp_path):
    full_day_fracs = np.linspace(0.3, 0.7, 41)
    burst_fracs = 0.62 + np.arange(3000) * 1e-8
    data_dir = append_tables(
        tmp_path,
        {
            DIFFUSE.table: make_diffuse_rows(
                full_day_fracs, clear_sky_irradiance(full_day_fracs)
            )
            + make_diffuse_rows(
                burst_fracs, clear_sky_irradiance(burst_fracs), day_no=2
            )
        },
    )
    with recorded_plans() as plans:
        features = daily.daily_features_long(spark, data_dir)
    assert "".join(plans).count(
        "FileScan"
    ) == 1 and "EqualTo(day_no,2)" in explain_plan(features)
    expected = [
        (day_no, value) for day_no in (1, 2) for value in (200.0, 5.5, 0.5, 0.0)
    ]
    assert_same_rows(
        features.select("day_no", "feature_value"), expected, tolerance=1e-5
    )


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 999), st.integers(-50, 50)), min_size=1),
        min_size=1,
        max_size=20,
    )
)
def test_incrementally_merged_local_moments_match_moments_of_all_samples(chunks):
    chunks, merged = [
        [0.6, 200] + np.array(chunk) * [1e-8, 1e-3] for chunk in chunks
    ], []
    for points in chunks:
        (min_time, min_value), (max_time, max_value) = points.min(axis=0), points.max(
            axis=0
        )
        chunk_moments = compute_local_moments(
            points,
            (min_value + max_value) / 2,
            (min_time + max_time) / 2,
            (max_time - min_time) / 2,
        )
        merged = merge_local_sums(
            np.array([*merged, chunk_moments]), np.array([len(merged) + 1])
        )
    np.testing.assert_allclose(
        merged[0],
        compute_local_moments(np.vstack(chunks), *merged[0, :FRAME_SIZE]),
        rtol=1e-12,
        atol=1e-12,
    )


def test_streaming_fits_match_reference_for_curves_split_across_micro_batches(
    spark, bursts, tmp_path
):
    samples, expected = bursts
    for offset in range(3):
        data_dir = append_tables(tmp_path / "data", {DIFFUSE.table: samples[offset::3]})
    fits = track_curves(
        stream_table(spark, data_dir, DIFFUSE.table, files_per_batch=1),
        f"{tmp_path}/out",
    ).catch_up()
    assert_same_rows(fits, expected, tolerance=1e-6)
    assert not (tmp_path / "out/checkpoint/state").exists()


def test_curve_store_handles_extended_non_finite_and_singular_curves_idempotently(
    spark, tmp_path
):
    burst_fracs = 0.62 + np.linspace(0, 1e-5, 5)
    full_day_fracs = np.linspace(0.3, 0.7, 9)
    stalled_clock_rows = make_diffuse_rows([0.5] * 3, [1.0, 2.0, 3.0], day_no=4)
    first_batch = [
        row
        for day_no in (1, 2, 3)
        for row in make_diffuse_rows(
            burst_fracs, clear_sky_irradiance(burst_fracs), day_no=day_no
        )
    ] + stalled_clock_rows
    second_batch = (
        make_diffuse_rows(
            full_day_fracs, clear_sky_irradiance(full_day_fracs), day_no=1
        )
        + make_diffuse_rows([0.62], [np.nan], day_no=2)
        + stalled_clock_rows
    )
    store = CurveStore(spark, str(tmp_path))
    for batch_id, batch in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (2, first_batch),
    ]:
        store.add_batch(batch_id, make_df(spark, DIFFUSE.table, batch))
    expected = [
        (1, 19, "ok", 5.5),
        (2, 11, "non_finite", None),
        (3, 10, "ok", 5.5),
        (4, 9, "singular", None),
    ]
    assert_same_rows(
        store.fits().select("day_no", "n", "status", "omega"), expected, tolerance=1e-5
    )
    short_curves = spark.read.parquet(f"{tmp_path}/*0002-*").where(
        "close_up IS NOT NULL"
    )
    assert_same_rows(short_curves.select("day_no"), [(3,), (4,)])


def test_refresh_completes_day_with_short_curve_split_across_arrival_months(
    spark, deliveries, tmp_path
):
    store = ScoreStore(spark, f"{tmp_path}/out", LOW_RATE_SETTINGS)
    store.catch_up(append_tables(tmp_path / "data", union_tables(*deliveries)))
    assert store.scores().first().day_no == 61
    assert_same_rows(
        store.features(),
        daily_features(
            make_samples(spark, union_tables(*deliveries)), LOW_RATE_SETTINGS
        ),
    )


def test_dropped_day_report_marks_day_with_short_curve_as_complete(
    spark, deliveries, tmp_path
):
    report = audits.dropped_day_report(
        spark,
        append_tables(tmp_path, union_tables(*deliveries)),
        settings=LOW_RATE_SETTINGS,
    )
    assert_same_rows(
        report.where("day_no = 61"), [(1, 61, False, 6, 6, True, "complete")]
    )


def test_robust_fit_covers_exactly_the_short_curves_with_a_least_squares_fit(
    spark, bursts
):
    samples, expected = bursts
    fits = fit_robust_curves(make_df(spark, DIFFUSE.table, samples))
    # No residual is large enough to be an outlier, so both losses have the same minimum.
    converged_fits = [(row[1], *row[5:8]) for row in expected if row[4] == "ok"]
    assert_same_rows(
        fits.select("day_no", "amplitude", "omega", "phase"),
        converged_fits,
        tolerance=1e-2,
    )


def test_shared_shape_fit_recovers_parameters_from_short_curves(spark):
    rng = np.random.default_rng(0)
    samples = []
    expected = []
    for day_no, seconds in enumerate(np.geomspace(3, 1200, 20)):
        span = seconds / 86_400
        start = rng.uniform(0.35, 0.6)
        omega = rng.uniform(3, 8)
        for channel in CHANNELS:
            is_full_day = day_no % 5 == 0 and channel > 1
            fracs = (
                np.linspace(0.3, 0.7, 12)
                if is_full_day
                else start + span * rng.random(12)
            )
            # Each timestamp has readings equally far above and below the cosine, so it remains the least-squares fit.
            amplitude = 100.0 + 20 * channel
            residual = 300 * span**2
            for offset in (-residual, residual):
                samples += make_diffuse_rows(
                    fracs,
                    clear_sky_irradiance(fracs, amplitude, omega, 0.48) + offset,
                    day_no=day_no,
                    channel=channel,
                )
            expected.append(
                (1, day_no, channel, 24, amplitude, omega, 0.48, residual / sqrt(24))
            )
    assert_same_rows(
        fit_shared_shapes(make_df(spark, DIFFUSE.table, samples)),
        expected,
        tolerance=1e-5,
    )
