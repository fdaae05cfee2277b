"""Tests for bootstrap confidence intervals on daily amplitudes."""

import numpy as np
import pandas as pd
import pytest

from noonarc import DEFAULTS
from noonarc.layout import CURVE_KEY, DIFFUSE
from noonarc.numerics import bootstrap
from noonarc.operators.curve_sums import basis_for
from noonarc.operators.intervals import amplitude_intervals
from noonarc.plans import daily
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import clear_sky_irradiance, make_diffuse_rows, make_df
from tests.plans import count_nodes, explain_plan

FRACS = np.linspace(0.3, 0.7, 81)


def test_job_returns_daily_amplitudes_with_one_scan_and_one_shuffle(spark, data_dir):
    timestamp_counts = (
        run_sql("screen_sunny_diffuse", data_dir)
        .to_pandas()
        .groupby(CURVE_KEY)
        .frac.nunique()
    )
    fits = (
        run_sql("daily_cosine_fit", data_dir)
        .to_pandas()
        .join(timestamp_counts.rename("n_instants"), CURVE_KEY)
    )
    intervals = daily.daily_amplitude_intervals(spark, data_dir)
    assert [
        count_nodes(explain_plan(intervals), node)
        for node in ("Scan parquet", "Exchange")
    ] == [1, 1]
    valid = intervals.where("std_error > 0 AND amplitude BETWEEN lower AND upper")
    assert_same_rows(
        valid.select(*CURVE_KEY, "n", "amplitude"),
        fits.query("status == 'ok' and n_instants >= 10"),
    )


def test_replicates_from_sums_match_refit_on_resampled_data():
    readings = clear_sky_irradiance(FRACS) + np.random.default_rng(0).normal(0, 2, 81)
    weights = bootstrap.draw_weights(20, seed=1)
    samples = np.column_stack([FRACS, readings, range(81)])
    basis = basis_for(DEFAULTS)
    expected = []
    for repeats in weights[:81].T.astype(int):
        fracs = FRACS.repeat(repeats)
        values = readings.repeat(repeats)
        design_matrix = brute_force.harmonic_basis(
            fracs, brute_force.least_squared_error(fracs, values)[0]
        )
        expected.append(np.hypot(*np.linalg.lstsq(design_matrix, values)[0]))
    sums = sum(
        bootstrap.replicate_sums(chunk, weights, basis)
        for chunk in np.split(samples, 3)
    )
    (result,) = bootstrap.replicate_amplitudes(sums[None], basis, DEFAULTS.omega_range)
    np.testing.assert_allclose(result, expected, atol=0.02 * np.std(expected))


@pytest.mark.parametrize("confidence", [0.5, 0.9])
def test_coverage_matches_confidence_level_under_heteroscedastic_noise(
    spark, confidence
):
    noise = np.random.default_rng(1).laplace(0, 0.01, (1500, 81))
    samples = [
        row
        for day, day_noise in enumerate(noise)
        for row in make_diffuse_rows(
            FRACS, clear_sky_irradiance(FRACS) * (1 + day_noise), day_no=day
        )
    ]
    result = amplitude_intervals(
        make_df(spark, DIFFUSE.table, samples), confidence, 199
    ).toPandas()
    is_covered = (result.lower < 200) & (result.upper > 200)
    assert len(result) == 1500 and is_covered.mean() == pytest.approx(
        confidence, abs=0.03
    )


def test_interval_at_high_sample_rate_is_invariant_to_partitioning_and_duplicates(
    spark,
):
    fracs = np.linspace(0.3, 0.7, 25_000)
    samples = make_df(
        spark,
        DIFFUSE.table,
        make_diffuse_rows(
            fracs,
            clear_sky_irradiance(fracs)
            + np.random.default_rng(2).normal(0, 2, len(fracs)),
        ),
    )
    expected = amplitude_intervals(samples.coalesce(1), 0.9, 199).toPandas()
    assert_same_rows(amplitude_intervals(samples.repartition(12), 0.9, 199), expected)
    with_duplicates = amplitude_intervals(samples.union(samples), 0.9, 199).toPandas()
    pd.testing.assert_frame_equal(with_duplicates, expected.assign(n=50_000), rtol=1e-4)


def test_rejects_too_few_replicates(spark):
    with pytest.raises(ValueError, match="9 replicates"):
        amplitude_intervals(make_df(spark, DIFFUSE.table, []), 0.9, 9)
