"""Check jobs with no SQL equivalent against brute-force references or their documented error bounds."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from noonarc.layout import CHANNELS, CURVE_KEY, DAY_KEY, FAMILIES, FEATURE_NAMES
from noonarc.plans import audits, calibration, daily, modelling
from tests import brute_force
from tests.comparing import assert_same_rows

FEATURES = list(FEATURE_NAMES)


@pytest.fixture(scope="module")
def days(spark, data_dir) -> pd.DataFrame:
    return daily.daily_feature_table(spark, data_dir).toPandas().sort_values(DAY_KEY)


@pytest.fixture(scope="module")
def fits(spark, data_dir) -> pd.DataFrame:
    return (
        daily.daily_cosine_fit(spark, data_dir)
        .where("status = 'ok'")
        .toPandas()
        .sort_values(CURVE_KEY)
    )


@pytest.fixture(scope="module")
def curves(data_dir) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    valid_samples = (
        read_midday_samples(data_dir, "diffuse_samples")
        .query("diffuse_var <= 0.05")
        .dropna()
    )
    return {
        key: (rows.frac.to_numpy(), rows.diffuse.to_numpy())
        for key, rows in valid_samples.groupby(CURVE_KEY)
    }


def read_midday_samples(data_dir: str, table: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        .dropna(subset="day_no")
        .query("0.3 <= frac <= 0.7")
    )


def iter_train_test_splits(
    days: pd.DataFrame, first_day: int = 30, last_day: int = 60, least: int = 2
) -> Iterator[tuple]:
    """Yield (site ID, training matrix, test days) for each site with `least` or more training days."""
    for site_id, site_days in days.groupby("site_id"):
        is_training = site_days.day_no.between(first_day, last_day)
        if is_training.sum() >= least:
            yield site_id, site_days[is_training][FEATURES].to_numpy(), site_days[
                ~is_training
            ]


def scores(
    test_df: pd.DataFrame, predictions: np.ndarray, label_col: str = "amplitude_1"
) -> pd.DataFrame:
    labels = test_df[label_col].to_numpy()
    return test_df[DAY_KEY].assign(
        label=labels,
        prediction=predictions,
        squared_residual=(predictions - labels) ** 2,
    )


def assert_is_quantile(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_all_channel_scores_match_reference(spark, data_dir, days):
    expected = [
        scores(
            test_df,
            brute_force.predict(train, test_df[FEATURES].to_numpy(), 4 * i),
            FEATURES[4 * i],
        ).assign(channel=channel)
        for _, train, test_df in iter_train_test_splits(days)
        for i, channel in enumerate(CHANNELS)
    ]
    assert_same_rows(modelling.all_channel_scores(spark, data_dir), pd.concat(expected))


def test_ridge_scores_match_reference(spark, data_dir, days):
    expected = [
        scores(
            test_df,
            brute_force.predict(train, test_df[FEATURES].to_numpy(), penalty=0.1),
        )
        for _, train, test_df in iter_train_test_splits(days)
    ]
    assert_same_rows(
        modelling.ridge_baseline_scores(spark, data_dir), pd.concat(expected)
    )


def test_rolling_scores_match_reference(spark, data_dir, days):
    expected = []
    for day_no in days.day_no.unique():
        for _, train, held_out_df in iter_train_test_splits(
            days, day_no - 31, day_no - 1
        ):
            test_df = held_out_df[held_out_df.day_no == day_no]
            predictions = brute_force.predict(train, test_df[FEATURES].to_numpy())
            expected.append(scores(test_df, predictions).assign(n_train=len(train)))
    assert_same_rows(
        modelling.rolling_baseline_scores(spark, data_dir), pd.concat(expected)
    )


def test_training_range_sweep_matches_reference(spark, data_dir, days):
    expected = []
    for first_day in range(0, 91, 15):
        for site_id, train, test_df in iter_train_test_splits(
            days, first_day, first_day + 30
        ):
            errors = np.abs(
                brute_force.predict(train, test_df[FEATURES].to_numpy())
                - test_df.amplitude_1
            )
            if len(test_df):
                rmse = np.sqrt(np.mean(errors**2))
                expected.append(
                    (
                        site_id,
                        first_day,
                        len(train),
                        len(test_df),
                        rmse,
                        np.median(errors),
                    )
                )
    assert_same_rows(modelling.training_range_sweep(spark, data_dir), expected)


def test_ridge_penalty_search_matches_reference(spark, data_dir, days):
    def compute_loocv_rmse(train: np.ndarray, penalty: float) -> float:
        indices = range(len(train))
        predictions = [
            brute_force.predict(np.delete(train, i, 0), train[[i]], penalty=penalty)[0]
            for i in indices
        ]
        return np.sqrt(np.mean((predictions - train[:, 0]) ** 2))

    expected = []
    for site_id, train, _ in iter_train_test_splits(days, least=3):
        errors = {
            penalty: compute_loocv_rmse(train, penalty)
            for penalty in (10.0, 1.0, 0.1, 0.01, 0.001)
        }
        best_penalty = min(errors, key=errors.get)
        expected += [
            (site_id, penalty, len(train), rmse, penalty == best_penalty)
            for penalty, rmse in errors.items()
        ]
    assert_same_rows(modelling.ridge_penalty_search(spark, data_dir), expected)


def test_sparse_slopes_match_reference(spark, data_dir, days):
    expected = [
        (site_id, name, slope, len(train))
        for site_id, train, _ in iter_train_test_splits(days, least=3)
        for name, slope in zip(
            FEATURES[1:], brute_force.fit_elastic_net(train, 0.05, 0.025), strict=True
        )
    ]
    assert_same_rows(modelling.sparse_baseline_slopes(spark, data_dir), expected)


def test_fleet_scores_match_reference(spark, data_dir, days):
    pooled = np.vstack(
        [
            train - train.mean(axis=0)
            for _, train, _ in iter_train_test_splits(days, least=1)
        ]
    )
    expected = [
        scores(
            test_df,
            means[0]
            + brute_force.predict(pooled, test_df[FEATURES].to_numpy() - means),
        )
        for _, train, test_df in iter_train_test_splits(days, least=1)
        for means in [train.mean(axis=0)]
    ]
    assert_same_rows(
        modelling.fleet_baseline_scores(spark, data_dir), pd.concat(expected)
    )


def test_subspace_scores_match_reference(spark, data_dir, days):
    pooled = np.vstack(
        [train - train.mean(axis=0) for _, train, _ in iter_train_test_splits(days)]
    )
    components = np.linalg.eigh(np.cov(brute_force.standardise(pooled, pooled).T))[1][
        :, -3:
    ]
    expected = []
    for site_id, train, test_df in iter_train_test_splits(days):
        vectors = brute_force.standardise(
            test_df[FEATURES].to_numpy() - train.mean(axis=0), pooled
        )
        for day_no, residual in zip(
            test_df.day_no, vectors - vectors @ components @ components.T, strict=True
        ):
            expected.append(
                (
                    site_id,
                    day_no,
                    residual @ residual,
                    FEATURES[np.abs(residual).argmax()],
                )
            )
    assert_same_rows(modelling.feature_subspace_scores(spark, data_dir), expected)


def test_shared_shape_fits_match_reference(spark, data_dir, fits, curves):
    expected = []
    for day_key, channels in fits[fits.channel.isin(CHANNELS)].groupby(DAY_KEY).channel:
        if len(channels) == len(CHANNELS):
            day_curves = [curves[*day_key, channel] for channel in CHANNELS]
            amplitudes, omega, phase = brute_force.fit_shared_shape(day_curves)
            for channel, amplitude, (fracs, readings) in zip(
                CHANNELS, amplitudes, day_curves, strict=True
            ):
                error = np.linalg.norm(
                    amplitude * np.cos(omega * (fracs - phase)) - readings
                ) / len(fracs)
                expected.append(
                    (*day_key, channel, len(fracs), amplitude, omega, phase, error)
                )
    assert_same_rows(daily.shared_shape_fit(spark, data_dir), expected)


def test_robust_fits_minimise_huber_loss(spark, data_dir, fits, curves):
    def compute_loss(fit: tuple) -> float:
        fracs, readings = curves[fit.site_id, fit.day_no, fit.channel]
        return brute_force.huber_loss(
            fit.amplitude * np.cos(fit.omega * (fracs - fit.phase)) - readings, readings
        )

    robust_fits = (
        daily.robust_cosine_fit(spark, data_dir).toPandas().sort_values(CURVE_KEY)
    )
    np.testing.assert_array_equal(
        robust_fits[[*CURVE_KEY, "n"]], fits[[*CURVE_KEY, "n"]]
    )
    np.testing.assert_allclose(
        robust_fits.loss,
        [compute_loss(fit) for fit in robust_fits.itertuples()],
        rtol=1e-9,
    )

    loss_ratios = robust_fits.loss.to_numpy() / [
        compute_loss(fit) for fit in fits.itertuples()
    ]
    assert loss_ratios.max() <= 1 + 1e-9
    spot_check_indices = [*loss_ratios.argsort()[:12], *range(0, len(robust_fits), 100)]
    for fit in robust_fits.iloc[spot_check_indices].itertuples():
        assert fit.loss <= brute_force.least_huber_loss(
            *curves[fit.site_id, fit.day_no, fit.channel]
        ) * (1 + 1e-9)


def test_change_points_minimise_segmentation_cost(spark, data_dir):
    gains = (
        calibration.channel_gain_daily(spark, data_dir).toPandas().sort_values("day_no")
    )
    expected = []
    for key, history in gains.groupby(["site_id", "channel"]):
        log_gains, day_nos, best_by_prefix = (
            np.log(history.gain.to_numpy()),
            history.day_no.to_numpy(),
            [(0.0, [0])],
        )
        for end in range(1, len(log_gains) + 1):
            best_by_prefix.append(
                min(
                    (
                        cost + log_gains[start:end].var() * (end - start) + 0.01,
                        [*breakpoints, end],
                    )
                    for start, (cost, breakpoints) in enumerate(best_by_prefix)
                )
            )
        breakpoints, prev_gain = best_by_prefix[-1][1], None
        for start, end in pairwise(breakpoints):
            gain = np.exp(log_gains[start:end].mean())
            expected.append(
                (
                    *key,
                    day_nos[start],
                    day_nos[end - 1],
                    end - start,
                    gain,
                    prev_gain and gain / prev_gain,
                )
            )
            prev_gain = gain
    assert_same_rows(calibration.gain_change_points(spark, data_dir), expected)


def test_intercalibration_matches_reference(spark, data_dir, fits):
    sites = pd.read_parquet(f"{data_dir}/sites.parquet").dropna(subset="area_id")
    expected = []
    for (area_id, channel), panel in fits.merge(sites).groupby(["area_id", "channel"]):
        effects = brute_force.site_effects(
            panel.site_id.to_numpy(), panel.day_no.to_numpy(), np.log(panel.amplitude)
        )
        for site_id, (n_linked, effect) in effects.items():
            n_days = (panel.site_id == site_id).sum()
            expected.append(
                (site_id, channel, int(area_id), n_days, n_linked, np.exp(effect))
            )
    assert_same_rows(calibration.area_intercalibration(spark, data_dir), expected)


def test_classifier_ranks_held_out_days(spark, data_dir):
    rows = calibration.fault_day_classifier(spark, data_dir).toPandas()
    rows = rows.merge(
        calibration.channel_gain_daily(spark, data_dir).toPandas(),
        how="outer",
        validate="1:1",
    )
    is_reported = pd.Series(False, rows.index)
    for report in (
        pd.read_parquet(f"{data_dir}/fault_reports.parquet")
        .fillna({"last_day_no": np.inf})
        .itertuples()
    ):
        matches_key = (rows.site_id == report.site_id) & (
            (rows.channel == report.channel) | np.isnan(report.channel)
        )
        is_reported |= matches_key & rows.day_no.between(
            report.first_day_no, report.last_day_no
        )
    assert rows.faulty.equals(is_reported)
    assert rows.held_out.equals(rows.day_no > 70)
    assert rows.fault_probability.between(0, 1).all()

    held_out = rows[rows.held_out]
    model_auc, baseline_auc = (
        brute_force.roc_auc(y_score.to_numpy(), held_out.faulty.to_numpy())
        for y_score in (
            held_out.fault_probability,
            np.log(held_out.relative_gain).abs(),
        )
    )
    assert model_auc >= baseline_auc - 0.05


def test_sky_regime_clusters_are_near_optimal(spark, data_dir):
    valid_samples = read_midday_samples(data_dir, "sky_samples").query(
        "0 <= variability < inf"
    )
    profiles = valid_samples.groupby(DAY_KEY).variability.agg(
        clear_share=lambda v: (v < 1).mean(),
        mean_variability="mean",
        std_variability=lambda v: v.std(ddof=0),
    )
    clustered = audits.sky_regime_clusters(spark, data_dir).toArrow()
    assert_same_rows(clustered.drop_columns("regime"), profiles.reset_index())

    rows = clustered.to_pandas()
    points = brute_force.standardise(*[rows[profiles.columns].to_numpy()] * 2)
    regimes = rows.regime.to_numpy()
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in (1, 2, 3)]
    )
    assert (np.diff(centroids[:, 1]) > 0).all()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == regimes - 1
        )
        >= 0.99
    )
    assert np.sum(
        (points - centroids[regimes - 1]) ** 2
    ) <= 1.25 * brute_force.min_kmeans_cost(points, 3)


def test_ratio_quartiles_are_within_rank_error(spark, data_dir):
    valid_samples = read_midday_samples(data_dir, "ratio_samples").query(
        "ratio_var <= 0.05 and -inf < ratio < inf"
    )
    ratios_by_curve = {
        key: ratios
        for key, ratios in valid_samples.groupby(CURVE_KEY).ratio
        if len(ratios) >= 1000
    }
    rows = daily.approx_ratio_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.n for row in rows} == {
        key: len(ratios) for key, ratios in ratios_by_curve.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[-3:], (0.25, 0.5, 0.75), strict=True):
            assert_is_quantile(ratios_by_curve[row[:3]], estimate, quantile, 0.01)


def test_variability_cutoffs_are_within_rank_error(spark, data_dir):
    series = {}
    for family in FAMILIES:
        valid_samples = read_midday_samples(data_dir, family.table).query(
            f"0 <= {family.variability} < inf"
        )
        by_channel = (
            valid_samples if family.has_channel else valid_samples.assign(channel=0)
        ).groupby("channel")
        series |= {
            (family.name, channel): values
            for channel, values in by_channel[family.variability]
        }
    rows = audits.approx_variability_cutoffs(spark, data_dir).collect()
    counts = {
        (*key, percent): len(values)
        for key, values in series.items()
        for percent in (50, 75, 90, 95, 99)
    }
    assert {row[:3]: row.n for row in rows} == counts
    for row in rows:
        assert_is_quantile(series[row[:2]], row.cutoff, row.keep_percent / 100, 0.002)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    samples = (
        pd.read_parquet(f"{data_dir}/ratio_samples.parquet")
        .dropna(subset="day_no")
        .query("0 <= frac <= 1")
    )
    is_first = ~samples.duplicated([*CURVE_KEY, "frac"])
    groups = {(None, None): is_first}
    groups |= {
        (site_id, None): mask for site_id, mask in is_first.groupby(samples.site_id)
    }
    groups |= {
        (None, day_no): mask for day_no, mask in is_first.groupby(samples.day_no)
    }
    rows = audits.approx_distinct_instants(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in rows} == {
        key: len(mask) for key, mask in groups.items()
    }
    for row in rows:
        assert row.n_instants == pytest.approx(groups[row[:2]].sum(), rel=0.05, abs=2)
