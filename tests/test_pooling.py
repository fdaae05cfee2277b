"""Tests for partially pooled baselines against a dense solve, and fleet alarms against leave-one-day-out refits."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from noonarc.layout import DAY_KEY, FEATURE_NAMES
from noonarc.operators.discoveries import (
    fleet_errors,
    flag_alarms_by_fdr,
    select_instruments,
)
from noonarc.operators.features import wide_features
from noonarc.operators.pooled import held_out_rmse, pooled_scores, validate_penalties
from noonarc.plans import daily, findings, modelling
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import DAY_SCHEMA, make_feature_rows, make_df

FEATURES = list(FEATURE_NAMES)
PENALTIES = [10.0**power for power in range(-2, 5)]
ERROR_SCHEMA = (
    "site_id BIGINT, day_no BIGINT, relative_error DOUBLE, calibrates BOOLEAN"
)


@pytest.fixture(scope="module")
def days(spark, data_dir) -> pd.DataFrame:
    return daily.daily_feature_table(spark, data_dir).toPandas()


def split(days: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train = days[days.day_no.between(30, 60)]
    return train, days[~days.day_no.between(30, 60) & days.site_id.isin(train.site_id)]


def centre_by_site(
    df: pd.DataFrame, train: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled predictors and the labels, both centred on each site's training mean."""
    means = train.groupby("site_id")[FEATURES].mean()
    centred, centred_train = (
        part[FEATURES].to_numpy() - means.loc[part.site_id].to_numpy()
        for part in (df, train)
    )
    return centred[:, 1:] / centred_train[:, 1:].std(axis=0), centred[:, 0]


def fleet_residuals(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    predictors, labels = centre_by_site(test, train)
    return (
        predictors @ np.linalg.lstsq(*centre_by_site(train, train), rcond=1e-9)[0]
        - labels
    )


def reference_pooled_scores(days: pd.DataFrame) -> pd.DataFrame:
    train, test = split(days)
    (x, y), (test_x, test_y) = centre_by_site(train, train), centre_by_site(test, train)

    def kernel(df: pd.DataFrame, predictors: np.ndarray, penalty: float) -> np.ndarray:
        return (
            predictors
            @ x.T
            * (
                1
                + (df.site_id.to_numpy()[:, None] == train.site_id.to_numpy()) / penalty
            )
        )

    covariances = {
        penalty: kernel(train, x, penalty) + np.eye(len(y)) for penalty in PENALTIES
    }
    weights = {
        penalty: np.linalg.solve(covariance, y)
        for penalty, covariance in covariances.items()
    }
    dof = len(y) - train.site_id.nunique()
    best_penalty = min(
        PENALTIES,
        key=lambda p: dof * np.log(y @ weights[p])
        + np.linalg.slogdet(covariances[p])[1],
    )
    residuals = kernel(test, test_x, best_penalty) @ weights[best_penalty] - test_y
    labels = test.amplitude_1
    scores = test[DAY_KEY].assign(
        penalty=best_penalty, label=labels, prediction=labels + residuals
    )
    scores = scores.assign(
        squared_residual=residuals**2, fleet_score=fleet_residuals(train, test) ** 2
    )
    for site_id, site_test in test.groupby("site_id"):
        if len(site_train := train[train.site_id == site_id][FEATURES].to_numpy()) > 1:
            site_predictions = brute_force.predict(
                site_train, site_test[FEATURES].to_numpy()
            )
            scores.loc[site_test.index, "site_score"] = (
                site_predictions - site_test.amplitude_1
            ) ** 2
    return scores


def reference_cross_validation(days: pd.DataFrame) -> list[tuple]:
    """Run leave-one-day-out cross-validation with one dense solve over all sites per penalty and fold."""
    train = split(days)[0]
    errors = {penalty: [] for penalty in PENALTIES}
    scales = (
        (train[FEATURES] - train.groupby("site_id")[FEATURES].transform("mean"))
        .to_numpy()
        .std(axis=0)[1:]
    )
    for day_no, held_out in train.groupby("day_no"):
        fold_train = train[train.day_no != day_no]
        df = pd.concat(
            [fold_train, held_out[held_out.site_id.isin(fold_train.site_id)]]
        )
        n = len(fold_train)
        centred = (
            df[FEATURES].to_numpy()
            - fold_train.groupby("site_id")[FEATURES].mean().loc[df.site_id].to_numpy()
        )
        x = centred[:, 1:] / scales
        y = centred[:, 0]
        sites = df.site_id.to_numpy()
        for penalty in PENALTIES:
            kernel = x @ x[:n].T * (1 + (sites[:, None] == sites[:n]) / penalty)
            errors[penalty].extend(
                kernel[n:] @ np.linalg.solve(kernel[:n] + np.eye(n), y[:n]) - y[n:]
            )
    rmse = {
        penalty: np.sqrt(np.mean(np.square(residuals)))
        for penalty, residuals in errors.items()
    }
    return [
        (penalty, len(errors[penalty]), score, bool(score == min(rmse.values())))
        for penalty, score in rmse.items()
    ]


def reference_fdr_step_up(
    errors: np.ndarray, calibration: np.ndarray, fdr: float = 0.1
) -> dict:
    p_values = ((calibration >= errors[:, None]).sum(axis=1) + 1) / (
        len(calibration) + 1
    )
    ratios = len(errors) * p_values / (p_values <= p_values[:, None]).sum(axis=1)
    q_values = np.array([ratios[p_values >= p].min() for p in p_values])
    results = {
        "p_value": p_values,
        "q_value": q_values,
        "alarm": q_values.round(9) <= fdr,
    }
    return {"relative_error": errors, "n_calibration": len(calibration), **results}


def make_linear_fleet(n_sites: int, slope_std: float, train_days: range) -> list[tuple]:
    """Generate feature rows for sites whose slopes vary around shared slopes with standard deviation `slope_std`."""
    rng, rows = np.random.default_rng(0), []
    shared_slopes = rng.normal(size=len(FEATURES) - 1)
    for site_id in range(n_sites):
        slopes = shared_slopes + slope_std * rng.normal(size=len(shared_slopes))
        for day_no in (*train_days, *range(61, 91)):
            predictors = rng.normal(size=len(shared_slopes))
            rows.append(
                (
                    site_id,
                    day_no,
                    np.append(200 + predictors @ slopes + rng.normal(), predictors),
                )
            )
    return rows


def test_pooled_job_matches_dense_solve_and_reports_all_three_rmses(
    spark, data_dir, days, tmp_path
):
    expected = reference_pooled_scores(days)
    assert_same_rows(
        modelling.partly_pooled_scores(spark, data_dir, output_dir=str(tmp_path)),
        expected,
        1e-6,
    )
    common_days = expected.dropna()[["squared_residual", "fleet_score", "site_score"]]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/metrics"),
        [(len(common_days), *common_days.mean() ** 0.5)],
        1e-6,
    )


@pytest.mark.parametrize(
    ("difference", "penalties"), [(0.0, (1000, 10_000)), (0.3, (10,))]
)
def test_pooling_strength_increases_with_site_similarity(spark, difference, penalties):
    days = make_df(
        spark,
        DAY_SCHEMA,
        make_linear_fleet(40, difference, range(30, 55))
        + make_feature_rows(99, [30, 61]),
    )
    scores = pooled_scores(days, PENALTIES).checkpoint()
    assert_same_rows(
        scores, reference_pooled_scores(wide_features(days).toPandas()), 1e-6
    )
    _, pooled_rmse, fleet_rmse, site_rmse = held_out_rmse(scores).first()
    assert scores.first().penalty in penalties and pooled_rmse < min(
        fleet_rmse * (1.01 - difference / 3), site_rmse / 2
    )


def test_constant_labels_select_largest_penalty(spark):
    days = [
        (site_id, day_no, [7.0, *features[1:]])
        for site_id, day_no, features in make_feature_rows(1, [30, 31, 32, 61])
    ]
    assert_same_rows(
        pooled_scores(make_df(spark, DAY_SCHEMA, days), PENALTIES),
        [(1, 61, 1e4, 7.0, 7.0, 0.0, 0.0, 0.0)],
    )


def test_penalty_search_matches_leave_one_day_out_dense_solve(spark, data_dir, days):
    assert_same_rows(
        modelling.pooling_penalty_search(spark, data_dir),
        reference_cross_validation(days),
        1e-6,
    )


def test_cross_validation_recovers_true_penalty_and_skips_single_day_site(spark):
    days = make_df(
        spark,
        DAY_SCHEMA,
        make_linear_fleet(15, 0.1**0.5, range(30, 50)) + make_feature_rows(99, [55]),
    )
    errors = validate_penalties(days, PENALTIES)
    assert_same_rows(
        errors, reference_cross_validation(wide_features(days).toPandas()), 1e-6
    )
    assert_same_rows(errors.where("is_best").select("penalty", "n_days"), [(10.0, 300)])


def test_cross_validation_breaks_ties_by_largest_penalty(spark):
    days = [
        (site_id, day_no, [7.0, *features[1:]])
        for site_id, day_no, features in make_feature_rows(1, [30, 31, 32])
    ]
    errors = validate_penalties(make_df(spark, DAY_SCHEMA, days), [5, 1, 5])
    assert_same_rows(errors, [(1.0, 3, 0.0, False), (5.0, 3, 0.0, True)])


def test_alarm_job_matches_leave_one_day_out_refit(spark, data_dir, days):
    (train, test), calibration = split(days), []
    for day_no, held_out in train.groupby("day_no"):
        fold_train = train[train.day_no != day_no]
        held_out = held_out[held_out.site_id.isin(fold_train.site_id)]
        calibration.extend(
            abs(fleet_residuals(fold_train, held_out) / held_out.amplitude_1)
        )
    errors = abs(fleet_residuals(train, test) / test.amplitude_1.to_numpy())
    expected = test[DAY_KEY].assign(
        **reference_fdr_step_up(errors, np.array(calibration), 0.3)
    )
    assert_same_rows(
        findings.fleet_false_discovery_alarms(
            spark, data_dir, false_discovery_rate=0.3
        ),
        expected,
        1e-6,
    )


@pytest.mark.parametrize("n_calibration", [0, 99, 3000])
def test_fdr_step_up_handles_multiple_range_partitions_and_ties(spark, n_calibration):
    session = spark.newSession()
    rng = np.random.default_rng(n_calibration)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    calibration = rng.exponential(size=n_calibration).round(2)
    errors = np.concatenate(
        [rng.exponential(size=900), rng.exponential(6, 300), [0.5] * 600, [np.inf]]
    ).round(2)
    rows = [
        (1, i, error, i >= len(errors))
        for i, error in enumerate([*errors, *calibration])
    ]
    expected = pd.DataFrame(
        {
            "site_id": 1,
            "day_no": range(len(errors)),
            **reference_fdr_step_up(errors, calibration, 0.2),
        }
    )
    assert_same_rows(
        flag_alarms_by_fdr(make_df(session, ERROR_SCHEMA, rows), 0.2), expected
    )
    assert expected.alarm.any() == bool(n_calibration)


def test_detects_injected_faults_near_target_fdr(spark):
    days = make_linear_fleet(60, 0.0, range(30, 61))
    faulty = set(product(range(0, 60, 2), range(70, 76)))
    for site_id, day_no, features in days:
        features[0] *= 0.95 if (site_id, day_no) in faulty else 1
    alarms = (
        flag_alarms_by_fdr(fleet_errors(make_df(spark, DAY_SCHEMA, days)), 0.1)
        .where("alarm")
        .select(DAY_KEY)
        .collect()
    )
    assert faulty <= set(alarms) and 0.03 < 1 - len(faulty) / len(alarms) < 0.15


def test_instrument_selection_matches_two_level_step_up_and_lowers_site_fdr(spark):
    def benjamini_hochberg(p_values: pd.Series, fdr: float) -> pd.Series:
        significant = [
            p
            for rank, p in enumerate(sorted(p_values), 1)
            if round(p * len(p_values) / rank, 9) <= fdr
        ]
        return p_values <= max(significant, default=-1)

    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    days = pd.DataFrame(product(range(400), range(30)), columns=DAY_KEY).sample(
        frac=0.9, random_state=0
    )
    is_faulty = (days.site_id < 80) & (days.day_no >= 10)
    days["p_value"] = (
        np.ceil(rng.random(len(days)) * np.where(is_faulty, 20, 10_000)) / 10_000
    )
    p_values_df = make_df(
        session,
        "site_id BIGINT, day_no BIGINT, p_value DOUBLE",
        list(days.itertuples(index=False)),
    )
    result = select_instruments(p_values_df, 0.1).checkpoint()

    simes = days.groupby("site_id").p_value.agg(
        lambda p: min(p * len(p) / p.rank(method="max"))
    )
    alarm = benjamini_hochberg(simes, 0.1)
    alarm_days = days[
        days.groupby("site_id").p_value.transform(
            benjamini_hochberg, 0.1 * alarm.mean()
        )
        & days.site_id.map(alarm)
    ]
    spans = alarm_days.groupby("site_id").day_no.agg(
        n_alarm_days="size", first_day_no="min", last_day_no="max"
    )
    expected = pd.DataFrame(
        {"n_days": days.groupby("site_id").size(), "p_value": simes, "alarm": alarm}
    ).join(spans)
    ratios = simes * len(simes) / simes.rank(method="max")
    expected["q_value"] = [ratios[simes >= p].min() for p in simes]
    assert_same_rows(result, expected.fillna({"n_alarm_days": 0}).reset_index())

    day_level_sites = days.site_id[benjamini_hochberg(days.p_value, 0.1)].unique()
    assert (
        alarm[:80].all()
        and (alarm.index[alarm] >= 80).mean()
        < 0.15
        < 0.5
        < (day_level_sites >= 80).mean()
    )
