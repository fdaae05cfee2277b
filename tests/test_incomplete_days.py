"""Tests for scoring days with missing features."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from noonarc.layout import DAY_KEY, FEATURE_NAMES
from noonarc.numerics.completion import (
    impute_missing,
    fit_covariance,
    predict_leave_one_out,
)
from noonarc.operators.features import BLOCK_SCHEMA
from noonarc.operators.incomplete_days import complete_levels, score_incomplete_days
from noonarc.plans import modelling
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_df

POSITIONS = [*range(0, 24, 4), *range(24, 38, 2)]


def make_masked_daily_levels(
    hidden: float = 1 / 3,
) -> dict[tuple[int, int], np.ndarray]:
    """Generate 13 levels per day from brightness and haze plus 0.2% noise, masking a `hidden` fraction with NaN."""
    rng, days = np.random.default_rng(0), {}
    spectral_tilt = np.linspace(1, -1, 6)
    loadings = np.array(
        [[*np.ones(6), *-np.ones(6), 0.5], [*spectral_tilt / 3, *-spectral_tilt / 3, 1]]
    )
    for site_id in range(12):
        baseline = rng.uniform(1, 300, 13)
        for day_no in range(30, 90):
            levels = baseline * np.exp(
                rng.normal(0, 0.08, 2) @ loadings + rng.normal(0, 0.002, 13)
            )
            days[site_id, day_no] = np.where(
                np.append(False, rng.random(12) < hidden), np.nan, levels
            )
    return days


def make_blocks_df(spark, days: dict[tuple[int, int], np.ndarray]) -> DataFrame:
    blocks = [
        (
            *day,
            position,
            None if np.isnan(level) else [level] * (4 if position < 24 else 2),
        )
        for day, levels in days.items()
        for position, level in zip(POSITIONS, levels, strict=False)
    ]
    return make_df(spark, BLOCK_SCHEMA, blocks)


def compute_predictions(spark, days: dict[tuple[int, int], np.ndarray]) -> pd.Series:
    scores = score_incomplete_days(make_blocks_df(spark, days), rank=8).toPandas()
    return scores.set_index(DAY_KEY).prediction.sort_index()


def test_job_scores_all_incomplete_days_and_outperforms_sibling_median(spark, data_dir):
    long_features = run_sql("daily_features_long", data_dir).to_pandas()
    days = long_features.pivot(
        index=DAY_KEY, columns="feature_name", values="feature_value"
    ).dropna(subset="amplitude_1")
    sibling_cols = [f"amplitude_{channel}" for channel in range(2, 7)]
    train = days.query("30 <= day_no <= 60")
    ratios_by_site = (
        train[sibling_cols].rdiv(train.amplitude_1, axis=0).groupby("site_id")
    )
    test = days.drop(train.index).assign(
        n_features=days.count(axis=1), label=days.amplitude_1
    )
    test = test.join(ratios_by_site.size().rename("n_train")).query(
        "n_features < 38 and n_train > 1"
    )

    scores = modelling.incomplete_day_scores(spark, data_dir)
    assert_same_rows(scores.select(*DAY_KEY, "n_features", "label"), test.reset_index())
    result = scores.toPandas()
    assert np.isfinite(result.prediction).all()
    assert result.squared_residual.to_numpy() == pytest.approx(
        (result.prediction - result.label) ** 2
    )
    if len(result) >= 50:
        baseline = (
            test[sibling_cols]
            .mul(ratios_by_site.median(), level="site_id")
            .median(axis=1)
        )
        assert (result.prediction / result.label - 1).abs().median() < (
            baseline / test.label - 1
        ).abs().median()


def test_predictions_are_accurate_ignore_observed_label_and_tolerate_faulty_sibling(
    spark,
):
    days = make_masked_daily_levels()
    baseline = compute_predictions(spark, days)
    errors = abs(baseline / [days[day][0] for day in baseline.index] - 1)
    assert len(errors) > 300 and errors.median() < 0.005 and errors.max() < 0.05

    faulty_label = {
        day: levels * np.where(np.arange(13) == 0, 0.6, 1) ** (day[1] > 60)
        for day, levels in days.items()
    }
    assert compute_predictions(spark, faulty_label).to_numpy() == pytest.approx(
        baseline.to_numpy(), rel=1e-12
    )
    faulty_sibling = {
        day: levels * np.where(np.arange(13) == 1, 0.6, 1) ** (day[1] > 55)
        for day, levels in days.items()
    }
    assert (
        abs(compute_predictions(spark, faulty_sibling) / baseline - 1).median() < 0.005
    )


def test_day_without_predictors_falls_back_to_site_baseline_given_two_training_days(
    spark,
):
    days = {
        (1, 30): [100.0],
        (1, 60): [400.0],
        (1, 61): [5.0, 0.0, np.inf],
        (2, 30): [9.0],
        (2, 61): [9.0],
    }
    assert compute_predictions(spark, days).to_dict() == {(1, 61): pytest.approx(200)}


def test_recovers_covariance_without_complete_rows():
    rng = np.random.default_rng(1)
    loadings = rng.normal(size=(2, 5))
    rows = rng.normal(size=(5, 8000, 2)) @ loadings + rng.normal(0, 0.1, (5, 8000, 5))
    masked = np.where(np.eye(5, dtype=bool)[:, None, :], np.nan, rows)
    covariance = fit_covariance(np.full(5, 8000), masked.mT @ masked, np.eye(5), rank=2)
    np.testing.assert_allclose(
        covariance, loadings.T @ loadings + 0.01 * np.eye(5), atol=0.03
    )
    slopes = np.linalg.solve(covariance[1:, 1:], covariance[1:, 0])
    np.testing.assert_allclose(
        impute_missing(masked[0], covariance)[:, 0], rows[0, :, 1:] @ slopes, atol=1e-9
    )


def test_leave_one_out_predictions_match_direct_solve():
    rng = np.random.default_rng(2)
    covariance = np.cov(rng.normal(size=(5, 9)))
    rows = np.where(
        rng.random((40, 5)) < np.linspace(0, 1, 40)[:, None],
        np.nan,
        rng.normal(size=(40, 5)),
    )
    means, variances = predict_leave_one_out(rows, covariance)
    for i, j in np.ndindex(rows.shape):
        is_predictor = ~np.isnan(rows[i]) & (np.arange(5) != j)
        slopes = np.linalg.solve(
            covariance[is_predictor][:, is_predictor], covariance[is_predictor, j]
        )
        assert means[i, j] == pytest.approx(slopes @ rows[i, is_predictor])
        assert variances[i, j] == pytest.approx(
            covariance[j, j] - slopes @ covariance[is_predictor, j]
        )


def test_imputes_masked_levels_within_reported_error(spark):
    complete_days = make_masked_daily_levels(hidden=0)
    days = make_masked_daily_levels()
    result = complete_levels(make_blocks_df(spark, days), rank=8).toPandas()
    indices = result.feature_name.map(
        lambda name: POSITIONS.index(FEATURE_NAMES.index(name))
    )
    expected = [
        complete_days[site, day][i]
        for site, day, i in zip(result.site_id, result.day_no, indices, strict=True)
    ]
    errors = abs(np.log(result.estimate / expected))
    is_masked = result.observed.isna()
    assert len(result) == 13 * len(days) and not result.is_trusted[is_masked].any()
    assert errors[is_masked].median() < 0.01
    assert (errors < 1.96 * result.log_error).groupby(
        is_masked
    ).mean().to_numpy() == pytest.approx(0.95, abs=0.04)


def test_level_unseen_in_training_has_no_estimate_and_sentinel_is_untrusted(spark):
    days = {
        (1, 30): [100.0, 50.0],
        (1, 31): [100.0, 50.0],
        (1, 61): [100.0, -9999.0, 7.0],
        (2, 30): [9.0],
    }
    # Day 61's label is also untrusted because no sibling channel confirms it.
    result = (
        complete_levels(make_blocks_df(spark, days), rank=8)
        .where("day_no = 61 OR site_id = 2")
        .drop("log_error")
    )
    assert_same_rows(
        result,
        [
            (1, 61, "amplitude_1", 100.0, False, 100.0),
            (1, 61, "amplitude_2", -9999.0, False, 50.0),
        ],
    )


def test_imputed_label_matches_incomplete_day_prediction(spark, delivered_dir):
    scores = modelling.incomplete_day_scores(spark, delivered_dir).select(
        *DAY_KEY, "label", "prediction"
    )
    labels = modelling.completed_daily_levels(spark, delivered_dir).where(
        "feature_name = 'amplitude_1'"
    )
    result = labels.join(scores, DAY_KEY, "left_semi").select(
        *DAY_KEY, "observed", "estimate"
    )
    assert_same_rows(result.toDF(*scores.columns), scores)
