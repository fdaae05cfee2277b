"""Tests for daily feature assembly, baseline training and scoring."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from noonarc import Settings
from noonarc.layout import FEATURE_NAMES
from noonarc.operators import (
    baselines,
    feature_stats,
    features,
    fleet,
    ml_pipeline,
    model_selection,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import (
    DAY_SCHEMA,
    LOW_RATE_SETTINGS,
    make_samples,
    make_feature_rows,
    make_df,
    union_tables,
    make_low_rate_days,
)

N_FEATURES = len(FEATURE_NAMES)


def make_single_predictor_df(spark, rows, site_id=1):
    """Build daily features from (day, predictor, label) tuples, holding all other features constant."""
    return make_df(
        spark,
        DAY_SCHEMA,
        [
            (site_id, day, [label, x] + [0.1] * (N_FEATURES - 2))
            for day, x, label in rows
        ],
    )


def test_wide_features_maps_values_to_correct_columns(spark):
    offsets = [*range(0, 24, 4), *range(24, 40, 2)]
    blocks = [
        (1, 5, start, [float(i) for i in range(start, end)])
        for start, end in pairwise(offsets)
    ]
    row = features.wide_features(
        features.complete_days(make_df(spark, features.BLOCK_SCHEMA, blocks[::-1]))
    ).first()
    assert [row[name] for name in FEATURE_NAMES] == list(range(N_FEATURES))
    assert (
        row.amplitude_1,
        row.fit_error_2,
        row.ratio_mean_1,
        row.ratio_std_6,
        row.sky_std,
    ) == (0, 7, 24, 35, 37)


def test_drops_days_with_missing_channel(spark):
    tables = union_tables(
        make_low_rate_days(1, [1, 2]),
        make_low_rate_days(1, [3], {4: 0}),
        make_low_rate_days(2, [1, 2], {4: 0}),
    )
    days = features.daily_features(make_samples(spark, tables), LOW_RATE_SETTINGS)
    assert_same_rows(days.select("site_id", "day_no"), [(1, 1), (1, 2)])


def test_baseline_matches_hand_computed_example(spark):
    days = make_single_predictor_df(
        spark, [(29, 4, 12), (30, 0, 2), (40, 1, 2), (50, 2, 4), (60, 3, 8), (61, 0, 1)]
    )
    site_baselines = baselines.train_site_baselines(days)
    assert_same_rows(
        baselines.site_scores(site_baselines),
        [(1, 29, 12.0, 9.0, 9.0), (1, 61, 1.0, 1.0, 0.0)],
    )
    assert_same_rows(
        baselines.model_metrics(site_baselines), [(1, 4, True, 1.0, 5 / 6)]
    )
    terms = baselines.model_terms(baselines.site_models(site_baselines)).where(
        "coefficient != 0"
    )
    assert_same_rows(terms, [(1, "intercept", 1.0, 4), (1, "omega_1", 2.0, 4)])


def test_constant_labels_give_null_r2_and_single_training_day_gives_no_model(spark):
    days = make_single_predictor_df(
        spark, [(30, 1, 0.1), (31, 2, 0.1), (32, 4, 0.1), (70, 9, 1.1)]
    )
    site_baselines = baselines.train_site_baselines(
        days.union(make_single_predictor_df(spark, [(30, 1, 5), (70, 2, 6)], site_id=2))
    )
    assert_same_rows(
        baselines.model_metrics(site_baselines),
        [(1, 3, True, 0.0, None), (2, 1, True, None, None)],
    )
    assert_same_rows(baselines.site_scores(site_baselines), [(1, 70, 1.1, 0.1, 1.0)])


@pytest.mark.parametrize("last_training_day", [20, 38, 90])
def test_baseline_matches_min_norm_least_squares_across_training_ranges(
    spark, last_training_day
):
    site_rows = make_feature_rows(1, range(1, 101))
    settings = Settings(train_days=(1, last_training_day), label_channel=3)
    train, test = np.split(np.array([row[2] for row in site_rows]), [last_training_day])
    days = make_df(
        spark, DAY_SCHEMA, site_rows[::-1] + make_feature_rows(2, range(1, 101))
    )
    scores = (
        baselines.score_sites(days, settings)
        .where("site_id = 1")
        .orderBy("day_no")
        .toPandas()
    )
    np.testing.assert_allclose(
        scores.prediction, brute_force.predict(train, test, label=8), rtol=1e-9
    )


def test_top_contributions_break_ties_by_feature_order(spark):
    site_baselines = baselines.train_site_baselines(
        make_single_predictor_df(spark, [(30, 0, 0), (31, 2, 4), (70, -1, 0)])
    )
    expected = [
        (1, 70, 1, "omega_1", -1.0, -4.0),
        (1, 70, 2, "phase_1", 0.1, 0.0),
        (1, 70, 3, "fit_error_1", 0.1, 0.0),
    ]
    assert_same_rows(
        baselines.top_contributions(baselines.score_test_days(site_baselines), 3),
        expected,
    )


def test_constant_features_are_excluded_from_models_and_statistics(spark):
    days = make_single_predictor_df(
        spark, [(30, 0, 1), (31, 1, 3), (32, 2, 5), (70, 3, 8)]
    )
    assert_same_rows(fleet.fleet_scores(days), [(1, 70, 8.0, 7.0, 1.0)])
    assert fleet.subspace_scores(days, 3).first().reconstruction_error == pytest.approx(
        3 / 16
    )
    assert_same_rows(
        feature_stats.correlate_features(days).dropna().select("feature_b"),
        [("omega_1",)],
    )
    assert_same_rows(
        feature_stats.measure_shift(days).dropna().select("n_outside"), [(1,), (1,)]
    )
    nonzero_slopes = model_selection.sparse_slopes(days, 0.05, 0.025).where(
        "slope != 0"
    )
    assert_same_rows(nonzero_slopes, [(1, "omega_1", 0.95 / 1.05, 3)])


def test_penalty_search_breaks_ties_by_largest_penalty(spark):
    days = make_single_predictor_df(spark, [(30, 7, 1), (31, 7, 3), (32, 7, 8)])
    assert (
        model_selection.validate_penalties(days, [0.1, 10, 1])
        .where("best")
        .first()
        .penalty
        == 10
    )


def test_overdetermined_baseline_matches_spark_ml(spark):
    days = make_df(spark, DAY_SCHEMA, make_feature_rows(1, range(1, 101)))
    settings = Settings(train_days=(1, 90))
    model = ml_pipeline.fit_instrument(days, ml_pipeline.baseline_pipeline(), settings)
    site_baselines = baselines.train_site_baselines(days, settings)
    assert_same_rows(
        baselines.site_scores(site_baselines),
        ml_pipeline.score_instrument(days, model, settings),
        1e-6,
    )
    summary = model.stages[-1].summary
    assert site_baselines.select("rmse", "r2").first() == pytest.approx(
        (summary.rootMeanSquaredError, summary.r2), rel=1e-5
    )


def test_pipeline_scores_are_unchanged_after_save_and_load(spark, tmp_path):
    days = make_df(spark, DAY_SCHEMA, make_feature_rows(1, range(25, 66)))
    model = ml_pipeline.fit_instrument(
        days, ml_pipeline.baseline_pipeline(reg_param=0.1)
    )
    model.save(f"{tmp_path}/model")
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    assert_same_rows(
        ml_pipeline.score_instrument(days, reloaded),
        ml_pipeline.score_instrument(days, model),
    )


@pytest.mark.parametrize(
    ("sites", "days", "message"),
    [([1, 2], [30, 31], "several"), ([1], [29], "No complete")],
)
def test_pipeline_requires_training_days_from_exactly_one_site(
    spark, sites, days, message
):
    rows = [row for site_id in sites for row in make_feature_rows(site_id, days)]
    with pytest.raises(ValueError, match=message):
        ml_pipeline.fit_instrument(
            make_df(spark, DAY_SCHEMA, rows), ml_pipeline.baseline_pipeline()
        )
