"""Tests for stored pooled baseline models and the standard errors of their slopes and predictions."""

import numpy as np
import pandas as pd
import pytest

from noonarc import Settings
from noonarc.layout import DAY_KEY
from noonarc.operators.baselines import SCORE_COLUMNS, score_with_models
from noonarc.operators.features import wide_features
from noonarc.operators.pooled import pooled_scores
from noonarc.operators.pooled_models import studentised_scores, train_pooled
from tests.comparing import assert_same_rows
from tests.made_up import DAY_SCHEMA, make_feature_rows, make_df
from tests.test_pooling import FEATURES, PENALTIES, make_linear_fleet


def compute_studentised_scores(
    spark, rows: list[tuple], penalties=PENALTIES
) -> pd.DataFrame:
    days = make_df(spark, DAY_SCHEMA, rows)
    return (
        studentised_scores(days, train_pooled(days, penalties))
        .toPandas()
        .set_index(DAY_KEY)
        .sort_index()
    )


def test_model_stores_label_channel_and_training_range(spark):
    days = make_df(spark, DAY_SCHEMA, make_linear_fleet(3, 0.1, range(5, 15)))
    settings = Settings(label_channel=3, train_days=(5, 14))
    models = train_pooled(days, [2], settings).checkpoint()
    expected = pooled_scores(days, [2], settings).toPandas()
    assert_same_rows(
        score_with_models(days, models).dropna(), expected[[*DAY_KEY, *SCORE_COLUMNS]]
    )
    test_scores = studentised_scores(days, models).where("NOT is_training")
    assert_same_rows(test_scores.select(*DAY_KEY, "label", "prediction"), expected)


def test_training_day_predictions_match_leave_one_out_refit(spark):
    rows = make_linear_fleet(4, 0.3, range(30, 38)) + make_feature_rows(99, [30, 61])
    penalty = 10
    scores = compute_studentised_scores(spark, rows, [penalty])
    assert scores.loc[99].index.tolist() == [61]

    days = wide_features(make_df(spark, DAY_SCHEMA, rows)).toPandas()
    train = days.query("day_no <= 60").set_index(DAY_KEY).sort_index()[FEATURES]
    scales = (train - train.groupby("site_id").mean()).std(ddof=0)
    sites = train.index.codes[0]
    for day, score in scores[scores.is_training].iterrows():
        centred = train - train.drop(day).groupby("site_id").mean()
        x = (centred / scales).to_numpy()[:, 1:]
        y = centred.to_numpy()[:, 0]
        idx = train.index.get_loc(day)
        kernel = x @ x.T * (1 + (sites[:, None] == sites) / penalty)
        train_mask = np.arange(len(y)) != idx
        weights = np.linalg.solve(
            kernel[train_mask][:, train_mask] + np.eye(len(y) - 1),
            kernel[idx, train_mask],
        )
        assert score.prediction - score.label == pytest.approx(
            weights @ y[train_mask] - y[idx]
        )
        assert score.leverage == pytest.approx(
            1 / 7 + kernel[idx, idx] - weights @ kernel[idx, train_mask]
        )


def test_healthy_z_scores_have_unit_variance_regardless_of_site_training_size(spark):
    rows = [
        row
        for row in make_linear_fleet(120, 0.1**0.5, range(30, 61))
        if row[0] % 2 or row[1] > 56
    ]
    scores = compute_studentised_scores(spark, rows).reset_index()
    groups = scores.groupby([scores.site_id % 2, "is_training"])
    assert groups.z_score.std().to_numpy() == pytest.approx(1, abs=0.12)
    assert groups.std_error.mean()[0, False] > 1.2 * groups.std_error.mean()[1, False]
    assert (scores.z_score.abs() < 1.645).mean() == pytest.approx(0.9, abs=0.03)


def test_z_scores_flag_faulty_train_and_test_labels_but_not_faulty_predictors(spark):
    rows = make_linear_fleet(30, 0.1**0.5, range(30, 61))
    days = {(site_id, day_no): features for site_id, day_no, features in rows}
    days[1, 40][0] -= 20
    days[2, 70][0] -= 20
    days[3, 70][5] = -9999
    scores = compute_studentised_scores(spark, rows)
    outliers = scores.z_score.abs()[scores.z_score.abs() > 5]
    assert outliers.groupby("site_id").idxmax().tolist() == [(1, 40), (2, 70)]
    assert (
        abs(scores.label - scores.prediction).idxmax()
        == scores.leverage.idxmax()
        == (3, 70)
    )


def test_z_score_is_null_for_noiseless_fleet(spark):
    rows = [
        (site_id, day_no, [7.0, *features[1:]])
        for site_id, day_no, features in make_feature_rows(1, [30, 61])
    ]
    days = make_df(spark, DAY_SCHEMA, rows + make_feature_rows(2, [61]))
    assert_same_rows(
        studentised_scores(days, train_pooled(days, [1])),
        [(1, 61, False, 7.0, 7.0, 1.0, 0.0, None)],
    )
