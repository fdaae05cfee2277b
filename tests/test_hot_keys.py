"""Tests that the code paths for large or skewed inputs return the same rows as the default paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from noonarc.operators.areas import calibration_factors
from noonarc.operators.joins import join_lookup
from noonarc.operators.lanes import aggregate_in_lanes, split_lanes
from noonarc.operators.medians import clamp_to_median_bounds, with_peer_median
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import make_df


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return two large groups (even and odd size), one constant group and several tiny groups."""
    rng = np.random.default_rng(0)
    sizes = {0: 1200, 1: 601, 2: 300, 3: 3, 4: 2, 5: 1}
    rows = [
        (key, 1.0 if key == 2 else round(rng.normal(), 3))
        for key, size in sizes.items()
        for _ in range(size)
    ]
    return pd.DataFrame(rows, columns=["key", "value"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_broadcast_rows", [5, 1000])
def test_join_lookup_matches_plain_join(spark, how, max_broadcast_rows):
    df = make_df(
        spark,
        "key INT, id INT",
        [(key, i) for i, key in enumerate([0] * 60 + [1] * 60 + [*range(40)])],
    )
    lookup = make_df(
        spark, "key INT, found INT", [(key, -key) for key in range(0, 60, 2)]
    )
    assert_same_rows(
        join_lookup(df, lookup, ["key"], how, max_broadcast_rows),
        df.join(lookup, "key", how),
    )


def test_clamping_preserves_median_and_reduces_cardinality(spark, values):
    clamped = clamp_to_median_bounds(
        spark.createDataFrame(values).repartition(5), ["key"], "value", accuracy=100
    )
    group_stats = clamped.groupBy("key").agg(
        F.median("value").alias("value"), F.count_distinct("value").alias("kinds")
    )
    assert_same_rows(
        group_stats.drop("kinds"), values.groupby("key", as_index=False).median()
    )
    assert group_stats.agg(F.max("kinds")).first()[0] < 150


@pytest.mark.parametrize("accuracy", [100, 50_000])
def test_peer_median_excludes_only_current_row(spark, values, accuracy):
    expected = [
        (key, value, len(group) - 1, np.median(np.delete(group.to_numpy(), i)))
        for key, group in values.groupby("key").value
        for i, value in enumerate(group)
        if len(group) > 1
    ]
    assert_same_rows(
        with_peer_median(spark.createDataFrame(values), ["key"], "value", accuracy),
        expected,
    )


@pytest.mark.parametrize(("n_sites", "n_days"), [(6, 60), (90, 8)])
def test_blockwise_calibration_by_site_or_day_matches_brute_force(
    spark, n_sites, n_days
):
    rng = np.random.default_rng(1)
    two_groups = [
        (site, day)
        for site in range(n_sites)
        for day in range(site % 2, n_days, 2)
        if rng.random() < 0.6
    ]
    sites, days = np.array([*two_groups, (500, 500)]).T
    log_amplitudes = rng.normal(5, 0.2, len(sites))
    rows = [
        (site, day, 1, 7, amplitude)
        for site, day, amplitude in zip(
            sites, days, np.exp(log_amplitudes), strict=True
        )
    ]
    amplitudes = make_df(
        spark,
        "site_id BIGINT, day_no BIGINT, channel INT, area_id BIGINT, amplitude DOUBLE",
        rows,
    )
    expected = [
        (site, 1, 7, (sites == site).sum(), n_linked, np.exp(effect))
        for site, (n_linked, effect) in brute_force.site_effects(
            sites, days, log_amplitudes
        ).items()
    ]
    assert_same_rows(calibration_factors(amplitudes, rows_per_block=25), expected)


def test_lane_aggregation_preserves_all_channels(spark):
    channels = [-(2**31), -6, -5, 0, 1, 1, 6, 7, 13, 2**31 - 1]
    samples = make_df(
        spark, "day_no INT, channel INT", [(1, channel) for channel in channels]
    )
    counts = split_lanes(
        aggregate_in_lanes(samples, ["day_no"], count="count(*)"), ["day_no"], ["count"]
    )
    assert_same_rows(
        counts.where("count > 0"), samples.groupBy("day_no", "channel").count()
    )
