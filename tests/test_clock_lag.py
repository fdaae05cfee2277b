"""Tests for clock lag estimation between series, using synthetic cloud events with known lags."""

from math import inf, nan

import numpy as np

from noonarc.operators.clock_lag import clock_lags
from tests.comparing import assert_same_rows
from tests.made_up import arrival_time, make_samples, union_tables


def make_cloud_samples(
    site_id: int, sky, diffuse=(), ratio=(), day_no: int = 1, variability: float = 1.0
) -> dict:
    """Build sky, diffuse and ratio samples at the given times, in seconds since midnight."""
    return {
        "sky_samples": [
            (site_id, day_no, second / 86_400, variability, arrival_time(1))
            for second in sky
        ],
        "diffuse_samples": [
            (site_id, 1, day_no, second / 86_400, variability, None, arrival_time(1))
            for second in diffuse
        ],
        "ratio_samples": [
            (site_id, 2, day_no, second / 86_400, None, variability, arrival_time(1))
            for second in ratio
        ],
    }


def test_recovers_injected_lags_including_with_subsecond_sampling(spark):
    rng = np.random.default_rng(0)
    daily_tables = []
    expected = []
    for site_id, (diffuse_lag, ratio_lag) in enumerate(
        [(7, 0), (-300, 300), (64, -63)]
    ):
        for day_no in range(3):
            sky = 20_000 + rng.choice(
                40_000, 9000 if site_id == 0 else 200, replace=False
            )
            diffuse = np.add.outer(sky + diffuse_lag, [-0.4, 0, 0.4]).ravel()
            daily_tables.append(
                make_cloud_samples(
                    site_id, sky, diffuse, [*sky[:100] + ratio_lag, 5], day_no
                )
            )
        expected.append((site_id, "diffuse", 3 * len(sky), diffuse_lag, 3 * len(sky)))
        expected.append((site_id, "ratio", 303, ratio_lag, 300))
    assert_same_rows(
        clock_lags(make_samples(spark, union_tables(*daily_tables)), 300), expected
    )


def test_handles_ties_day_boundaries_and_unmatched_series(spark):
    tables = union_tables(
        make_cloud_samples(1, [1000], diffuse=[995, 1005, 1009], ratio=[997, 1004]),
        make_cloud_samples(
            2, [0, 86_400], diffuse=[300], ratio=[86_400], variability=inf
        ),
        make_cloud_samples(2, [], ratio=[7, 8], day_no=2),
        make_cloud_samples(3, [1000], diffuse=[699, 1301]),
        make_cloud_samples(3, [], diffuse=[1000], ratio=[1000], variability=0.05),
        make_cloud_samples(3, [], diffuse=[1000], ratio=[1000], variability=nan),
        make_cloud_samples(4, [1000], diffuse=[1000], variability=0.99),
    )
    expected = [
        (1, "diffuse", 3, 5, 1),
        (1, "ratio", 2, -3, 1),
        (2, "diffuse", 1, 300, 1),
        (2, "ratio", 3, 0, 1),
    ]
    assert_same_rows(clock_lags(make_samples(spark, tables), 300), expected)
