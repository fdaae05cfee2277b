"""Tests for daily shapes, and for the pruned outlier search against a brute-force all-pairs search."""

from math import inf, nan

import numpy as np
import pytest

from noonarc.layout import DIFFUSE
from noonarc.operators import shapes
from tests.comparing import assert_same_rows
from tests.made_up import clear_sky_irradiance, make_diffuse_rows, make_df

SHAPE_SCHEMA = "site_id BIGINT, day_no BIGINT, channel INT, shape ARRAY<DOUBLE>"


def brute_force_unusual_shapes(rows: list[tuple], min_distance: float) -> list[tuple]:
    sites, days, channels, values = map(
        np.array, zip(*sorted(rows, key=lambda row: row[:2]), strict=True)
    )
    outliers = []
    for site_id, day_no, channel, shape in rows:
        distances = np.where(
            (channels == channel) & (days != day_no),
            ((values - shape) ** 2).mean(axis=1) ** 0.5,
            inf,
        )
        if min_distance < distances.min() < inf:
            nearest_idx = distances.argmin()
            outliers.append(
                (
                    site_id,
                    day_no,
                    channel,
                    distances[nearest_idx],
                    sites[nearest_idx],
                    days[nearest_idx],
                )
            )
    return outliers


def make_fleet_shapes(n_sites: int) -> list[tuple]:
    """Generate normalised daily curves for two channels, injecting a local anomaly into about 5% of them."""
    rng, rows = np.random.default_rng(0), []
    for site_id, day_no, channel in np.ndindex(n_sites, 30, 2):
        values = clear_sky_irradiance(
            shapes.GRID, 1, rng.uniform(5, 6.3), rng.uniform(0.49, 0.51)
        ) + rng.normal(0, 0.002, 31)
        if rng.random() < 0.05:
            values[
                slice(start := rng.integers(31), start + rng.integers(1, 6))
            ] *= rng.uniform(0.5, 1.5)
        rows.append((site_id, day_no, channel, values / values.mean()))
    return rows


def test_outlier_search_matches_brute_force_and_prunes_most_pairs(spark, monkeypatch):
    rows = make_fleet_shapes(100)
    original_compare = shapes.compare
    pair_counts = []

    def compare_spy(candidate_blocks):
        pair_counts.append(
            candidate_blocks.selectExpr("sum(size(visitors) * size(members))").first()[
                0
            ]
        )
        return original_compare(candidate_blocks)

    monkeypatch.setattr(shapes, "compare", compare_spy)
    expected = brute_force_unusual_shapes(rows, 0.01)
    assert_same_rows(
        shapes.find_outlier_shapes(make_df(spark, SHAPE_SCHEMA, rows), 0.01), expected
    )
    assert len(expected) > 200 and sum(pair_counts) < 0.06 * 2 * 3000**2


def test_splits_duplicate_shapes_into_blocks_and_breaks_ties_by_lowest_site_and_day(
    spark,
):
    rows = make_fleet_shapes(12)
    rows = [(*row[:3], rows[0][3]) if i % 3 == 1 else row for i, row in enumerate(rows)]
    rows += [(site_id, 5, 9, rows[site_id][3]) for site_id in range(4)]
    result = shapes.find_outlier_shapes(
        make_df(spark, SHAPE_SCHEMA, rows[::-1]), 0.0, block_shapes=4
    )
    assert_same_rows(result, brute_force_unusual_shapes(rows, 0.0))


def test_shape_requires_full_grid_coverage_and_positive_mean(spark):
    grid = shapes.GRID
    sparse_grid = np.arange(0.33, 0.7, 0.064)
    linear_shape = 100 * grid / (100 * grid).mean()
    cases = [
        (grid, 100 * grid, linear_shape),
        (sparse_grid, 7 * sparse_grid, linear_shape),
        (
            [*grid, 0.5, 0.5, 0.405, 0.405, 0.405],
            [*100 * grid, 40, 60, nan, inf, -9999],
            linear_shape,
        ),
        (np.linspace(0.3, 0.7, 20_001), np.linspace(3, 7, 20_001), linear_shape),
        (grid[1:], grid[1:], None),
        (grid[:-1], grid[:-1], None),
        (np.delete(grid, range(10, 16)), np.ones(25), None),
        (grid, 0 * grid, None),
        (grid, -grid, None),
    ]
    samples = [
        row
        for day_no, case in enumerate(cases)
        for row in make_diffuse_rows(*case[:2], day_no=day_no)
    ]
    expected = [
        (1, day_no, 1, shape)
        for day_no, (*_, shape) in enumerate(cases)
        if shape is not None
    ]
    assert_same_rows(
        shapes.daily_shapes(make_df(spark, DIFFUSE.table, samples)), expected
    )


@pytest.mark.parametrize("n_days", [1, 2])
def test_outlier_shape_requires_at_least_one_neighbour(spark, n_days):
    rows = [
        (1, day_no, 1, np.linspace(1 - 1e6 * day_no, 1 + 1e6 * day_no, 31))
        for day_no in range(n_days)
    ]
    assert_same_rows(
        shapes.find_outlier_shapes(make_df(spark, SHAPE_SCHEMA, rows), 0.01),
        brute_force_unusual_shapes(rows, 0.01),
    )
