"""Property-based tests for the single-channel time series solvers."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from noonarc.numerics.series import theil_sen_slope, assign_segments
from tests import brute_force

# Use few distinct values so that ties are common.
levels = st.integers(-3, 3).map(lambda level: level / 10)


@given(st.lists(levels, min_size=1, max_size=9), st.sampled_from([0.005, 0.01, 0.02]))
def test_segmentation_matches_brute_force_optimum(values, penalty):
    segment_ids = assign_segments(np.array(values), penalty)
    assert tuple(
        np.flatnonzero(np.diff(segment_ids)) + 1
    ) == brute_force.find_optimal_breakpoints(np.array(values), penalty)


@given(
    st.dictionaries(
        st.integers(-50, 400), levels | st.floats(-1, 1), min_size=2, max_size=25
    )
)
def test_theil_sen_matches_median_slope_with_and_without_pair_enumeration(history):
    slopes = [
        (history[day_b] - history[day_a]) / (day_b - day_a)
        for day_a, day_b in combinations(history, 2)
    ]
    days, values = map(np.array, zip(*sorted(history.items()), strict=True))
    for max_pairwise_days in (0, 100):
        assert theil_sen_slope(days, values, max_pairwise_days) == pytest.approx(
            np.median(slopes), abs=1e-12
        )
