"""Trend estimation and changepoint detection for one channel's daily time series."""

import numpy as np

# Up to this many days, computing all pairwise slopes is faster than bisecting for the median.
MAX_PAIRWISE_DAYS = 1000
SLOPE_RESOLUTION = 1e-16
COST_TOLERANCE = 1e-12


def theil_sen_slope(
    days: np.ndarray, values: np.ndarray, max_pairwise_days: int = MAX_PAIRWISE_DAYS
) -> float:
    """Return the median of all pairwise slopes (Theil, 1950; Sen, 1968). ``days`` must be ascending.

    A pair's slope is below ``t`` if and only if the pair is an inversion in ``values - t * days``. A long series
    is therefore solved by bisection on the inversion count, in linear memory.
    """
    days = (days - days[0]).astype(float)
    if len(days) <= max_pairwise_days:
        i, j = np.triu_indices(len(days), 1)
        return np.median((values[j] - values[i]) / (days[j] - days[i]))

    adjacent_slopes = np.diff(values) / np.diff(days)

    def select_slope(rank: int) -> float:
        low = adjacent_slopes.min()
        high = adjacent_slopes.max()
        while (
            high - low > SLOPE_RESOLUTION and low < (middle := (low + high) / 2) < high
        ):
            low, high = (
                (low, middle)
                if _count_inversions(values - middle * days) >= rank
                else (middle, high)
            )
        return low

    n_pairs = len(days) * (len(days) - 1) // 2
    return np.mean(
        [select_slope(rank) for rank in {(n_pairs + 1) // 2, n_pairs // 2 + 1}]
    )


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs whose greater value comes first, level by level as in a bottom-up merge sort."""
    order = np.argsort(values, kind="stable")
    total, width = 0, 1
    while width < len(values):
        merged = order[np.argsort(order // (2 * width), kind="stable")]
        from_right = np.flatnonzero(merged // width % 2)
        total += int((merged[from_right] - from_right).sum())
        width *= 2
    return total


def assign_segments(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return each value's zero-based segment index, minimising the squared deviations plus ``penalty`` per segment.

    Uses PELT, an exact optimal partitioning with pruning (Killick, Fearnhead and Eckley, 2012). Ties go to fewer
    segments and then to the earliest differing changepoint, which is why the series is processed in reverse.
    """
    size = len(values)
    centred = np.concatenate([[0.0], values - values.mean()])
    sums = centred.cumsum()
    sq_sums = (centred**2).cumsum()
    cost = np.zeros(size + 1)
    n_segments = np.zeros(size + 1, dtype=int)
    first_end = np.zeros(size, dtype=int)
    ends = np.array([size])
    for start in reversed(range(size)):
        totals = (
            sq_sums[ends]
            - sq_sums[start]
            - (sums[ends] - sums[start]) ** 2 / (ends - start)
            + cost[ends]
        )
        best_ends = ends[totals <= totals.min() + COST_TOLERANCE]
        first_end[start] = best_ends[n_segments[best_ends].argmin()]
        cost[start], n_segments[start] = (
            totals.min() + penalty,
            n_segments[first_end[start]] + 1,
        )
        ends = np.concatenate([[start], ends[totals <= cost[start] + COST_TOLERANCE]])

    changepoints = [first_end[0]]
    while changepoints[-1] < size:
        changepoints.append(first_end[changepoints[-1]])
    return np.searchsorted(changepoints, np.arange(size), side="right")
