"""Pivot-based Voronoi partitioning, with lower bounds on the distance to any point in a cell.

This is the partitioning of Lu, Shen, Chen and Ooi (2012) for exact nearest-neighbour joins.
"""

import numpy as np

# Rounding error bound for a squared distance computed by matrix product, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-13


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Sample up to ``max_pivots`` distinct rows, each weighted by its distance to the nearest existing pivot.

    Dense regions get many pivots, while each cluster of outliers still gets one.
    """
    rng = np.random.default_rng(0)
    pivots = [sample[0]]
    min_distances = np.linalg.norm(sample - pivots[0], axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(
            sample[rng.choice(len(sample), p=min_distances / min_distances.sum())]
        )
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, allowed: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query's nearest ``allowed`` point (first on ties) and its distance (infinite if none).

    A matrix product selects the candidates within rounding error of the minimum, whose distances are then recomputed.
    """
    sq_distances, error = _squared_distances(queries, points)
    upper_bound = np.where(allowed, sq_distances + error, np.inf).min(
        axis=1, keepdims=True
    )
    query_idx, point_idx = np.nonzero(allowed & (sq_distances - error <= upper_bound))
    distances = np.full(sq_distances.shape, np.inf)
    axes = zip(queries.T, points.T, strict=True)
    distances[query_idx, point_idx] = np.sqrt(
        sum((q[query_idx] - p[point_idx]) ** 2 for q, p in axes)
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def distance_lower_bounds(
    queries: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each query to any point in each cell.

    A cell lies within its radius of its pivot, and beyond the hyperplane bisecting that pivot and the query's own.
    """
    sq_dists, error = _squared_distances(queries, pivots)
    nearest_pivot = sq_dists.argmin(axis=1)
    sq_gaps, gap_error = _squared_distances(pivots[nearest_pivot], pivots)
    # Rounding error may also have assigned a point to the wrong side of the hyperplane.
    margin = (
        2 * (error + gap_error)
        + 8 * ROUNDING_TOLERANCE * (np.linalg.norm(pivots, axis=1) + radii) ** 2
    )
    plane_bound = (sq_dists - sq_dists.min(axis=1, keepdims=True) - margin) / (
        2 * np.sqrt(sq_gaps + 2 * gap_error)
    )
    return np.maximum(np.sqrt((sq_dists - error).clip(0)) - radii, plane_bound)


def _squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_norms = np.vecdot(queries, queries)[:, None] + np.vecdot(points, points)
    return sq_norms - 2 * queries @ points.T, ROUNDING_TOLERANCE * sq_norms
