"""Least-squares estimation of two-way fixed effects, such as site and day effects.

One factor is absorbed by demeaning the observations within each of its levels. This leaves normal
equations over the other factor's levels, whose entries are additive across absorbed levels.
"""

import numpy as np


def absorb(
    levels: np.ndarray, absorbed: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the normal equations for a batch, which must hold every observation of its absorbed levels.

    Returns:
        The row level, column level and weight of every diagonal or non-zero entry, plus the
        right-hand side, which is stored with the diagonal entries.
    """
    unique_levels, columns = np.unique(levels, return_inverse=True)
    _, rows, counts = np.unique(absorbed, return_inverse=True, return_counts=True)
    incidence = np.zeros((len(counts), len(unique_levels)))
    incidence[rows, columns] = 1
    matrix = np.diag(incidence.sum(axis=0)) - (incidence.T / counts) @ incidence
    totals = np.bincount(columns, values - (np.bincount(rows, values) / counts)[rows])
    row, column = np.nonzero((matrix != 0) | np.eye(len(unique_levels), dtype=bool))
    return (
        unique_levels[row],
        unique_levels[column],
        matrix[row, column],
        totals[row] * (row == column),
    )


def solve_effects(
    row_levels: np.ndarray,
    column_levels: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Solve the normal equations formed by summing the outputs of ``absorb``.

    Returns:
        The levels, their effects, and the first level of each one's connected component (levels linked by
        shared observations). Effects are only comparable within a component, and sum to 0 in each.
    """
    unique_levels, rows = np.unique(row_levels, return_inverse=True)
    matrix = np.zeros((len(unique_levels), len(unique_levels)))
    matrix[rows, np.searchsorted(unique_levels, column_levels)] = weights
    component = np.full(len(unique_levels), -1)
    while (component < 0).any():
        root = component.argmin()
        frontier = np.arange(len(unique_levels)) == root
        while frontier.any():
            component[frontier] = root
            frontier = matrix[frontier].any(axis=0) & (component < 0)
    effects = np.linalg.solve(
        matrix + (component[:, None] == component), np.bincount(rows, totals)
    )
    return unique_levels, effects, unique_levels[component]
