"""Brute-force reference implementations that share no code with the library."""

import numpy as np


def find_periodic_runs(
    words: list, min_length: int = 6, min_exponent: float = 4
) -> list[tuple[int, int, int]]:
    """Find ``(start, length, period)`` runs by trying every period at every position, keeping each run's smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long = stops - starts + period >= max(min_length, min_exponent * period)
        for start, stop in zip(
            starts[is_long].tolist(), stops[is_long].tolist(), strict=True
        ):
            periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_periodic_runs(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    drop_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in drop_indices]


def whitened(
    vectors: np.ndarray, train: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA-whitened vectors and explained variance ratios, using an SVD of all training rows."""
    mean = train.mean(axis=0)
    _, singular_values, components = np.linalg.svd(train - mean, full_matrices=False)
    components *= np.sign(
        np.take_along_axis(
            components, abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    projected = (
        (vectors - mean)
        @ components[:n_components].T
        / singular_values[:n_components]
        * np.sqrt(len(train))
    )
    return projected, singular_values[:n_components] ** 2 / (singular_values**2).sum()


def merge_intervals(intervals) -> list[list[int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
