"""Shifted Hilbert curves over random projections of a vector space."""

from typing import NamedTuple

import numpy as np

AXES = 12
BITS_PER_AXIS = 5
MAX_SHIFT = 0.25


class Curves(NamedTuple):
    """Per-curve parameters: a low-dimensional projection scaled to unit variance, and a grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve, as a matrix with one row per curve."""
        # tanh spreads values evenly over the grid and keeps outliers in bounds.
        scaled = (1 + np.tanh((vectors - self.centre) @ self.projections)) / 2
        cells = (
            (scaled + self.shifts) / (1 + MAX_SHIFT) * (1 << BITS_PER_AXIS)
        ).astype(np.uint8)
        return hilbert_keys(cells.reshape(-1, cells.shape[-1]), BITS_PER_AXIS).reshape(
            len(cells), -1
        )


def fit_curves(sample: np.ndarray, n_curves: int, seed: int) -> Curves:
    """Draw random orthogonal axes for each curve, biased toward the sample's directions of highest variance."""
    rng = np.random.default_rng(seed)
    n_dims = sample.shape[1]
    n_axes = min(AXES, n_dims)
    unique_vectors = np.unique(sample, axis=0)
    centre = unique_vectors.mean(axis=0)
    centred = unique_vectors - centre
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
    weighted_axes = (
        eigenvectors
        * np.sqrt(eigenvalues.clip(0))
        @ rng.normal(size=(n_curves, n_dims, n_axes))
    )
    projections = np.linalg.qr(weighted_axes).Q
    std_devs = np.stack(
        [
            (centred @ projection).std(axis=0, keepdims=True)
            for projection in projections
        ]
    )
    std_devs = std_devs.clip(std_devs.max() * 1e-6 or 1)
    return Curves(
        centre, projections / std_devs, rng.uniform(0, MAX_SHIFT, (n_curves, 1, n_axes))
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling 2004, "Programming the Hilbert curve")."""
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    bit = np.zeros(len(cells), np.uint8)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit ^= axis >> level & 1
            keys = keys << 1 | bit
    return keys
