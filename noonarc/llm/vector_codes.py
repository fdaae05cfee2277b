"""Scalar quantisation of vectors to one byte per dimension, for approximate distance computation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

QUANTISATION_LEVELS = 256  # With fewer levels, near-duplicates collide and candidate lists grow with their count.
QUANTISATION_STEP = (
    8 / QUANTISATION_LEVELS
)  # In standard deviations; the levels cover four on each side of the centre.
MIN_AXES = (
    64  # Low-dimensional vectors are projected onto more axes to get a finer grid.
)


class Quantiser(NamedTuple):
    """Scalar quantiser with per-axis offsets and a random rotation (in step units) that equalises axis variances."""

    centre: np.ndarray
    rotation: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Quantiser":
        """Fit centre and scale as medians over distinct vectors, so outliers and duplicates do not coarsen the grid."""
        rng = np.random.default_rng(seed)
        distinct = np.unique(sample, axis=0)
        dimensions = sample.shape[1]
        n_axes = max(MIN_AXES, dimensions)
        centre = np.median(distinct, axis=0)
        scale = (
            np.median(np.linalg.norm(distinct - centre, axis=1)) / np.sqrt(n_axes)
            or 1.0
        )
        rotation = np.linalg.qr(rng.normal(size=(n_axes, dimensions))).Q.T
        return cls(
            centre,
            rotation / (QUANTISATION_STEP * scale),
            QUANTISATION_LEVELS / 2 + rng.uniform(-0.5, 0.5, n_axes),
        )

    def codes(self, vectors: np.ndarray) -> pa.BinaryArray:
        """Quantise each vector to a code with one byte per axis."""
        levels = (
            ((vectors - self.centre) @ self.rotation + self.offsets)
            .clip(0, QUANTISATION_LEVELS - 1)
            .astype(np.uint8)
        )
        return pa.array(map(bytes, levels), pa.binary())


def codes_to_matrix(codes: pa.BinaryArray) -> np.ndarray:
    """Unpack a non-empty array of codes into a matrix with one row per code."""
    levels = np.frombuffer(b"".join(codes.to_numpy(zero_copy_only=False)), np.uint8)
    return levels.reshape(len(codes), -1).astype(float)


def code_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between query and candidate codes. Integer levels make the result exact."""
    return (
        (queries * queries).sum(axis=1)[:, None]
        - 2 * queries @ candidates.T
        + (candidates * candidates).sum(axis=1)
    )
