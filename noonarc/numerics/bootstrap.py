"""Poisson bootstrap of a cosine fit, computed from sufficient statistics.

Ordinary resampling needs all of a curve's samples in one place. Giving each sample an independent Poisson weight per
replicate avoids this, because the weighted sums are additive across partitions (Chamandy et al., 2012).
"""

import numpy as np
from numpy.polynomial import chebyshev

from noonarc.numerics.cosine import Curves, TimeBasis, fit_cosines

# Number of rows in the weight table, indexed by bucket id. Samples in the same bucket are resampled together.
WEIGHT_BUCKETS = 8192
RIDGE = 1e-12  # Keeps the Gauss-Newton step finite when a replicate has fewer than three distinct timestamps.


def draw_weights(n_replicates: int, seed: int) -> np.ndarray:
    """Draw one row of weights per bucket: 1 for the original curve, then a Poisson weight per replicate."""
    return np.column_stack(
        [
            np.ones(WEIGHT_BUCKETS),
            np.random.default_rng(seed).poisson(1, (WEIGHT_BUCKETS, n_replicates)),
        ]
    )


def replicate_sums(
    samples: np.ndarray, weights: np.ndarray, basis: TimeBasis
) -> np.ndarray:
    """Compute the curve sums for each weight column from rows of (time, reading, bucket id)."""
    day_fractions, readings, bucket_ids = samples.T
    polynomials = chebyshev.chebvander(
        (day_fractions - basis.centre) / basis.half_width, basis.time_terms - 1
    )
    with np.errstate(all="ignore"):
        terms = np.column_stack(
            [
                polynomials,
                polynomials[:, : basis.value_terms] * readings[:, None],
                readings**2,
            ]
        )
        return weights[bucket_ids.astype(int)].T @ terms


def replicate_amplitudes(
    sums: np.ndarray, basis: TimeBasis, omega_range: tuple[float, float]
) -> np.ndarray:
    """Return each curve's amplitude followed by its replicates' amplitudes, given its ``replicate_sums``.

    Each replicate is fitted with one Gauss-Newton step from the original fit (Davidson and MacKinnon, 1999).
    Curves without an interior fit get NaN.
    """
    with np.errstate(all="ignore"):
        fit = fit_cosines(Curves.from_sums(sums[:, 0], basis), omega_range)
    curves = Curves.from_sums(sums[fit.interior], basis, sums.shape[1])
    coefficient = fit.coefficient[fit.interior]
    wave = np.exp(1j * fit.omega[fit.interior, None] * curves.times)
    fitted = coefficient.conj() * wave
    jacobian = np.stack(
        [wave.real, wave.imag, -curves.times * fitted.imag / np.abs(coefficient)],
        axis=-1,
    )

    outer_products = (jacobian[..., None] * jacobian[..., None, :]).reshape(
        *wave.shape, 9
    )
    hessian = (curves.time_weights @ outer_products).reshape(
        len(wave), sums.shape[1], 3, 3
    ) + RIDGE * np.eye(3)
    rhs = (
        curves.value_weights - curves.time_weights * fitted.real[:, None, :]
    ) @ jacobian
    step = np.linalg.solve(hessian, rhs[..., None])[..., 0]
    amplitudes = np.full(sums.shape[:2], np.nan)
    amplitudes[fit.interior] = np.abs(coefficient + step[..., 0] + 1j * step[..., 1])
    return amplitudes
