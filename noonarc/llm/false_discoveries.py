"""Estimate the false discovery rate (FDR) among random-looking tokens from their score histogram.

A token's score is the test battery's p-value converted to a z-score. Random keys follow a standard normal. Benign
tokens are shifted upwards: strongly for words, only slightly for digit-heavy file names. Each stratum's histogram is
therefore fitted with a mixture of the known key distribution and components above a minimum shift (the two-groups model
of Efron 2008, with a nonparametric null as in Kiefer and Wolfowitz 1956). This yields the local FDR at each score.
"""

import math
from statistics import NormalDist

import numpy as np

STEPS_PER_DEVIATION = 8
SCORE_BINS = range(-3 * STEPS_PER_DEVIATION, 8 * STEPS_PER_DEVIATION + 1)
# Minimum z-score shift for benign tokens of AT_BITS bits. It scales with the square root of the token length.
LEAST_SHIFT, AT_BITS = 2.0, 80
N_SHIFTS = 12
NULL_PRIOR = 1.0  # Pseudocount of benign tokens per stratum, so the null component never has zero weight.
EM_STEPS = 200


def p_value_to_score(p_value: float) -> int:
    """Map a p-value to its bin in ``SCORE_BINS``. Lower scores indicate more random-looking tokens."""
    z_score = -NormalDist().inv_cdf(min(max(p_value, 1e-300), 1 - 1e-9))
    return min(max(round(z_score * STEPS_PER_DEVIATION), SCORE_BINS[0]), SCORE_BINS[-1])


def find_score_threshold(
    histogram: dict[int, int], bits: float, max_fdr: float
) -> int | None:
    """Return a stratum's highest score threshold with an estimated FDR of at most ``max_fdr``, or None."""
    scores, counts = np.array(sorted(histogram.items())).T
    expected_false_positives = (
        counts * estimate_local_fdr(scores / STEPS_PER_DEVIATION, counts, bits)
    ).cumsum()
    return max(
        scores[expected_false_positives <= max_fdr * counts.cumsum()].tolist(),
        default=None,
    )


def estimate_local_fdr(
    z_scores: np.ndarray, counts: np.ndarray, bits: float
) -> np.ndarray:
    """Estimate the local FDR at each z-score with ``EM_STEPS`` EM iterations, starting from equal class weights."""
    max_shift = SCORE_BINS[-1] / STEPS_PER_DEVIATION
    shifts = np.append(
        0,
        np.linspace(
            min(LEAST_SHIFT * math.sqrt(bits / AT_BITS), max_shift), max_shift, N_SHIFTS
        ),
    )
    densities = np.exp(-((z_scores[:, None] - shifts) ** 2) / 2)
    prior = np.append(0, np.full(N_SHIFTS, NULL_PRIOR / N_SHIFTS))
    weights = np.append(NULL_PRIOR, prior[1:])
    for _ in range(EM_STEPS):
        posteriors = densities * weights / (densities @ weights)[:, None]
        weights = counts @ posteriors + prior
    return 1 - posteriors[:, 0]
