"""Impute missing values with probabilistic PCA, a low-rank-plus-noise covariance model (Tipping and Bishop, 1999).

Rows with the same missingness pattern affect the fit only through their count and summed outer products. The data is
therefore read once, and each EM iteration runs on one small matrix per pattern.
"""

import warnings

import numpy as np

MAX_STEPS = 5000
TOLERANCE = 1e-4  # Convergence threshold for the change in covariance, relative to the noise variance.


def fit_covariance(
    counts: np.ndarray, products: np.ndarray, prior: np.ndarray, rank: int
) -> np.ndarray:
    """Estimate the covariance of zero-mean rows by regularised maximum likelihood.

    Args:
        counts: Row count for each missingness pattern.
        products: Summed outer products for each pattern, with NaN for missing entries.
        prior: Prior covariance. It has the weight of one row and keeps the result positive definite.
    """
    is_observed = ~np.isnan(products.diagonal(axis1=1, axis2=2))
    products = np.nan_to_num(products)
    covariance = prior
    for _ in range(MAX_STEPS):
        imputation = _imputation_matrices(covariance, is_observed)
        expected = imputation @ products @ imputation.mT + counts[:, None, None] * (
            covariance - imputation @ covariance
        )
        variances, eigenvectors = np.linalg.eigh(
            (expected.sum(axis=0) + prior) / (counts.sum() + 1)
        )
        variances[:-rank] = variances[:-rank].mean()
        previous = covariance
        covariance = (eigenvectors * variances) @ eigenvectors.T
        if np.abs(covariance - previous).max() <= TOLERANCE * variances[0]:
            return covariance
    warnings.warn(
        f"The covariance was still changing after {MAX_STEPS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return covariance


def impute_missing(rows: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Replace each NaN with its conditional mean given the row's observed entries."""
    patterns, pattern_indices = np.unique(~np.isnan(rows), axis=0, return_inverse=True)
    return np.vecdot(
        _imputation_matrices(covariance, patterns)[pattern_indices],
        np.nan_to_num(rows)[:, None, :],
    )


def predict_leave_one_out(
    rows: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the conditional mean and variance of every entry, missing or not, given the rest of its row.

    Holding out an observed entry needs no extra solve: both values follow from the pattern's precision matrix.
    """
    patterns, pattern_indices = np.unique(~np.isnan(rows), axis=0, return_inverse=True)
    precisions = _precision_matrices(covariance, patterns)
    observed_variances = 1 / np.where(
        patterns, precisions.diagonal(axis1=1, axis2=2), 1
    )
    missing_variances = (covariance - covariance @ precisions @ covariance).diagonal(
        axis1=1, axis2=2
    )
    holdout_weights = (
        np.eye(len(covariance)) - observed_variances[..., None] * precisions
    )
    weights = np.where(patterns[..., None], holdout_weights, covariance @ precisions)
    variances = np.where(patterns, observed_variances, missing_variances)
    return (
        np.vecdot(weights[pattern_indices], np.nan_to_num(rows)[:, None, :]),
        variances[pattern_indices],
    )


def _imputation_matrices(covariance: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    """Return, for each pattern, the matrix that maps a zero-filled row to its imputed row."""
    return covariance @ _precision_matrices(covariance, is_observed)


def _precision_matrices(covariance: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    """Return the inverse covariance of each pattern's observed entries, with zeros elsewhere."""
    both_observed = is_observed[:, :, None] & is_observed[:, None, :]
    return (
        np.linalg.inv(np.where(both_observed, covariance, np.eye(len(covariance))))
        * both_observed
    )
