"""A mixed model: slopes common to the fleet, plus per-site deviations from them.

The loss is the squared errors, plus the squared common slopes, plus ``penalty`` times the squared deviations. For given
common slopes, a site's optimal deviations have a closed form. Substituting it leaves an ordinary ridge regression on
whitened rows, so each site can be eliminated locally (Henderson's equations, solved block by block).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

TIE_TOLERANCE = 1e-6  # Deviances within this tolerance are treated as equal.


class CommonFit(NamedTuple):
    """The common slopes for one penalty, the minimum loss, and the log-determinant of the labels' covariance.

    Attributes:
        curvature_root: A triangular factor of half the loss's Hessian with respect to the predictors' common slopes.
    """

    slopes: np.ndarray
    loss: float
    log_determinant: float
    curvature_root: np.ndarray


def whiten_rows(
    rows: np.ndarray, label_idx: int, penalties: Sequence[float]
) -> Iterator[tuple[float, np.ndarray]]:
    """For each penalty, yield a site's log-determinant term and its rows, whitened to eliminate its deviations."""
    u, singular_values, _ = np.linalg.svd(
        np.delete(rows, label_idx, axis=1), full_matrices=False
    )
    projected = u.T @ rows
    for penalty in penalties:
        log_eigenvalues = np.log1p(singular_values**2 / penalty)
        yield log_eigenvalues.sum(), rows + (
            u * np.expm1(-log_eigenvalues / 2)
        ) @ projected


def fit_common_slopes(
    log_determinant: float, factor: np.ndarray, label_idx: int
) -> CommonFit:
    """Fit the common slopes from all sites' ``whiten_rows`` output, reduced to one factor. The label's slope is 0."""
    n_cols = factor.shape[1]
    augmented = np.column_stack(
        [np.delete(factor, label_idx, axis=1), factor[:, label_idx]]
    )
    r_factor = np.linalg.qr(
        np.vstack([augmented, np.eye(n_cols - 1, n_cols)]), mode="r"
    )
    slopes = np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1])
    log_determinant += 2 * np.log(np.abs(r_factor.diagonal()[:-1])).sum()
    return CommonFit(
        np.insert(slopes, label_idx, 0),
        r_factor[-1, -1] ** 2,
        log_determinant,
        r_factor[:-1, :-1],
    )


def select_penalty_by_reml(fits: Mapping[float, CommonFit], dof: int) -> float:
    """Select the penalty by REML (Patterson and Thompson, 1971). Ties go to the largest, which pools the most."""
    deviances = {
        penalty: (
            dof * math.log(fit.loss) + fit.log_determinant if fit.loss else -math.inf
        )
        for penalty, fit in fits.items()
    }
    return max(
        penalty
        for penalty, deviance in deviances.items()
        if deviance <= min(deviances.values()) + TIE_TOLERANCE
    )


def site_slopes(
    rows: np.ndarray, label_idx: int, common_slopes: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the common slopes plus a site's deviations, which are a ridge fit to the common model's residuals."""
    design = rows * (np.arange(len(common_slopes)) != label_idx)
    hessian = design.T @ design + penalty * np.eye(len(common_slopes))
    return common_slopes + np.linalg.solve(
        hessian, design.T @ (rows[:, label_idx] - design @ common_slopes)
    )


def site_covariance(
    rows: np.ndarray, label_idx: int, common_fit: CommonFit, penalty: float
) -> np.ndarray:
    """Return the covariance of the predictors' ``site_slopes``, assuming unit noise variance.

    This is the covariance of the site's deviations plus the uncertainty propagated from the common slopes.
    """
    design = np.delete(rows, label_idx, axis=1)
    deviation_cov = np.linalg.inv(design.T @ design + penalty * np.eye(design.shape[1]))
    propagated_factor = np.linalg.solve(
        common_fit.curvature_root.T, penalty * deviation_cov
    )
    return deviation_cov + propagated_factor.T @ propagated_factor


def split_holdout(
    rows: np.ndarray, is_holdout: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split a site's rows into training and holdout sets, both centred on the training mean."""
    centred = rows - rows[~is_holdout].mean(axis=0)
    return centred[~is_holdout], centred[is_holdout]
