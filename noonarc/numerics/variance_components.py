"""Variance components of a mixed model's shared slopes and per-site deviations, for each predictor group.

A site's slope is a shared slope plus a per-site deviation. Both have mean 0 and one variance per group, relative to
the noise variance. The variances are estimated by REML in EM-like iterations: compute the expected slopes under the
current variances, then set each variance to their sum of squares over their count. Using the effective degrees of
freedom instead (Fellner, 1986; Schall, 1991) has the same fixed point, and takes tens of iterations, not thousands.

Rows hold the predictors followed by the label. ``groups`` has one indicator row per group, with 1 for its predictors.
"""

from typing import NamedTuple

import numpy as np

# The upper bound keeps the noise variance positive when a fleet has too few days to estimate it.
MIN_VARIANCE, MAX_VARIANCE = 1e-12, 1e6


class Variances(NamedTuple):
    """For each predictor group, the variances of the shared slopes and of the per-site deviations."""

    shared: np.ndarray
    own: np.ndarray


class Estimate(NamedTuple):
    """The fleet-wide fit for given variances.

    Attributes:
        slopes, covariance: The shared slopes and their covariance, the latter assuming unit noise variance.
        deviance: Minus twice the restricted log-likelihood, up to a constant.
        freedom: The effective degrees of freedom of each variance component.
        improved: The updated variances for the next iteration.
    """

    variances: Variances
    slopes: np.ndarray
    covariance: np.ndarray
    noise_variance: float
    deviance: float
    freedom: Variances
    improved: Variances


def site_terms(
    rows: np.ndarray, variances: Variances, groups: np.ndarray
) -> np.ndarray:
    """Return a site's contribution to the sums of one iteration, as a flat vector.

    Its deviations depend on the shared slopes, which are unknown until all sites are aggregated. Their squares are a
    quadratic form in those slopes, so summing that form for each group avoids a second pass.
    """
    log_determinant, products = _whitened_cross_products(rows, variances.own @ groups)
    quadratic_forms = (products[:-1].T * groups[:, None, :]) @ products[:-1]
    return np.concatenate(
        [[log_determinant], products.ravel(), quadratic_forms.ravel()]
    )


def estimate(
    sums: np.ndarray, dof: int, variances: Variances, groups: np.ndarray
) -> Estimate:
    """Fit the model from the summed ``site_terms``. ``dof`` is the number of days minus the number of sites."""
    n_cols = groups.shape[1] + 1
    matrices = sums[1:].reshape(-1, n_cols, n_cols)
    products = matrices[0]
    quadratic_forms = matrices[1:]
    scales = np.sqrt(np.outer(variances.shared @ groups, variances.shared @ groups))
    scaled_gram = products[:-1, :-1] * scales
    precision = scaled_gram + np.eye(n_cols - 1)
    covariance = np.linalg.inv(precision) * scales
    slopes = covariance @ products[:-1, -1]
    residual = np.append(-slopes, 1)

    shared_edf = groups @ np.linalg.solve(precision, scaled_gram).diagonal()
    information = groups @ products.diagonal()[:-1] - (
        quadratic_forms[:, :-1, :-1] * covariance
    ).sum(axis=(1, 2))
    edf = np.array([shared_edf, variances.own * information]).clip(0)
    sq_sums = np.array(
        [groups @ slopes**2, variances.own**2 * (quadratic_forms @ residual @ residual)]
    )
    loss = max(products[-1] @ residual, 0)
    noise_variance = loss / max(dof, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        updated = np.nan_to_num(sq_sums / edf / noise_variance).clip(
            MIN_VARIANCE, MAX_VARIANCE
        )
    deviance = (
        dof * np.log(loss) + sums[0] + np.linalg.slogdet(precision)[1]
        if loss
        else -np.inf
    )
    return Estimate(
        variances,
        slopes,
        covariance,
        noise_variance,
        deviance,
        Variances(*edf),
        Variances(*updated),
    )


def site_posterior(
    rows: np.ndarray, fit: Estimate, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and covariance of a site's slopes, assuming unit noise variance."""
    site_variances = fit.variances.own @ groups
    update = (
        site_variances[:, None] * _whitened_cross_products(rows, site_variances)[1][:-1]
    )
    shrinkage = np.eye(len(site_variances)) - update[:, :-1]
    return (
        shrinkage @ fit.slopes + update[:, -1],
        shrinkage * site_variances + shrinkage @ fit.covariance @ shrinkage.T,
    )


def _whitened_cross_products(
    rows: np.ndarray, site_variances: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-determinant of the label covariance (noise plus site deviations) and whitened cross products."""
    cholesky_factor = np.linalg.cholesky(
        np.eye(len(rows)) + (rows[:, :-1] * site_variances) @ rows[:, :-1].T
    )
    whitened = np.linalg.solve(cholesky_factor, rows)
    return 2 * np.log(cholesky_factor.diagonal()).sum(), whitened.T @ whitened
