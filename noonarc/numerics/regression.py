"""Linear models on one training set: a few dozen predictors, and at most one row per training day."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Values within this relative tolerance are treated as equal, since summation order affects rounding.
CONSTANT_TOLERANCE = 1e-9
# Singular values below this fraction of the largest one are floating-point noise.
RANK_TOLERANCE = 1e-9
SLOPE_TOLERANCE = 1e-13
MAX_ITERATIONS = 100_000

# Returns the slopes for standardised predictors and centred labels.
SlopeSolver = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Baseline(NamedTuple):
    """A model that predicts ``label_mean + slopes @ (predictors - means)``, and its training metrics."""

    label_mean: float
    means: np.ndarray
    slopes: np.ndarray
    rmse: float
    r2: float


def centre(values: np.ndarray) -> np.ndarray:
    """Subtract each column's mean. A constant column becomes exactly 0."""
    varies = np.ptp(values, axis=0) > CONSTANT_TOLERANCE * np.abs(values).max(axis=0)
    return (values - values.mean(axis=0)) * varies


def scaling_factors(stddevs: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each column's standard deviation, or 0 for a constant column."""
    return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)


def standardise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns scaled to mean 0 and population standard deviation 1, and their scaling factors."""
    centred = centre(values)
    factors = scaling_factors(centred.std(axis=0))
    return centred * factors, factors


def least_squares(
    design: np.ndarray, target: np.ndarray, penalty: float | np.ndarray = 0.0
) -> np.ndarray:
    """Return the slopes that minimise the mean squared error plus ``penalty`` times their sum of squares.

    Without a penalty, this is the minimum-norm solution. A column of penalties
    gives one row of slopes for each, from a single SVD.
    """
    u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    nonzero = singular_values > RANK_TOLERANCE * singular_values.max(initial=0)
    shrinkage = singular_values[nonzero] / (
        singular_values[nonzero] ** 2 + len(target) * penalty
    )
    return (shrinkage * (target @ u[:, nonzero])) @ vt[nonzero] * design.any(axis=0)


def fit_baseline(
    predictors: np.ndarray, labels: np.ndarray, solver: SlopeSolver = least_squares
) -> Baseline:
    """Fit on standardised predictors, and return the model in the predictors' original units."""
    (design, factors), target = standardise(predictors), centre(labels)
    slopes = solver(design, target)
    rss = np.sum((design @ slopes - target) ** 2)
    tss = np.sum(target**2)
    r2 = 1 - rss / tss if tss > 0 else math.nan
    rmse = math.sqrt(rss / len(labels))
    return Baseline(
        labels.mean(), predictors.mean(axis=0), slopes * factors + 0.0, rmse, r2
    )


def leave_one_out_rmse(
    predictors: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> np.ndarray:
    """Return each penalty's leave-one-out RMSE. The held-out row is excluded from standardisation and fitting."""
    errors = []
    for row in range(len(labels)):
        train_predictors = np.delete(predictors, row, axis=0)
        train_labels = np.delete(labels, row)
        design, factors = standardise(train_predictors)
        slopes = least_squares(
            design, centre(train_labels), np.array(penalties)[:, None]
        )
        holdout = (predictors[row] - train_predictors.mean(axis=0)) * factors
        errors.append(train_labels.mean() + slopes @ holdout - labels[row])
    return np.sqrt(np.mean(np.square(errors), axis=0))


def fit_elastic_net(
    predictors: np.ndarray, labels: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Return the standardised slopes that minimise ``mse / 2 + l1 * sum(|slope|) + l2 * sum(slope ** 2)``.

    A positive ``l2`` makes the problem strongly convex, so accelerated proximal gradient steps
    converge linearly (Nesterov, 2013).
    """
    design = standardise(predictors)[0]
    target = standardise(labels)[0]
    hessian = design.T @ design / len(target) + 2 * l2 * np.eye(design.shape[1])
    correlations = design.T @ target / len(target)
    step = 1 / np.linalg.eigvalsh(hessian)[-1]
    momentum = (1 - math.sqrt(2 * l2 * step)) / (1 + math.sqrt(2 * l2 * step))
    slopes = lookahead = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        updated = lookahead - step * (hessian @ lookahead - correlations)
        previous = slopes
        slopes = updated - updated.clip(-step * l1, step * l1)
        if np.abs(slopes - lookahead).max() < SLOPE_TOLERANCE:
            return slopes
        lookahead = slopes + momentum * (slopes - previous)
    raise ArithmeticError(f"The elastic net did not converge; l2={l2} is too weak")
