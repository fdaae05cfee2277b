"""Brute-force reference implementations that work on raw values and share no code with the library."""

from collections.abc import Callable
from itertools import combinations

import numpy as np


def minimise(
    objective: Callable[[float], float], low: float, high: float, points: int = 111
) -> float:
    """Return the argmin of ``objective`` using an iteratively refined grid search."""
    while high - low > 1e-9:
        grid = np.linspace(low, high, points)
        best = int(np.argmin([objective(value) for value in grid]))
        low = grid[max(best - 1, 0)]
        high = grid[min(best + 1, points - 1)]
        points = 7
    return (low + high) / 2


def harmonic_basis(fracs: np.ndarray, omega: float) -> np.ndarray:
    return np.column_stack(
        [np.cos(omega * (fracs - 0.5)), np.sin(omega * (fracs - 0.5))]
    )


def least_squared_error(fracs: np.ndarray, readings: np.ndarray) -> tuple[float, float]:
    """Return the frequency and squared error of the least-squares cosine fit."""

    def squared_error(omega: float) -> float:
        design = harmonic_basis(fracs, omega)
        return np.sum((design @ np.linalg.lstsq(design, readings)[0] - readings) ** 2)

    omega = minimise(squared_error, 1, 12)
    return omega, squared_error(omega)


def huber_loss(residuals: np.ndarray, readings: np.ndarray) -> float:
    delta = max(0.01 * np.median(np.abs(readings)), 0.01)
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= delta,
        abs_residuals**2 / 2,
        delta * (abs_residuals - delta / 2),
    ).sum()


def least_huber_loss(fracs: np.ndarray, readings: np.ndarray) -> float:
    """Return the minimum Huber loss, using iteratively reweighted least squares at each frequency."""
    delta = max(0.01 * np.median(np.abs(readings)), 0.01)

    def loss(omega: float) -> float:
        design = harmonic_basis(fracs, omega)
        weights = np.ones(len(fracs))
        for _ in range(150):
            weighted = design.T * weights
            residuals = (
                design @ np.linalg.solve(weighted @ design, weighted @ readings)
                - readings
            )
            previous_weights = weights
            weights = delta / np.maximum(np.abs(residuals), delta)
            if np.abs(weights - previous_weights).max() < 1e-10:
                break
        return huber_loss(residuals, readings)

    return loss(minimise(loss, 1, 12, points=45))


def fit_shared_shape(
    curves: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, float, float]:
    """Fit per-curve amplitudes and a shared frequency and phase by grid search with Gauss-Newton refinement."""
    fracs, readings = (np.concatenate(column) for column in zip(*curves, strict=True))
    one_hot = np.repeat(
        np.eye(len(curves)), [len(times) for times, _ in curves], axis=0
    )

    def fit_at_frequency(omega: float) -> tuple[float, list[float]]:
        phases = 0.5 + np.linspace(-np.pi / 2, np.pi / 2, 60) / omega
        shapes = np.cos(omega * (fracs - phases[:, None]))
        amplitudes = (shapes * readings) @ one_hot / (shapes**2 @ one_hot)
        errors = ((amplitudes @ one_hot.T * shapes - readings) ** 2).sum(axis=1)
        return errors.min(), [
            *amplitudes[errors.argmin()],
            omega,
            phases[errors.argmin()],
        ]

    params = np.array(min(map(fit_at_frequency, np.linspace(1, 12, 45)))[1])
    for _ in range(5000):
        amplitude, omega, elapsed = (
            one_hot @ params[:-2],
            params[-2],
            fracs - params[-1],
        )
        cos = np.cos(omega * elapsed)
        scaled_sin = amplitude * np.sin(omega * elapsed)
        residuals = readings - amplitude * cos
        omega_is_free = (
            1 <= omega - 1e-12 * np.sign((scaled_sin * elapsed) @ residuals) <= 12
        )
        jacobian = np.column_stack(
            [
                one_hot * cos[:, None],
                -scaled_sin * elapsed * omega_is_free,
                scaled_sin * omega,
            ]
        )
        step = np.linalg.lstsq(jacobian, residuals)[0]
        params += step * (
            1 if residuals @ residuals < 0.01 * readings @ readings else 0.1
        )
        params[-2] = params[-2].clip(1, 12)
        if np.abs(step).max() < 1e-9:
            break
    amplitudes, omega, phase = params[:-2], *params[-2:]
    sign = np.sign(amplitudes.sum())
    return (
        sign * amplitudes,
        omega,
        0.5 + np.angle(sign * np.exp(1j * omega * (phase - 0.5))) / omega,
    )


def standardise(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Standardise by the mean and standard deviation of ``reference``, returning 0 where it is constant."""
    return (values - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf
    )


def predict(
    train: np.ndarray, test: np.ndarray, label: int = 0, penalty: float = 0.0
) -> np.ndarray:
    """Predict the ``label`` column of ``test`` from its other columns with a linear model fitted on ``train``."""
    labels = train[:, label]
    predictors = np.delete(train, label, axis=1)
    design = standardise(predictors, predictors)
    target = labels - labels.mean()
    if penalty:
        coefs = np.linalg.solve(
            design.T @ design + len(target) * penalty * np.eye(design.shape[1]),
            design.T @ target,
        )
    else:
        coefs = np.linalg.pinv(design, rcond=1e-9) @ target
    return (
        labels.mean() + standardise(np.delete(test, label, axis=1), predictors) @ coefs
    )


def fit_elastic_net(train: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Fit an elastic net by coordinate descent, regressing the first column on the others."""
    target, *columns = standardise(train, train).T
    coefs, residuals = np.zeros(len(columns)), target
    while True:
        previous_coefs = coefs.copy()
        for i, column in enumerate(columns):
            residuals = residuals + coefs[i] * column
            covariance = np.mean(column * residuals)
            coefs[i] = (
                np.sign(covariance)
                * max(abs(covariance) - l1, 0)
                / (np.mean(column**2) + 2 * l2)
            )
            residuals = residuals - coefs[i] * column
        if np.abs(coefs - previous_coefs).max() < 1e-12:
            return coefs


def find_optimal_breakpoints(values: np.ndarray, penalty: float) -> tuple[int, ...]:
    """Return the breakpoints of the minimum-cost segmentation. Ties prefer fewer, then earlier, breakpoints."""

    def cost(breaks: tuple[int, ...]) -> float:
        return round(
            sum(
                segment.var() * len(segment) + penalty
                for segment in np.split(values, breaks)
            ),
            11,
        )

    candidates = range(1, len(values))
    return min(
        (
            breaks
            for count in range(len(values))
            for breaks in combinations(candidates, count)
        ),
        key=cost,
    )


def site_effects(
    sites: np.ndarray, days: np.ndarray, values: np.ndarray
) -> dict[int, tuple[int, float]]:
    """Return each site's connected component size and fixed effect, using site and day dummy variables."""
    site_ids = np.unique(sites)
    site_dummies = sites[:, None] == site_ids
    day_dummies = days[:, None] == np.unique(days)
    effects = np.linalg.lstsq(
        np.hstack([site_dummies, day_dummies]).astype(float), values
    )[0][: len(site_ids)]
    connected = np.linalg.matrix_power(
        (site_dummies.T @ day_dummies) @ (day_dummies.T @ site_dummies), len(site_ids)
    )
    return {
        site: (connected[i].sum(), effects[i] - effects[connected[i]].mean())
        for i, site in enumerate(site_ids)
    }


def roc_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return np.mean(
        (1 + np.sign(scores[is_positive][:, None] - scores[~is_positive])) / 2
    )


def min_kmeans_cost(points: np.ndarray, n_clusters: int, n_init: int = 200) -> float:
    """Return the lowest within-cluster sum of squares over ``n_init`` runs of Lloyd's algorithm."""
    costs = []
    for seed in range(n_init):
        centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
            :n_clusters
        ]
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[nearest == cluster].mean(axis=0)
                    for cluster in np.unique(nearest)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
