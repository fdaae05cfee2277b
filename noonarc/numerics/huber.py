"""Robust cosine fitting under the Huber loss (Huber, 1964), using a damped Newton method.

A cosine is parameterised by its height and slope at the curve's midpoint and by its squared frequency:
``height * cos(omega * t) + slope * sin(omega * t) / omega``. The model is nearly linear in these three parameters,
which allows large steps.

The loss is not convex in the frequency, so every curve uses the same multi-start search: one descent from its
least-squares fit, and one from each grid frequency. A step needs only ``trial_sums``, which are additive over any
partitioning of a curve's points, so the search is the same whether a curve is processed by one task or many.
"""

import math
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

# The sums are the loss, its gradient, and the Gauss-Newton matrices of the inliers and of the
# down-weighted outliers. Each matrix is stored as its upper triangle, indexed by these parameter pairs.
PAIRS = tuple(combinations_with_replacement(range(3), 2))
N_SUMS = 1 + 3 + 2 * len(PAIRS)
_SYMMETRIC_INDICES = [
    [PAIRS.index((min(i, j), max(i, j))) for j in range(3)] for i in range(3)
]

START_SPACING = 1.0  # In radians per day.
INITIAL_DAMPING, MIN_DAMPING = 1.0, 1e-9
# A descent converges once the predicted decrease is below this fraction of the loss. The tolerance is looser
# after a rejected step, which can be caused by rounding error in long sums.
TOLERANCE, TOLERANCE_AFTER_FAILURE = 1e-15, 1e-13
MAX_STEPS, STEPS_AT_FIXED_OMEGA = 1000, 6
POINTS_PER_EVALUATION = 16_384


class Points(NamedTuple):
    """The concatenated points of several curves, with each curve's length and outlier threshold.

    Each point is weighted by its count, the number of samples it represents.
    """

    times: np.ndarray
    readings: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    deltas: np.ndarray

    def spread(self, per_curve: np.ndarray) -> np.ndarray:
        """Repeat each curve's value for its points."""
        return np.repeat(per_curve, self.lengths)

    def total(self, per_point: np.ndarray) -> np.ndarray:
        """Sum over each curve's points."""
        return np.add.reduceat(per_point, self.lengths.cumsum() - self.lengths, axis=-1)

    def take(self, curve_indices: np.ndarray) -> "Points":
        """Select curves by index. Indices may repeat."""
        lengths = self.lengths[curve_indices]
        rows = np.repeat(
            self.lengths.cumsum()[curve_indices] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        return Points(
            self.times[rows],
            self.readings[rows],
            self.counts[rows],
            lengths,
            self.deltas[curve_indices],
        )


class Descent(NamedTuple):
    """The optimiser state of each descent: the best parameters so far, their sums, and the next trial parameters.

    A curve's descents are contiguous. Those started from the grid hold their frequency fixed for ``pinned_steps``.
    """

    best: np.ndarray
    best_sums: np.ndarray
    trial: np.ndarray
    damping: np.ndarray
    pinned_steps: np.ndarray
    done: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Descent":
        """Restore the state from the output of ``pack``."""
        offsets = np.cumsum([3, N_SUMS, 3])
        best, best_sums, trial, rest = np.split(
            packed.reshape(-1, offsets[-1] + 3).copy(), offsets, axis=1
        )
        return cls(best, best_sums, trial, rest[:, 0], rest[:, 1], rest[:, 2] > 0)

    def pack(self, n_curves: int) -> np.ndarray:
        """Flatten the state into one numeric row per curve."""
        return np.column_stack(self).reshape(n_curves, -1)

    def outcome(self, n_curves: int) -> tuple[np.ndarray, ...]:
        """Return each curve's best parameters so far, their loss, and whether all its descents have converged."""
        losses = self.best_sums[:, 0].reshape(n_curves, -1)
        best = self.best.reshape(n_curves, -1, 3)[
            np.arange(n_curves), losses.argmin(axis=1)
        ]
        return best, losses.min(axis=1), self.done.reshape(n_curves, -1).all(axis=1)


def init_descents(lsq_params: np.ndarray, omega_range: tuple[float, float]) -> Descent:
    """Initialise each curve's descents from its least-squares parameters and the frequency grid."""
    grid = np.linspace(*omega_range, math.ceil(np.ptp(omega_range) / START_SPACING) + 1)
    grid_starts = np.broadcast_to(
        np.outer(grid**2, [0, 0, 1]), (len(lsq_params), len(grid), 3)
    )
    starts = np.concatenate([lsq_params[:, None], grid_starts], axis=1).reshape(-1, 3)
    pinned_steps = np.tile([0] + [STEPS_AT_FIXED_OMEGA] * len(grid), len(lsq_params))
    n_descents = len(starts)
    initial_sums = np.full((n_descents, N_SUMS), np.inf)
    damping = np.full(n_descents, INITIAL_DAMPING)
    return Descent(
        starts,
        initial_sums,
        starts.copy(),
        damping,
        pinned_steps,
        np.zeros(n_descents, bool),
    )


def fit_huber(
    points: Points,
    lsq_params: np.ndarray,
    omega_range: tuple[float, float],
    max_steps: int,
) -> tuple:
    """Fit curves whose points are all in memory and return their ``Descent.outcome``."""
    state = init_descents(lsq_params, omega_range)
    for _ in range(max_steps):
        if state.done.all():
            break
        advance_descents(state, trial_sums(points, state), omega_range)
    return state.outcome(len(lsq_params))


def trial_sums(points: Points, state: Descent) -> np.ndarray:
    """Compute the sums over these points at each descent's trial parameters; 0 for a converged descent."""
    active = np.flatnonzero(~state.done)
    sums = np.zeros_like(state.best_sums)
    curve_indices = active // (len(state.done) // len(points.lengths))
    splits = (
        np.flatnonzero(
            np.diff(points.lengths[curve_indices].cumsum() // POINTS_PER_EVALUATION)
        )
        + 1
    )
    for batch_descents, batch_curves in zip(
        np.split(active, splits), np.split(curve_indices, splits), strict=True
    ):
        if len(batch_descents):
            sums[batch_descents] = _loss_sums(
                points.take(batch_curves), state.trial[batch_descents]
            )
    return sums


def advance_descents(
    state: Descent, sums: np.ndarray, omega_range: tuple[float, float]
) -> None:
    """Advance every active descent by one step, in place."""
    active = np.flatnonzero(~state.done)
    next_state = _damped_newton_step(
        Descent(*(values[active] for values in state)), sums[active], omega_range
    )
    for values, update in zip(state, next_state, strict=True):
        values[active] = update


def _loss_sums(points: Points, params: np.ndarray) -> np.ndarray:
    """Compute each curve's loss, gradient and Gauss-Newton matrices at the given parameters."""
    (residual, jacobian), delta = _residuals_and_jacobian(
        points, params
    ), points.spread(points.deltas)
    clipped = residual.clip(-delta, delta)
    weight = delta / np.maximum(np.abs(residual), delta)
    weighted_jacobian = points.counts * jacobian
    products = np.array([weighted_jacobian[i] * jacobian[j] for i, j in PAIRS])
    loss = points.counts * clipped * (residual - clipped / 2)
    terms = (
        loss,
        clipped * weighted_jacobian,
        (weight == 1) * products,
        weight * (weight < 1) * products,
    )
    return np.vstack([points.total(term) for term in terms]).T


def _damped_newton_step(
    state: Descent, new_sums: np.ndarray, omega_range: tuple[float, float]
) -> Descent:
    """Accept each trial that reduced the loss, and propose the next one.

    Outliers add no curvature, so the Hessian can be singular. It is damped with the outliers' iteratively
    reweighted least squares matrix. Damping decreases after an accepted step and increases after a rejected one.
    """
    accepted = new_sums[:, 0] < state.best_sums[:, 0]
    best = np.where(accepted[:, None], state.trial, state.best)
    sums = np.where(accepted[:, None], new_sums, state.best_sums)
    damping = np.where(
        accepted, np.maximum(state.damping / 10, MIN_DAMPING), state.damping * 4
    )
    damping[state.pinned_steps == 1] = INITIAL_DAMPING / 10
    pinned_steps = np.maximum(state.pinned_steps - 1, 0)

    gradient, inliers, outliers = np.split(sums[:, 1:], [3, 3 + len(PAIRS)], axis=1)
    with np.errstate(all="ignore"):
        hessian = (
            inliers * np.maximum(damping, 1)[:, None] + outliers * damping[:, None]
        )[:, _SYMMETRIC_INDICES]
        step = _bounded_step(
            hessian,
            gradient,
            *(np.square(omega_range) - best[:, 2:]).T * (pinned_steps == 0),
        )
        improving = (
            -(gradient * step).sum(axis=1)
            > np.where(accepted, TOLERANCE, TOLERANCE_AFTER_FAILURE) * sums[:, 0]
        )
    trial = np.where(improving[:, None], best + step, best)
    return Descent(
        best, sums, trial, damping, pinned_steps, ~improving & (pinned_steps == 0)
    )


def _residuals_and_jacobian(
    points: Points, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's residual and its partial derivative with respect to each parameter."""
    height, slope, omega = map(
        points.spread, (params[:, 0], params[:, 1], np.sqrt(params[:, 2]))
    )
    cos = np.cos(omega * points.times)
    sin = np.sin(omega * points.times) / omega
    d_omega_sq = (
        slope * (points.times * cos - sin) / omega**2 - height * points.times * sin
    ) / 2
    return height * cos + slope * sin - points.readings, np.array(
        [cos, sin, d_omega_sq]
    )


def _bounded_step(
    hessian: np.ndarray, gradient: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic whose last coordinate is bounded, by eliminating the other two."""
    a = hessian[:, 0, 0]
    b = hessian[:, 0, 1]
    c = hessian[:, 1, 1]
    coupling = hessian[:, 2, :2]

    def solve_2x2(rhs_0: np.ndarray, rhs_1: np.ndarray) -> np.ndarray:
        return (
            np.column_stack([rhs_0 * c - rhs_1 * b, rhs_1 * a - rhs_0 * b])
            / (a * c - b * b)[:, None]
        )

    free_step = solve_2x2(*-gradient[:, :2].T)
    sensitivity = solve_2x2(*coupling.T)
    reduced_grad = gradient[:, 2] + (coupling * free_step).sum(axis=1)
    last = np.nan_to_num(
        -reduced_grad / (hessian[:, 2, 2] - (coupling * sensitivity).sum(axis=1))
    ).clip(lower, upper)
    return np.column_stack([free_step - sensitivity * last[:, None], last])
