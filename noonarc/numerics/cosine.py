"""Least-squares cosine fitting from Chebyshev sums.

Within the fit window, a short Chebyshev series approximates any cosine of bounded frequency to machine
precision. The sums of those polynomials over a curve's samples, unweighted and weighted by the reading,
therefore determine the squared error of any such cosine, regardless of the number of samples.

A cosine is represented by its frequency and one complex coefficient ``c``. Its value at time ``t`` from
noon is ``Re(conj(c) * exp(i * omega * t))``. For a given frequency the optimal ``c`` has a closed form,
which reduces the fit to a one-dimensional search (variable projection; Golub and Pereyra, 1973).
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.polynomial import chebyshev

from noonarc.layout import NOON

# The error oscillates at most about once per 6 rad/day, so this grid brackets every local minimum.
GRID_STEP = 0.25
TOLERANCE = 1e-11  # Convergence tolerance for frequencies and for phases in radians.
# A search that has not converged by this limit returns NaN, so unconverged fits are never reported as results.
MAX_ITERATIONS = 200
UNSETTLED_TURN = 1e-6
# Smallest difference in squared error that the sums can resolve, relative to a curve's sum of squares.
RESOLUTION = 2e-14
FIT_FIELDS = "interior BOOLEAN, amplitude DOUBLE, omega DOUBLE, phase DOUBLE, squared_error DOUBLE"


class TimeBasis(NamedTuple):
    """A Chebyshev basis that represents cosines up to a maximum frequency over a time window."""

    centre: float
    half_width: float
    value_terms: int
    time_terms: int

    @classmethod
    def covering(cls, window: tuple[float, float], max_omega: float) -> "TimeBasis":
        """Build the smallest sufficient basis. Squaring a cosine doubles its frequency, so time sums need more terms."""
        half_width = (window[1] - window[0]) / 2
        scaled_omega = max_omega * half_width
        return cls(
            window[0] + half_width,
            half_width,
            _terms_needed(scaled_omega),
            _terms_needed(2 * scaled_omega),
        )

    @property
    def n_sums(self) -> int:
        """Number of sums per curve. Their order is: polynomials, polynomials times reading, squared reading."""
        return self.time_terms + self.value_terms + 1


def _terms_needed(omega: float) -> int:
    """Return the series length for ``exp(i * omega * u)``, using the Bessel bound ``(omega / 2) ** k / k!`` on term k."""
    n_terms, bound = 1, 1.0
    while bound > 1e-16:
        bound *= omega / 2 / n_terms
        n_terms += 1
    return n_terms


class Curves(NamedTuple):
    """Curves represented as quadrature weights at fixed times. Axes: fitting problem, channel, time.

    For any function ``f`` that the basis represents, ``time_weights @ f(times)`` is its sum over a
    curve's samples, and ``value_weights @ f(times)`` is the same sum weighted by the readings.
    """

    times: np.ndarray
    time_weights: np.ndarray
    value_weights: np.ndarray
    square_sums: np.ndarray

    @classmethod
    def from_sums(
        cls, sums: np.ndarray, basis: TimeBasis, n_channels: int = 1
    ) -> "Curves":
        """Convert concatenated curve sums to weights at the Chebyshev nodes."""
        sums = sums.reshape(-1, n_channels, basis.n_sums)
        time_sums = sums[..., : basis.time_terms]
        value_sums = sums[..., basis.time_terms : -1]
        nodes = chebyshev.chebpts1(basis.time_terms)
        transform = chebyshev.chebvander(nodes, basis.time_terms - 1).T * (
            2 / basis.time_terms
        )
        transform[0] /= 2
        times = basis.centre - NOON + basis.half_width * nodes
        return cls(
            times,
            time_sums @ transform,
            value_sums @ transform[: basis.value_terms],
            sums[..., -1],
        )

    def take(self, indices: np.ndarray) -> "Curves":
        """Select a subset of the fitting problems."""
        return Curves(
            self.times,
            self.time_weights[indices],
            self.value_weights[indices],
            self.square_sums[indices],
        )


class CosineFit(NamedTuple):
    """Best-fit cosines: one frequency per problem, and one coefficient and squared error per channel."""

    omega: np.ndarray
    interior: np.ndarray
    coefficient: np.ndarray
    squared_error: np.ndarray

    def fields(self) -> tuple[np.ndarray, ...]:
        """Return the ``FIT_FIELDS`` of each problem's first channel. Values are NaN unless the fit is ``interior``."""
        coefficient = self.coefficient[:, 0]
        values = (
            np.abs(coefficient),
            self.omega,
            peak_time(coefficient, self.omega),
            self.squared_error[:, 0],
        )
        return self.interior, *np.where(self.interior, values, np.nan)


# Computes the optimal coefficients from the sample count, the sum of reading * exp(i * omega * t)
# and the sum of exp(2i * omega * t). Axes: fitting problem, channel, frequency.
Projection = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def own_phase(count: np.ndarray, signal: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Solve for coefficients with an independent amplitude and phase per channel.

    The two normal equations are solved by elimination, which stays accurate for very short curves.
    """
    cos_cos = (count + overlap.real) / 2
    cos_sin = overlap.imag / 2
    sin_sin = (count - overlap.real) / 2
    multiplier = cos_sin / cos_cos
    sin_coefficient = (signal.imag - multiplier * signal.real) / (
        sin_sin - multiplier * cos_sin
    )
    return signal.real / cos_cos - multiplier * sin_coefficient + 1j * sin_coefficient


def shared_phase(
    count: np.ndarray, signal: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Solve for coefficients with one phase shared by all channels of a problem.

    Starts from the single-channel phase that best fits all channels, then refines it with Newton steps.
    """

    def fit_scales(phasor: np.ndarray) -> np.ndarray:
        return (phasor.conj() * signal).real / _summed_products(
            phasor, phasor, count, overlap
        )

    def sum_channels(values: np.ndarray) -> np.ndarray:
        return values.sum(axis=1, keepdims=True)

    channel_coefficients = own_phase(count, signal, overlap)
    candidates = np.split(channel_coefficients, channel_coefficients.shape[1], axis=1)
    explained = np.hstack(
        [
            sum_channels(fit_scales(candidate) * (candidate.conj() * signal).real)
            for candidate in candidates
        ]
    )
    phasor = np.take_along_axis(
        channel_coefficients,
        np.nan_to_num(explained).argmax(axis=1, keepdims=True),
        axis=1,
    )
    for _ in range(MAX_ITERATIONS):
        scale, tangent = fit_scales(phasor), 1j * phasor
        cross_term = scale * _summed_products(tangent, phasor, count, overlap)
        residual = (tangent.conj() * signal).real - cross_term
        # Use the larger of the exact and Gauss-Newton curvatures, which is positive and limits the step size.
        correction = np.minimum(
            (residual - cross_term) ** 2, cross_term**2
        ) / _summed_products(phasor, phasor, count, overlap)
        phase_step = sum_channels(scale * residual) / sum_channels(
            scale**2 * _summed_products(tangent, tangent, count, overlap) - correction
        )
        phasor = phasor + phase_step.clip(-1, 1) * tangent
        if not (np.abs(phase_step) > TOLERANCE).any():
            break
    return np.where(
        np.abs(phase_step) > UNSETTLED_TURN, np.nan, fit_scales(phasor) * phasor
    )


def fit_cosines(
    curves: Curves, omega_range: tuple[float, float], project: Projection = own_phase
) -> CosineFit:
    """Fit the cosines that minimise squared error over the whole frequency range. No initial guess is needed.

    Every local minimum bracketed by a grid search is refined. The lowest is selected if it is measurably
    below both endpoints of the range; otherwise the better endpoint is returned and ``interior`` is false.
    """
    grid = np.linspace(
        *omega_range, math.ceil((omega_range[1] - omega_range[0]) / GRID_STEP) + 1
    )
    with np.errstate(all="ignore"):
        coefficient, errors, slope = _profile(curves, grid, project)
        endpoint_errors = errors[:, :, [0, -1]].sum(axis=1)
        omega = grid[[0, -1]][endpoint_errors.argmin(axis=1)]
        interior = np.zeros(len(endpoint_errors), dtype=bool)
        # A cosine fitted to tightly clustered samples can be far larger than the readings, amplifying rounding error.
        model_magnitude = (
            curves.time_weights.sum(axis=-1) * np.abs(coefficient).max(axis=-1) ** 2
        )
        best_error = endpoint_errors.min(axis=1) - RESOLUTION * np.maximum(
            curves.square_sums, model_magnitude
        ).sum(axis=1)

        problem_idx, grid_idx = np.nonzero((slope[:, :-1] < 0) & (slope[:, 1:] >= 0))
        candidate_curves = curves.take(problem_idx)
        candidate_omega = find_roots(
            lambda trial: _profile_at(candidate_curves, trial, project)[2],
            (grid[grid_idx], slope[problem_idx, grid_idx]),
            (grid[grid_idx + 1], slope[problem_idx, grid_idx + 1]),
        )
        candidate_error = _profile_at(candidate_curves, candidate_omega, project)[
            1
        ].sum(axis=1)
        np.minimum.at(best_error, problem_idx, candidate_error)
        omega[problem_idx[np.isnan(candidate_omega)]] = np.nan
        is_best = candidate_error == best_error[problem_idx]
        omega[problem_idx[is_best]], interior[problem_idx[is_best]] = (
            candidate_omega[is_best],
            True,
        )

        coefficient, errors, _ = _profile_at(curves, omega, project)
        return CosineFit(
            omega,
            interior,
            coefficient,
            np.where(errors > RESOLUTION * curves.square_sums, errors, 0),
        )


def peak_time(coefficient: np.ndarray, omega: np.ndarray) -> np.ndarray:
    """Return a cosine's phase: the time of the peak nearest to noon, as a fraction of the day."""
    return NOON + np.angle(coefficient) / omega


def _profile(
    curves: Curves, omega: np.ndarray, project: Projection
) -> tuple[np.ndarray, ...]:
    """Return the optimal coefficients, squared errors and derivative of the total error at each frequency."""
    wave = np.exp(1j * omega[..., None] * curves.times)
    signal, signal_slope = _sum_and_derivative(curves.value_weights, wave, curves.times)
    overlap, overlap_slope = _sum_and_derivative(
        curves.time_weights, wave * wave, 2 * curves.times
    )
    count = curves.time_weights.sum(axis=-1, keepdims=True)
    coefficient = project(count, signal, overlap)
    conjugate = coefficient.conj()
    explained = 2 * (conjugate * signal).real - _summed_products(
        coefficient, coefficient, count, overlap
    )
    slope = (conjugate * (conjugate * overlap_slope / 2 - 2 * signal_slope)).real.sum(
        axis=1
    )
    return coefficient, curves.square_sums[..., None] - explained, slope


def _sum_and_derivative(
    weights: np.ndarray, wave: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted sum over time of ``wave = exp(i * omega * times)`` and its derivative with respect to omega."""
    columns = wave.swapaxes(-1, -2)
    return weights @ columns, 1j * ((weights * times) @ columns)


def _summed_products(
    first: np.ndarray, second: np.ndarray, count: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Return the inner product of two cosines over a curve's samples, given their coefficients."""
    return (first.conj() * (count * second + overlap * second.conj())).real / 2


def _profile_at(
    curves: Curves, omega: np.ndarray, project: Projection
) -> tuple[np.ndarray, ...]:
    """Evaluate ``_profile`` at one frequency per problem."""
    return tuple(values[..., 0] for values in _profile(curves, omega[:, None], project))


def find_roots(
    func: Callable[[np.ndarray], np.ndarray],
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Find roots bracketed by points whose values have opposite signs (Pegasus method; Dowell and Jarratt, 1972)."""
    (endpoint, endpoint_value), (current, current_value) = left, right
    is_active = np.ones(len(current), dtype=bool)
    for _ in range(MAX_ITERATIONS):
        step = (
            np.nan_to_num(
                current_value * (current - endpoint) / (current_value - endpoint_value)
            )
            * is_active
        )
        trial = current - step
        is_active = np.abs(step) > TOLERANCE
        if not is_active.any():
            return trial
        value = func(trial)
        sign_changed = np.sign(value) != np.sign(current_value)
        endpoint_value = np.where(
            sign_changed,
            current_value,
            endpoint_value * (current_value / (current_value + value)),
        )
        endpoint = np.where(sign_changed, current, endpoint)
        current = trial
        current_value = value
    return np.where(is_active, np.nan, current)
