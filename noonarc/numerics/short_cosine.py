"""Least-squares cosine fitting for curves that span only seconds or minutes.

Such a curve is nearly linear. Its frequency shows only in a curvature that is lost to rounding in sums over the whole
day's window. Time is therefore scaled to [-1, 1] over the curve's own span, and readings are centred on its own level.
In this local frame a cosine is a short Taylor series, and each term retains its precision.

A curve's *local sums* are one numeric row: the frame (level, midpoint and half span), followed by the sums within it.
Converting them to a wider frame is a binomial expansion whose weights add up to at most 1, so it does not amplify
rounding error. The local sums of a curve's parts can therefore be merged without the raw samples.
"""

import math
from typing import NamedTuple

import numpy as np

from noonarc.layout import NOON
from noonarc.numerics.cosine import RESOLUTION, CosineFit, find_roots, shared_phase

MAX_PHASE_OFFSET = 0.1  # Maximum phase change over half a short curve's span at the highest frequency, in radians.
VALUE_TERMS = 10  # Enough for machine precision at that phase offset.
TIME_TERMS = 2 * VALUE_TERMS - 1
FRAME_SIZE = 3
LOCAL_SUMS_SIZE = FRAME_SIZE + TIME_TERMS + VALUE_TERMS + 1

_POWERS = np.arange(VALUE_TERMS)
# The Taylor series of cos(r * u) and of sin(r * u) / r. Term k has the additional factor (r * r) ** (k // 2).
_TAYLOR_COEFFICIENTS = np.array(
    [
        [(k % 2 == odd) * (-1) ** (k // 2) / math.factorial(k) for k in _POWERS]
        for odd in (0, 1)
    ]
)
_BINOMIALS = np.array(
    [[math.comb(k, j) for j in range(TIME_TERMS)] for k in range(TIME_TERMS)]
)


class ShortCurves(NamedTuple):
    """Unpacked local sums. For a fit, the leading axes are the fitting problem and the channel within it.

    Attributes:
        powers: The sum of each power of the scaled time.
        products: For each power, the sum of its product with the reading centred on ``level``.
        squares: The sum of squares of the centred readings.
    """

    level: np.ndarray
    middle: np.ndarray
    half_span: np.ndarray
    powers: np.ndarray
    products: np.ndarray
    squares: np.ndarray

    @classmethod
    def unpack(cls, local_sums: np.ndarray) -> "ShortCurves":
        """Unpack local sums stored along the last axis."""
        frame, powers, products, squares = np.split(
            local_sums, np.cumsum([FRAME_SIZE, TIME_TERMS, VALUE_TERMS]), -1
        )
        return cls(*np.moveaxis(frame, -1, 0), powers, products, squares[..., 0])

    def reframed(
        self, level: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> "ShortCurves":
        """Convert the sums to a new level and time span. The new span must contain the current one."""
        middle, half_span = (
            np.broadcast_to(value, level.shape)
            for value in ((start + end) / 2, (end - start) / 2)
        )
        unit = np.where(half_span > 0, half_span, 1)
        degrees = np.arange(TIME_TERMS)
        shifts, scales = (
            (length / unit)[..., None] ** degrees
            for length in (self.middle - middle, self.half_span)
        )
        expansion = (
            _BINOMIALS
            * shifts[..., (degrees[:, None] - degrees).clip(0)]
            * scales[..., None, :]
        )

        level_offset = self.level - level
        powers = np.vecdot(expansion, self.powers[..., None, :])
        products = np.vecdot(
            expansion[..., :VALUE_TERMS, :VALUE_TERMS], self.products[..., None, :]
        )
        products += level_offset[..., None] * powers[..., :VALUE_TERMS]
        squares = self.squares + level_offset * (
            self.products[..., 0] + products[..., 0]
        )
        return ShortCurves(level, middle, half_span, powers, products, squares)


def merge_local_sums(local_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge partial local sums into one row per curve. A curve's parts must be contiguous, with at least one each."""
    parts = ShortCurves.unpack(local_sums.reshape(-1, LOCAL_SUMS_SIZE))
    starts = counts.cumsum() - counts
    with np.errstate(all="ignore"):
        weights = parts.powers[:, 0]
        frame = (
            np.add.reduceat(weights * parts.level, starts)
            / np.add.reduceat(weights, starts),
            np.minimum.reduceat(parts.middle - parts.half_span, starts),
            np.maximum.reduceat(parts.middle + parts.half_span, starts),
        )
        reframed = np.column_stack(
            parts.reframed(*(value.repeat(counts) for value in frame))
        )
        return np.hstack(
            [
                reframed[starts, :FRAME_SIZE],
                np.add.reduceat(reframed[:, FRAME_SIZE:], starts),
            ]
        )


def fit_short_cosines(
    local_sums: np.ndarray, omega_range: tuple[float, float], n_channels: int = 1
) -> CosineFit:
    """Fit like ``fit_cosines``. The error is nearly quadratic in the squared frequency, so it has at most one minimum.

    Args:
        n_channels: The number of consecutive rows that share a frequency and phase. Their combined span must be short.
    """
    curves = ShortCurves.unpack(local_sums.reshape(-1, n_channels, LOCAL_SUMS_SIZE))
    low, high = (np.full(len(curves.level), float(bound)) for bound in omega_range)
    with np.errstate(all="ignore"):
        if n_channels > 1:
            starts = curves.middle - curves.half_span
            ends = curves.middle + curves.half_span
            curves = curves.reframed(
                curves.level,
                starts.min(axis=1, keepdims=True),
                ends.max(axis=1, keepdims=True),
            )
        (*_, low_grad, low_noise), (*_, high_grad, high_noise) = _fit_at_frequency(
            curves, low
        ), _fit_at_frequency(curves, high)
        interior = (low_grad < -low_noise) & (high_grad > high_noise)
        bracketed_curves = ShortCurves(*(field[interior] for field in curves))
        omega = np.where(high_grad < 0, high, low)
        bracket = (low[interior], low_grad[interior]), (
            high[interior],
            high_grad[interior],
        )
        omega[interior] = find_roots(
            lambda trial: _fit_at_frequency(bracketed_curves, trial)[2], *bracket
        )
        coefficient, error, *_ = _fit_at_frequency(curves, omega)
        error = np.where(error > RESOLUTION * curves.squares, error, 0)
    return CosineFit(
        omega, interior & np.isfinite(coefficient).all(axis=1), coefficient, error
    )


def _fit_at_frequency(curves: ShortCurves, omega: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit at a fixed ``omega``; return the coefficients, squared errors, total error gradient and its noise floor."""

    def apply_gram(series: np.ndarray) -> np.ndarray:
        return np.vecdot(gram, series[..., None, :])

    gram = curves.powers[..., _POWERS[:, None] + _POWERS]
    local_omega = omega[:, None] * curves.half_span
    order = _POWERS // 2
    cos, sin = _TAYLOR_COEFFICIENTS[:, None, None] * local_omega[..., None] ** (
        2 * order
    )
    d_cos, d_sin = (
        _TAYLOR_COEFFICIENTS[:, None, None]
        * order
        * local_omega[..., None] ** (2 * order - 2).clip(0)
    )

    curvature_terms = curves.level[..., None] * cos * (_POWERS > 0)
    rhs = curves.products - apply_gram(curvature_terms)
    cos_cos = np.vecdot(cos, apply_gram(cos))
    cos_sin = np.vecdot(cos, apply_gram(sin))
    sin_sin = np.vecdot(sin, apply_gram(sin))
    projection = cos_sin / cos_cos
    sin_coef = (np.vecdot(sin, rhs) - projection * np.vecdot(cos, rhs)) / (
        sin_sin - projection * cos_sin
    )
    offset = np.vecdot(cos, rhs) / cos_cos - projection * sin_coef
    if curves.level.shape[1] > 1:
        signal = (curves.level + offset) * (cos_cos + 1j * cos_sin) + sin_coef * (
            cos_sin + 1j * sin_sin
        )
        shared = shared_phase(
            cos_cos + sin_sin, signal, cos_cos - sin_sin + 2j * cos_sin
        )
        offset = shared.real - curves.level
        sin_coef = shared.imag

    model = curvature_terms + offset[..., None] * cos + sin_coef[..., None] * sin
    cos_coef = curves.level + offset
    residuals = curves.products - apply_gram(model)
    d_model = cos_coef[..., None] * d_cos + sin_coef[..., None] * d_sin
    noise = RESOLUTION * np.sqrt(
        curves.squares * np.vecdot(d_model, apply_gram(d_model))
    )
    coefficient = (cos_coef + 1j * sin_coef / local_omega) * np.exp(
        1j * omega[:, None] * (curves.middle - NOON)
    )
    error = curves.squares - np.vecdot(model, curves.products + residuals)
    return (
        coefficient,
        error,
        -np.vecdot(d_model, residuals).sum(axis=1),
        noise.sum(axis=1),
    )
