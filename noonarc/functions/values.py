"""Predicates for measured values. Spark orders NaN above every number, so upper bounds are used to exclude it."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from noonarc.layout import MISSING_SENTINEL
from noonarc.numerics.regression import CONSTANT_TOLERANCE


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < math.inf


def is_measured(reading_col: str) -> Column:
    """Check that a reading is finite and is not the data logger's missing-value sentinel."""
    return is_finite(reading_col) & (F.col(reading_col) != MISSING_SENTINEL)


def is_valid_variability(variability_col: str) -> Column:
    """Check that a variability value is finite and non-negative."""
    return (F.col(variability_col) >= 0) & (F.col(variability_col) < math.inf)


def has_variation(min_value: Column, max_value: Column) -> Column:
    """Check whether the minimum and maximum differ by more than floating-point noise."""
    return max_value - min_value > CONSTANT_TOLERANCE * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )
