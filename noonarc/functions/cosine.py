"""The daily model of diffuse irradiance: ``amplitude * cos(omega * (frac - phase))``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from noonarc.layout import NOON


def cosine_value() -> Column:
    """Evaluate the model at ``frac`` using the row's ``amplitude``, ``omega`` (radians per day) and ``phase``."""
    return F.col("amplitude") * F.cos(F.col("omega") * (F.col("frac") - F.col("phase")))


def normalize_phase(phase: Column, omega: Column) -> Column:
    """Return the equivalent phase closest to noon."""
    period = math.tau / omega
    return phase - period * F.rint((phase - NOON) / period)


def fit_error(squared_error: Column, count: Column) -> Column:
    """Return ``sqrt(sum of squared residuals) / count``. Unlike RMSE, this decreases as the sample count grows."""
    return F.when((squared_error <= 0) | (count <= 0), 0.0).otherwise(
        F.sqrt(squared_error) / count
    )
