"""Aggregate each curve's samples into one fixed-size row of sufficient statistics for the cosine fit.

Every column is a sum, min, max or bitwise OR. Spark can therefore partially aggregate them before the
shuffle, no task has to buffer a curve's samples, and sums of late-arriving samples merge into stored ones.
See ``numerics.cosine`` for why these sums are sufficient for the fit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import reduce_arrays
from noonarc.functions.values import is_finite
from noonarc.layout import CURVE_KEY
from noonarc.numerics.cosine import TimeBasis
from noonarc.settings import Settings

MIN_CURVE_SAMPLES = 3  # One per cosine parameter.
CURVE_SUMS_SCHEMA = (
    "n BIGINT, first_frac DOUBLE, last_frac DOUBLE, least DOUBLE, greatest DOUBLE, "
    "sums ARRAY<DOUBLE>, instant_bits ARRAY<BIGINT>"
)

# A 256-bit Bloom filter of a curve's timestamps. It only needs to detect a timestamp other than the
# first and last; a distinct count would require shuffling all samples. It never reports a third
# timestamp that does not exist, and misses a single third timestamp with probability 1e-16.
_INSTANT_HASH_EXPRS = (
    "xxhash64({0})",
    "~xxhash64({0})",
    "xxhash64(1, {0})",
    "~xxhash64(1, {0})",
)


def basis_for(settings: Settings) -> TimeBasis:
    """Return the polynomial basis that covers the configured fit window and frequency range."""
    return TimeBasis.covering(settings.fit_window, settings.omega_range[1])


def summarise_curves(
    screened: DataFrame, basis: TimeBasis, keys: Sequence[str] = CURVE_KEY
) -> DataFrame:
    """Aggregate screened diffuse samples by ``keys`` into the columns of ``CURVE_SUMS_SCHEMA``."""
    sum_exprs = [
        "double(count(*))",
        *(f"sum(t{k})" for k in range(1, basis.time_terms)),
        "sum(diffuse)",
        *(f"sum(diffuse * t{k})" for k in range(1, basis.value_terms)),
        "sum(diffuse * diffuse)",
    ]
    bloom_exprs = [
        f"bit_or({hash_expr.format('frac')})" for hash_expr in _INSTANT_HASH_EXPRS
    ]
    return (
        _with_polynomials(screened, basis)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.min("frac").alias("first_frac"),
            F.max("frac").alias("last_frac"),
            F.min("diffuse").alias("least"),
            F.max("diffuse").alias("greatest"),
            F.expr(f"array({', '.join(sum_exprs)})").alias("sums"),
            F.expr(f"array({', '.join(bloom_exprs)})").alias("instant_bits"),
        )
    )


def curve_sum_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge a few ``summarise_curves`` rows and collect their local sums as ``close_ups``."""
    return [
        F.sum("n").alias("n"),
        F.min("first_frac").alias("first_frac"),
        F.max("last_frac").alias("last_frac"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        reduce_arrays("sums", lambda a, b: a + b).alias("sums"),
        reduce_arrays("instant_bits", lambda a, b: a.bitwiseOR(b)).alias(
            "instant_bits"
        ),
        F.collect_list("close_up").alias("close_ups"),
    ]


def unfittable_reason() -> Column:
    """Return the reason a cosine cannot be fitted to a row of sums, or null if it can."""
    endpoint_bits = [
        f"{hash_expr.format('first_frac')} | {hash_expr.format('last_frac')}"
        for hash_expr in _INSTANT_HASH_EXPRS
    ]
    has_only_endpoints = F.expr(f"instant_bits = array({', '.join(endpoint_bits)})")
    return (
        F.when(F.col("n") < MIN_CURVE_SAMPLES, "too_few")
        .when(~is_finite("least") | ~is_finite("greatest"), "non_finite")
        .when(has_only_endpoints | (F.col("least") == F.col("greatest")), "singular")
    )


def _with_polynomials(samples: DataFrame, basis: TimeBasis) -> DataFrame:
    """Add the Chebyshev polynomials of ``frac`` as ``t1``, ``t2``, etc., each from one product of lower-degree terms."""
    samples = samples.withColumn(
        "t1", (F.col("frac") - basis.centre) * (1 / basis.half_width)
    )
    current_degree = 1
    while current_degree < basis.time_terms - 1:
        degrees = range(
            current_degree + 1, min(2 * current_degree + 1, basis.time_terms)
        )
        samples = samples.selectExpr(
            "*",
            *(
                f"2 * t{k // 2} * t{(k + 1) // 2} - {'t1' if k % 2 else 1} AS t{k}"
                for k in degrees
            ),
        )
        current_degree = degrees[-1]
    return samples
