"""Second-pass aggregation and fitting for curves that span only seconds or minutes.

The first-pass sums give the samples' time span. If it is short, the samples are aggregated again over just that span
into fixed-size local sums, stored in ``close_up`` (see ``numerics.short_cosine``). Every subset of a short curve is also
short, so a store that saves the local sums of each short batch can fit the whole curve without retaining any samples.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import total
from noonarc.functions.udfs import batch_udf
from noonarc.functions.values import is_finite
from noonarc.layout import CURVE_KEY
from noonarc.numerics import short_cosine
from noonarc.numerics.cosine import FIT_FIELDS
from noonarc.operators.joins import join_lookup
from noonarc.settings import Settings
from noonarc.sources.tables import prune_to_days


def is_short(settings: Settings) -> Column:
    """Check whether the span from ``first_frac`` to ``last_frac`` is too short to fit from full-window sums."""
    return _half_span() * settings.omega_range[1] <= short_cosine.MAX_PHASE_OFFSET


def local_frame(settings: Settings) -> Column:
    """Return ``level``, ``middle`` and ``half_span`` for a row of curve sums, or null unless it is short and finite."""
    frame = F.struct(
        (F.col("least") / 2 + F.col("greatest") / 2).alias("level"),
        (F.col("first_frac") + _half_span()).alias("middle"),
        _half_span().alias("half_span"),
    )
    return F.when(
        is_short(settings) & is_finite("least") & is_finite("greatest"), frame
    )


def compute_local_sums(
    screened: DataFrame, frames: DataFrame, keys: Sequence[str] = CURVE_KEY
) -> DataFrame:
    """Return the keys, ``n`` and local sums (``close_up``) for each row with a non-null ``frame``.

    The scan is pruned to the days of those rows, and samples are partially aggregated before the shuffle.
    """
    frames = frames.where(F.isnotnull("frame")).select(*keys, "frame")
    element_exprs = [
        "level, middle, half_span",
        *(f"sum(pow(time, {k}))" for k in range(short_cosine.TIME_TERMS)),
        *(f"sum(excess * pow(time, {k}))" for k in range(short_cosine.VALUE_TERMS)),
        "sum(excess * excess)",
    ]
    return (
        join_lookup(prune_to_days(screened, frames), frames, list(keys))
        .select(*keys, "frac", "diffuse", "frame.*")
        .selectExpr(
            "*",
            "nvl(try_divide(frac - middle, half_span), 0) AS time",
            "diffuse - level AS excess",
        )
        .groupBy(*keys, "level", "middle", "half_span")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"array({', '.join(element_exprs)})").alias("close_up"),
        )
        .select(*keys, "n", "close_up")
    )


def complete_local_sums(settings: Settings) -> Column:
    """Return a merged row's ``close_ups`` if the curve is still short and they cover all its samples, otherwise null."""
    n_covered = total(
        F.transform("close_ups", lambda sums: sums[short_cosine.FRAME_SIZE])
    )
    return F.when(is_short(settings) & (n_covered == F.col("n")), F.col("close_ups"))


def fit_local_sums(partial_sums: Column, settings: Settings) -> Column:
    """Fit a curve from an array of its partial local sums, returning the ``FIT_FIELDS`` and the merged ``close_up``."""
    omega_range = settings.omega_range

    @batch_udf(f"{FIT_FIELDS}, close_up ARRAY<DOUBLE>")
    def merge_and_fit(local_sums: np.ndarray, counts: np.ndarray) -> tuple:
        merged = short_cosine.merge_local_sums(local_sums, counts)
        return *short_cosine.fit_short_cosines(merged, omega_range).fields(), merged

    return merge_and_fit(partial_sums, F.array_size(partial_sums))


def _half_span() -> Column:
    return (F.col("last_frac") - F.col("first_frac")) / 2
