"""Fit daily cosine curves to each channel's diffuse irradiance."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs
from noonarc.functions.clock import day_rank, slot_of_day
from noonarc.functions.cosine import fit_error
from noonarc.functions.udfs import batch_udf
from noonarc.layout import (
    CHANNEL_KEY,
    CHANNELS,
    CURVE_KEY,
    DAY_KEY,
    DIFFUSE,
    FIT_VALUES,
)
from noonarc.numerics.cosine import (
    FIT_FIELDS,
    Curves,
    CosineFit,
    fit_cosines,
    peak_time,
    shared_phase,
)
from noonarc.numerics.short_cosine import fit_short_cosines
from noonarc.operators.curve_sums import basis_for, unfittable_reason, summarise_curves
from noonarc.operators.screening import screen
from noonarc.operators.short_curves import (
    complete_local_sums,
    fit_local_sums,
    is_short,
    local_frame,
    compute_local_sums,
)
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import new_folder_path

STATUSES = ("ok", "too_few", "non_finite", "singular", "not_converged")
FIT_COLUMNS = [*CURVE_KEY, "n", "status", *FIT_VALUES]
SHARED_FIT_FIELDS = (
    "omega DOUBLE, phase DOUBLE, amplitudes ARRAY<DOUBLE>, squared_errors ARRAY<DOUBLE>"
)


def fit_daily_curves(diffuse: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Screen diffuse samples and fit a cosine per site, day and channel. Unfittable curves do not fail the job.

    The samples are scanned once and the fits are materialised. A second scan, for ``short_curves``, runs only if some
    curves span a few minutes or less. For streaming input, see ``streaming.curves``.

    Returns:
        The curve key, the sample count ``n``, and the columns added by ``with_cosines``.
    """
    screened = screen(diffuse, DIFFUSE, settings)
    return fit_summed_curves(
        summarise_curves(screened, basis_for(settings)), screened, settings
    ).select(FIT_COLUMNS)


def fit_summed_curves(
    sums: DataFrame,
    screened: DataFrame,
    settings: Settings = DEFAULTS,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit each row of curve sums and materialise the fits. Short curves are refitted from the ``screened`` samples.

    Returns:
        The ``FIT_COLUMNS``, the ``passthrough_cols`` of ``sums``, and each refitted curve's local sums in ``close_up``.
    """
    frame = F.when(unfittable_reason().isNull(), local_frame(settings)).alias("frame")
    fits = new_folder_path(
        with_cosines(sums, settings).select(*FIT_COLUMNS, *passthrough_cols, frame)
    )
    short_fits = fits.where(F.isnotnull("frame"))
    other_fits = (
        fits.where(F.isnull("frame"))
        .drop("frame")
        .withColumn("close_up", F.lit(None).cast("array<double>"))
    )
    if short_fits.isEmpty():
        return other_fits
    refitted = compute_local_sums(screened, short_fits).withColumn(
        "fit", fit_local_sums(F.array("close_up"), settings)
    )
    if passthrough_cols:
        refitted = refitted.join(
            short_fits.select(*CURVE_KEY, *passthrough_cols), CURVE_KEY
        )
    return other_fits.union(
        _with_fit_status(refitted, F.lit(None)).select(other_fits.columns)
    )


def with_cosines(sums: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the least-squares cosine fit to each row of curve sums.

    Adds ``status``, plus ``amplitude`` (positive), ``omega``, ``phase`` (nearest to noon) and ``fit_error``,
    which are null unless the status is ``ok``. The other statuses are ``too_few`` (not enough samples),
    ``non_finite`` (a NaN or infinite reading), ``singular`` (fewer than three distinct timestamps, or constant
    readings) and ``not_converged`` (the best frequency is on a bound of its range).
    """
    return _with_fit_status(
        sums.withColumn("fit", _fit_sums(settings)), unfittable_reason()
    )


def with_running_cosines(
    merged_sums: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``with_cosines`` columns to rows merged with ``curve_sum_merge_aggregates``.

    Short curves are fitted from their local sums in ``close_ups``. That column is replaced with a single
    ``close_up``, which is null once the curve is no longer short.
    """
    fit_exprs = {
        "fit": _fit_sums(settings),
        "closer": fit_local_sums(complete_local_sums(settings), settings),
    }
    best_fit = F.when(
        unfittable_reason().isNull(),
        F.coalesce(F.col("closer").dropFields("close_up"), "fit"),
    )
    fitted = merged_sums.withColumns(fit_exprs).withColumns(
        {"fit": best_fit, "close_up": F.col("closer.close_up")}
    )
    return _with_fit_status(fitted.drop("closer", "close_ups"), unfittable_reason())


def _fit_sums(settings: Settings) -> Column:
    """Return the ``FIT_FIELDS`` for a row of curve sums, or null if it cannot be fitted."""
    basis = basis_for(settings)
    omega_range = settings.omega_range

    @batch_udf(FIT_FIELDS)
    def fit_cosine_udf(curve_sums: np.ndarray) -> tuple:
        return fit_cosines(Curves.from_sums(curve_sums, basis), omega_range).fields()

    return fit_cosine_udf(F.when(unfittable_reason().isNull(), F.col("sums")))


def _with_fit_status(fitted: DataFrame, failure_reason: Column) -> DataFrame:
    """Replace the ``fit`` struct with ``status`` and the ``FIT_VALUES`` columns."""
    convergence_status = F.when(F.col("fit.interior"), "ok").otherwise("not_converged")
    error = fit_error(F.col("fit.squared_error"), F.col("n")).alias("fit_error")
    status = F.coalesce(failure_reason, convergence_status).alias("status")
    return fitted.select(
        "*", status, "fit.amplitude", "fit.omega", "fit.phase", error
    ).drop("fit")


def filter_fitted_curves(fits: DataFrame) -> DataFrame:
    """Return only the successfully fitted curves."""
    return fits.where(F.col("status") == "ok")


def to_negative_amplitude(fits: DataFrame) -> DataFrame:
    """Convert fits to the equivalent form used by older archives: negative amplitude, phase half a period earlier."""
    return fits.withColumns(
        {
            "amplitude": -F.col("amplitude"),
            "phase": F.col("phase") - math.pi / F.col("omega"),
        }
    )


def fit_shared_shapes(diffuse: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Jointly fit each day's channels, with per-channel amplitudes and a shared frequency and phase.

    Only days on which every channel can be fitted individually are included. Each day's amplitudes have a
    positive sum. A day whose samples span only minutes is fitted from its channels' local sums.
    """
    basis = basis_for(settings)
    omega_range = settings.omega_range

    @batch_udf(SHARED_FIT_FIELDS)
    def fit_shared_cosine_udf(day_sums: np.ndarray) -> tuple:
        return _shared_fields(
            fit_cosines(
                Curves.from_sums(day_sums, basis, len(CHANNELS)),
                omega_range,
                shared_phase,
            )
        )

    @batch_udf(SHARED_FIT_FIELDS)
    def fit_short_shared_cosine_udf(local_sums: np.ndarray) -> tuple:
        return _shared_fields(fit_short_cosines(local_sums, omega_range, len(CHANNELS)))

    screened = screen(diffuse, DIFFUSE, settings).where(
        F.col("channel").isin(*CHANNELS)
    )
    fits = fit_summed_curves(
        summarise_curves(screened, basis),
        screened,
        settings,
        ["first_frac", "last_frac", "sums"],
    )
    fit_exprs = {
        "long_fit": fit_shared_cosine_udf(
            F.when(~is_short(settings), F.col("curves.sums"))
        ),
        "short_fit": fit_short_shared_cosine_udf(
            F.when(is_short(settings), F.col("curves.close_up"))
        ),
    }
    return (
        filter_fitted_curves(fits)
        .groupBy(DAY_KEY)
        .agg(
            collect_sorted_structs("channel", "n", "sums", "close_up").alias("curves"),
            F.min("first_frac").alias("first_frac"),
            F.max("last_frac").alias("last_frac"),
        )
        .where(F.size("curves") == len(CHANNELS))
        .withColumns(fit_exprs)
        .withColumn("fit", F.coalesce(*fit_exprs))
        .select(
            *DAY_KEY,
            "fit.omega",
            "fit.phase",
            F.inline(
                F.arrays_zip(
                    "curves.channel", "curves.n", "fit.amplitudes", "fit.squared_errors"
                )
            ).alias("channel", "n", "amplitude", "squared_error"),
        )
        .withColumn("fit_error", fit_error(F.col("squared_error"), F.col("n")))
        .select(*CURVE_KEY, "n", *FIT_VALUES)
    )


def _shared_fields(fit: CosineFit) -> tuple[np.ndarray, ...]:
    coefficient_sum = fit.coefficient.sum(axis=1)
    amplitudes = (
        fit.coefficient * np.exp(-1j * np.angle(coefficient_sum))[:, None]
    ).real
    return (
        fit.omega,
        peak_time(coefficient_sum, fit.omega),
        amplitudes,
        fit.squared_error,
    )


def collect_curves(screened: DataFrame) -> DataFrame:
    """Collect each curve into the parallel arrays ``fracs`` and ``readings``, sorted by time, then reading.

    Each curve becomes a single row, so it must fit in a task's memory. The daily fits do not use this function.
    """
    return (
        screened.groupBy(CURVE_KEY)
        .agg(collect_sorted_structs("frac", "diffuse").alias("points"))
        .select(
            *CURVE_KEY,
            F.col("points.frac").alias("fracs"),
            F.col("points.diffuse").alias("readings"),
        )
    )


def collect_ranked_curves(screened: DataFrame) -> DataFrame:
    """Run ``collect_curves`` and add ``day_rank``, which numbers each channel's days from 1.

    Ranks are computed on the keys alone to avoid shuffling a high-volume site's arrays into one partition.
    """
    ranks = (
        screened.select(CURVE_KEY)
        .distinct()
        .withColumn("day_rank", day_rank(CHANNEL_KEY))
    )
    return (
        collect_curves(screened)
        .join(ranks.hint("shuffle_hash"), CURVE_KEY)
        .select(
            *CHANNEL_KEY,
            "day_no",
            "day_rank",
            F.size("fracs").cast("long").alias("n"),
            "fracs",
            "readings",
        )
    )


def split_curves(
    screened: DataFrame, slices_per_day: int, max_samples: int
) -> DataFrame:
    """Return the ``collect_curves`` arrays split by ``time_slice``, then into parts of at most ``max_samples``.

    Duplicate samples are counted before sorting, so the limit holds even if a stalled clock repeats a timestamp.
    """
    slice_key = [*CHANNEL_KEY, "day_no", "time_slice"]
    slice_window = Window.partitionBy(slice_key).orderBy("frac", "diffuse")
    start = F.col("stop") - F.col("count")
    stop = F.col("stop")
    part_start = F.col("part") * max_samples
    n_copies = F.least(stop, part_start + max_samples) - F.greatest(start, part_start)
    expanded_points = F.flatten(
        F.transform("points", lambda point: F.array_repeat(point, point.copies))
    )
    return (
        screened.withColumn("time_slice", slot_of_day(slices_per_day))
        .groupBy(*slice_key, "frac", "diffuse")
        .count()
        .withColumn("stop", F.sum("count").over(slice_window))
        .withColumn(
            "part",
            F.explode(
                F.sequence(
                    F.floor(start / max_samples), F.floor((stop - 1) / max_samples)
                )
            ),
        )
        .withColumn("copies", n_copies.cast("int"))
        .groupBy(*slice_key, "part")
        .agg(
            F.sum("copies").alias("n"),
            collect_sorted_structs("frac", "diffuse", "copies").alias("points"),
        )
        .withColumn("points", expanded_points)
        .select(
            *slice_key,
            "part",
            "n",
            F.col("points.frac").alias("fracs"),
            F.col("points.diffuse").alias("readings"),
        )
    )
