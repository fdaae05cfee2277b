"""Daily cosine fits that are robust to spikes and stuck readings.

The Huber loss has no fixed-size sufficient statistics, so every step rescans the samples. A curve of bounded
length is fitted within one task. A longer one is split into chunks that stay distributed across the cluster, and
each step aggregates their partial sums. Both paths run the same descents on all samples; see ``numerics.huber``.
"""

from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs
from noonarc.functions.cosine import normalize_phase
from noonarc.functions.udfs import batch_udf
from noonarc.layout import CURVE_KEY, DIFFUSE
from noonarc.numerics import huber
from noonarc.operators.curve_sums import basis_for, summarise_curves
from noonarc.operators.curves import (
    fit_summed_curves,
    filter_fitted_curves,
    collect_curves,
)
from noonarc.operators.joins import join_lookup, get_shuffle_partitions
from noonarc.operators.medians import clamp_to_median_bounds
from noonarc.operators.screening import screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import cached, new_folder_path

# The Huber outlier threshold is this fraction of the curve's median absolute reading, but at least MIN_DELTA.
DELTA_SHARE = 0.01
MIN_DELTA = 0.01

MAX_COLLECTED_SAMPLES = (
    100_000  # About three times what a logger records around mid-day at 1 Hz.
)
STEPS_PER_CHECKPOINT = 6
CHUNK_KEY = [*CURVE_KEY, "chunk"]
RESULT_FIELDS = "best ARRAY<DOUBLE>, loss DOUBLE, converged BOOLEAN"


def fit_robust_curves(
    diffuse: DataFrame,
    settings: Settings = DEFAULTS,
    max_gathered: int = MAX_COLLECTED_SAMPLES,
    max_steps: int = huber.MAX_STEPS,
) -> DataFrame:
    """Refit every curve that has a least-squares fit, using the Huber loss on the same samples.

    Args:
        max_gathered: Approximate limit on samples collected into one row. Affects the query plan, not the optimisation.

    Returns:
        The curve's key, ``n``, ``amplitude``, ``omega``, ``phase``, the total ``loss``, and ``converged``, which is
        false if a descent was still improving after ``max_steps``. In that case the best fit so far is returned.
    """
    samples = screen(diffuse, DIFFUSE, settings).select(*CURVE_KEY, "frac", "diffuse")
    fits = new_folder_path(_least_squares_cosines(samples, settings))
    initial_fits = filter_fitted_curves(fits).drop("status")

    is_long = F.col("n") > max_gathered
    if fits.where(is_long).isEmpty():
        robust_fits = _fit_short_curves(
            samples, initial_fits, settings.omega_range, max_steps
        )
    else:
        short_samples = join_lookup(
            samples, fits.where(is_long).select(CURVE_KEY), CURVE_KEY, "left_anti"
        )
        robust_fits = _fit_short_curves(
            short_samples, initial_fits, settings.omega_range, max_steps
        ).unionByName(
            _fit_long_curves(
                samples,
                initial_fits.where(is_long),
                settings.omega_range,
                max_steps,
                max_gathered,
            )
        )

    omega = F.sqrt(F.col("best")[2])
    cos_coef = F.col("best")[0]
    sin_coef = F.col("best")[1] / omega
    return robust_fits.select(
        *CURVE_KEY,
        "n",
        F.hypot(cos_coef, sin_coef).alias("amplitude"),
        omega.alias("omega"),
        normalize_phase(
            F.col("middle") + F.atan2(sin_coef, cos_coef) / omega, omega
        ).alias("phase"),
        "loss",
        "converged",
    )


def _least_squares_cosines(samples: DataFrame, settings: Settings) -> DataFrame:
    """Return each curve's time midpoint (``middle``) and least-squares fit, in the parameterisation ``huber`` uses."""
    midpoint = (F.col("first_frac") + F.col("last_frac")) / 2
    amplitude = F.col("amplitude")
    omega = F.col("omega")
    phase_angle = omega * (F.col("phase") - midpoint)
    params = F.array(
        amplitude * F.cos(phase_angle),
        amplitude * F.sin(phase_angle) * omega,
        omega * omega,
    )
    sums = summarise_curves(samples, basis_for(settings))
    fits = fit_summed_curves(sums, samples, settings, ["first_frac", "last_frac"])
    return fits.select(
        *CURVE_KEY, "n", "status", midpoint.alias("middle"), params.alias("plain")
    )


def _huber_delta(median_abs: Column) -> Column:
    return F.greatest(DELTA_SHARE * median_abs, F.lit(MIN_DELTA))


def _fit_short_curves(
    samples: DataFrame,
    initial_fits: DataFrame,
    omega_range: tuple[float, float],
    max_steps: int,
) -> DataFrame:
    """Fit curves of bounded length, each within one task."""

    @batch_udf(RESULT_FIELDS)
    def fit_cosines(*columns: np.ndarray) -> tuple:
        initial_params, fracs, readings, lengths, midpoints, deltas = columns
        points = huber.Points(
            fracs - midpoints.repeat(lengths),
            readings,
            np.ones(len(fracs)),
            lengths,
            deltas,
        )
        return huber.fit_huber(
            points, initial_params.reshape(-1, 3), omega_range, max_steps
        )

    median_abs = F.expr(
        "(sizes[(size(sizes) - 1) div 2] + sizes[size(sizes) div 2]) / 2"
    )
    return (
        collect_curves(samples)
        .join(initial_fits.hint("shuffle_hash"), CURVE_KEY)
        .withColumn(
            "sizes",
            F.sort_array(F.transform("readings", lambda reading: F.abs(reading))),
        )
        .withColumn(
            "fit",
            fit_cosines(
                "plain",
                "fracs",
                "readings",
                F.size("fracs"),
                "middle",
                _huber_delta(median_abs),
            ),
        )
        .select(*CURVE_KEY, "n", "middle", "fit.*")
    )


def _fit_long_curves(
    samples: DataFrame,
    initial_fits: DataFrame,
    omega_range: tuple[float, float],
    max_steps: int,
    max_gathered: int,
) -> DataFrame:
    """Fit curves of any length. Each pass over the chunks advances all descents of all curves by one step."""

    @batch_udf("state ARRAY<DOUBLE>")
    def init_state(initial_params: np.ndarray) -> list:
        return [
            huber.init_descents(initial_params.reshape(-1, 3), omega_range).pack(
                len(initial_params) // 3
            )
        ]

    initial_fits = initial_fits.withColumn(
        "n_chunks", F.ceil(F.col("n") / max_gathered)
    )
    samples = join_lookup(
        samples, initial_fits.select(*CURVE_KEY, "n_chunks"), CURVE_KEY
    )
    deltas = (
        clamp_to_median_bounds(
            samples.withColumn("reading_size", F.abs("diffuse")),
            CURVE_KEY,
            "reading_size",
        )
        .groupBy(CURVE_KEY)
        .agg(_huber_delta(F.median("reading_size")).alias("delta"))
    )
    active = initial_fits.join(deltas, CURVE_KEY).withColumn(
        "state", init_state("plain")["state"]
    )
    converged = []
    with cached(_split_into_chunks(samples)) as chunks:
        for steps_left in range(max_steps, 0, -STEPS_PER_CHECKPOINT):
            for _ in range(min(steps_left, STEPS_PER_CHECKPOINT)):
                active = _advance_searches(chunks, active, omega_range)
            checkpoint = new_folder_path(active)
            converged.append(checkpoint.where("converged"))
            active = checkpoint.where("NOT converged")
            if active.isEmpty():
                break
    return reduce(DataFrame.union, converged, active).select(
        *CURVE_KEY, "n", "middle", "best", "loss", "converged"
    )


def _split_into_chunks(samples: DataFrame) -> DataFrame:
    """Hash-partition each curve's distinct points and their counts into ``n_chunks`` rows."""
    chunk = F.pmod(F.xxhash64("frac", "diffuse"), "n_chunks").alias("chunk")
    points = samples.groupBy(*CURVE_KEY, chunk, "frac", "diffuse").count()
    return (
        points.repartition(get_shuffle_partitions(samples), *CHUNK_KEY)
        .groupBy(CHUNK_KEY)
        .agg(collect_sorted_structs("frac", "diffuse", "count").alias("points"))
        .selectExpr(
            *CHUNK_KEY,
            "points.frac AS fracs",
            "points.diffuse AS readings",
            "points.count AS counts",
        )
    )


def _advance_searches(
    chunks: DataFrame, searches: DataFrame, omega_range: tuple[float, float]
) -> DataFrame:
    """Advance every search by one step. Only search state and partial sums are shuffled, never the chunks."""

    @batch_udf("sums ARRAY<DOUBLE>")
    def compute_chunk_sums(*columns: np.ndarray) -> list:
        packed_state, fracs, readings, counts, lengths, midpoints, deltas = columns
        points = huber.Points(
            fracs - midpoints.repeat(lengths), readings, counts, lengths, deltas
        )
        return [
            huber.trial_sums(points, huber.Descent.unpack(packed_state)).reshape(
                len(lengths), -1
            )
        ]

    @batch_udf(f"state ARRAY<DOUBLE>, {RESULT_FIELDS}")
    def update_state(
        packed_state: np.ndarray, sums: np.ndarray, sample_counts: np.ndarray
    ) -> tuple:
        state = huber.Descent.unpack(packed_state)
        huber.advance_descents(state, sums.reshape(-1, huber.N_SUMS), omega_range)
        return state.pack(len(sample_counts)), *state.outcome(len(sample_counts))

    curve_cols = [*CURVE_KEY, "n", "middle", "delta", "n_chunks"]
    chunk_states = searches.select(
        *curve_cols,
        "state",
        F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk"),
    )
    sums = compute_chunk_sums(
        "state", "fracs", "readings", "counts", F.size("fracs"), "middle", "delta"
    )["sums"]
    # Overflowed sums are returned as nulls. Replace them with NaN so that the trial counts as a failure.
    sums_vector = array_to_vector(
        F.transform("sums", lambda value: F.nvl(value, F.lit(np.nan)))
    )
    return (
        chunks.join(chunk_states.hint("shuffle_hash"), CHUNK_KEY)
        .select(*curve_cols, "state", sums.alias("sums"))
        .groupBy(curve_cols)
        .agg(
            F.first("state").alias("state"),
            vector_to_array(Summarizer.sum(sums_vector)).alias("sums"),
        )
        .select(*curve_cols, update_state("state", "sums", "n").alias("stepped"))
        .select(*curve_cols, "stepped.*")
    )
