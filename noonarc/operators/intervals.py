"""Bootstrap confidence intervals for the daily amplitudes, computed with one scan and one shuffle.

A task shuffles a curve's raw samples if they are smaller than the sums of all replicates, and pre-aggregates them
otherwise. This avoids inflating the data at low sampling rates and shuffling raw samples at high ones.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from noonarc.functions.udfs import as_vector, split_rows
from noonarc.layout import CURVE_KEY, DIFFUSE
from noonarc.numerics import bootstrap
from noonarc.operators.curve_sums import MIN_CURVE_SAMPLES, basis_for
from noonarc.operators.screening import screen
from noonarc.settings import DEFAULTS, Settings

MIN_INSTANTS = 10  # Fewer distinct timestamps leave too little data to resample.
CURVES_PER_STEP = 64
_KEY_FIELDS = "site_id BIGINT, day_no BIGINT, channel INT, n BIGINT"
PART_SCHEMA = (
    f"{_KEY_FIELDS}, instants ARRAY<DOUBLE>, samples ARRAY<DOUBLE>, sums ARRAY<DOUBLE>"
)
INTERVAL_SCHEMA = (
    f"{_KEY_FIELDS}, amplitude DOUBLE, std_error DOUBLE, lower DOUBLE, upper DOUBLE"
)

Batches = Iterator[pa.RecordBatch]
_EMPTY_ARRAY = np.zeros(0)


class CurvePart(NamedTuple):
    """A curve's partial aggregate: the sample count, the first few timestamps, and flattened raw samples or sums."""

    n: int
    instants: np.ndarray
    samples: np.ndarray
    sums: np.ndarray


def amplitude_intervals(
    diffuse: DataFrame,
    confidence: float,
    n_replicates: int,
    settings: Settings = DEFAULTS,
    seed: int = 0,
) -> DataFrame:
    """Return ``INTERVAL_SCHEMA`` rows for curves with a cosine fit and at least ``MIN_INSTANTS`` distinct timestamps.

    Bootstrap weights are assigned by a hash of the curve key and timestamp, so intervals are unaffected by row order
    and task retries. Duplicate samples are resampled together and do not count as independent observations.
    """
    if not 0 < confidence < 1 or (n_replicates + 1) * (1 - confidence) < 2:
        raise ValueError(
            f"{n_replicates} replicates cannot give a confidence of {confidence}"
        )
    basis = basis_for(settings)
    omega_range = settings.omega_range
    part_schema, interval_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (PART_SCHEMA, INTERVAL_SCHEMA)
    )

    def merge_by_curve(
        parts: Iterable[tuple[tuple, CurvePart]], max_values: int
    ) -> Iterator[list[tuple[tuple, CurvePart]]]:
        compute_sums = partial(
            bootstrap.replicate_sums,
            weights=bootstrap.draw_weights(n_replicates, seed),
            basis=basis,
        )
        groups = groupby(parts, itemgetter(0))
        curves = (
            (key, _merge_parts(map(itemgetter(1), group), compute_sums, max_values))
            for key, group in groups
        )
        return iter(lambda: list(islice(curves, CURVES_PER_STEP)), [])

    def pre_aggregate(batches: Batches) -> Batches:
        for curves in merge_by_curve(
            _parts_from_samples(batches), (1 + n_replicates) * basis.n_sums
        ):
            yield pa.record_batch(
                list(zip(*(key + part for key, part in curves), strict=True)),
                schema=part_schema,
            )

    def compute_intervals(batches: Batches) -> Batches:
        for curves in merge_by_curve(_deserialise_parts(batches), 0):
            keys, parts = zip(*curves, strict=True)
            sums = np.stack([part.sums.reshape(-1, basis.n_sums) for part in parts])
            amplitudes = bootstrap.replicate_amplitudes(sums, basis, omega_range)
            counts = [part.n for part in parts]
            columns = [
                *zip(*keys, strict=True),
                counts,
                *_summarise_bootstrap(amplitudes, np.array(counts), confidence),
            ]
            has_interval = np.isfinite(amplitudes[:, 0]) & [
                len(part.instants) == MIN_INSTANTS for part in parts
            ]
            yield pa.record_batch(columns, schema=interval_schema).filter(has_interval)

    weight_bucket = F.pmod(F.xxhash64(*CURVE_KEY, "frac"), bootstrap.WEIGHT_BUCKETS)
    return (
        screen(diffuse, DIFFUSE, settings)
        .select(*CURVE_KEY, "frac", "diffuse", weight_bucket)
        .sortWithinPartitions(CURVE_KEY)
        .mapInArrow(pre_aggregate, PART_SCHEMA)
        .repartition(*CURVE_KEY)
        .sortWithinPartitions(CURVE_KEY)
        .mapInArrow(compute_intervals, INTERVAL_SCHEMA)
    )


def _merge_parts(
    parts: Iterable[CurvePart],
    compute_sums: Callable[[np.ndarray], np.ndarray],
    max_values: int,
) -> CurvePart:
    """Merge a curve's partial aggregates, reducing buffered samples to sums whenever they exceed ``max_values`` values."""
    n, timestamps, samples, sums = 0, _EMPTY_ARRAY, _EMPTY_ARRAY, _EMPTY_ARRAY
    for part in parts:
        n = n + part.n
        samples = np.append(samples, part.samples)
        timestamps = np.union1d(timestamps, part.instants)[:MIN_INSTANTS]
        terms = [term for term in (sums, part.sums) if len(term)]
        if len(samples) > max_values:
            samples, terms = _EMPTY_ARRAY, [
                *terms,
                compute_sums(samples.reshape(-1, 3)).ravel(),
            ]
        with np.errstate(invalid="ignore"):
            sums = sum(terms) if terms else _EMPTY_ARRAY
    return CurvePart(n, timestamps, samples, sums)


def _summarise_bootstrap(
    amplitudes: np.ndarray, counts: np.ndarray, confidence: float
) -> tuple[np.ndarray, ...]:
    """Return the amplitude, standard error and percentile interval, with a degrees-of-freedom correction."""
    estimates = amplitudes[:, :1]
    deviations = (amplitudes[:, 1:] - estimates) * np.sqrt(
        counts / (counts - MIN_CURVE_SAMPLES).clip(1)
    )[:, None]
    bounds = np.quantile(
        estimates + deviations,
        [(1 - confidence) / 2, (1 + confidence) / 2],
        axis=1,
        method="weibull",
    )
    return estimates[:, 0], deviations.std(axis=1, ddof=1), *bounds


def _parts_from_samples(batches: Batches) -> Iterator[tuple[tuple, CurvePart]]:
    for batch in batches:
        columns = list(map(as_vector, batch.columns))
        keys = np.column_stack(columns[: len(CURVE_KEY)])
        samples = np.column_stack(columns[len(CURVE_KEY) :])
        group_starts = np.flatnonzero(
            np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        )
        for key, group in zip(
            keys[group_starts].tolist(),
            np.split(samples, group_starts[1:]),
            strict=True,
        ):
            yield tuple(key), CurvePart(
                len(group), group[:, 0], group.ravel(), _EMPTY_ARRAY
            )


def _deserialise_parts(batches: Batches) -> Iterator[tuple[tuple, CurvePart]]:
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in CURVE_KEY), strict=True)
        parts = map(
            CurvePart,
            batch["n"].to_pylist(),
            *(split_rows(batch[name]) for name in CurvePart._fields[1:]),
        )
        yield from zip(keys, parts, strict=True)
