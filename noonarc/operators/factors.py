"""Reduce tall distributed matrices to square factors with the same Gram matrix.

Each task factorises its own partition, and a few downstream tasks merge those factors (tall-and-skinny QR; Demmel,
Grigori, Hoemmen and Langou, 2012). Multiple matrices, such as cross-validation folds, are reduced in one pass.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MERGE_TASKS = 8  # Partial factors are merged into at most this many per matrix, then collected to the driver.
MAX_PENDING_BLOCKS = 16
FACTOR_SCHEMA = "key BIGINT, tally DOUBLE, width BIGINT, cells ARRAY<DOUBLE>"

# (matrix key, scalar to sum per key, block of matrix rows)
Block = tuple[int, float, np.ndarray]


def merge_factors(
    df: DataFrame, extract_blocks: Callable[[pa.RecordBatch], Iterable[Block]]
) -> dict[int, tuple[float, np.ndarray]]:
    """Return the summed scalar and the triangular factor for each block key. Key cardinality must be low."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialise_blocks(
            _reduce_blocks(chain.from_iterable(map(extract_blocks, batches)))
        )

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialise_blocks(_reduce_blocks(_deserialise_blocks(batches)))

    partial_factors = df.mapInArrow(reduce_rows, FACTOR_SCHEMA).repartition(MERGE_TASKS)
    merged_batches = (
        partial_factors.mapInArrow(reduce_factors, FACTOR_SCHEMA).toArrow().to_batches()
    )
    return {
        key: (total, factor)
        for key, total, factor in _reduce_blocks(_deserialise_blocks(merged_batches))
    }


def _reduce_blocks(blocks: Iterable[Block]) -> list[Block]:
    totals = defaultdict(float)
    buffers = defaultdict(list)
    for key, subtotal, matrix in blocks:
        totals[key] += subtotal
        buffers[key].append(matrix)
        if len(buffers[key]) > MAX_PENDING_BLOCKS:
            buffers[key] = [_triangular_factor(buffers[key])]
    return [
        (key, totals[key], _triangular_factor(matrices))
        for key, matrices in buffers.items()
    ]


def _triangular_factor(matrices: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(matrices), mode="r")


def _serialise_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    for key, total, factor in blocks:
        yield pa.record_batch(
            {
                "key": [key],
                "tally": [total],
                "width": [factor.shape[1]],
                "cells": [factor.ravel()],
            }
        )


def _deserialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for key, total, n_cols, flat_factor in zip(*batch.columns, strict=True):
            yield key.as_py(), total.as_py(), flat_factor.values.to_numpy().reshape(
                -1, n_cols.as_py()
            )
