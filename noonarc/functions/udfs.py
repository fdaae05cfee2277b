"""Decorators that wrap a NumPy function as an Arrow UDF returning a struct.

They are intended for pre-aggregated rows, such as per-curve sums or a site's training days. Unlike
``applyInPandas``, they call into Python once per batch rather than once per group, serialize only
the columns the solver needs, and also support streaming DataFrames.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import noonarc

# Pickle this package by value so executors need NumPy and PyArrow but not noonarc itself.
cloudpickle.register_pickle_by_value(noonarc)

# Solvers allocate many times their input size, so Arrow batches are sliced to this size to limit memory use.
MAX_SLICE_BYTES = 192 * 1024

Solver = Callable[..., Sequence]
Udf = Callable[..., Column]


def batch_udf(return_schema: str) -> Callable[[Solver], Udf]:
    """Create a UDF decorator for a vectorized solver that processes many rows per call.

    The solver receives one vector per argument, with array columns flattened across rows.
    It returns the fields of ``return_schema`` in order, each as a vector, or as a matrix for an array field.
    NaN is converted to null. Rows whose first argument is null are skipped and return null.
    """

    def apply_solver(
        solver: Solver, batch: pa.RecordBatch, result_type: pa.StructType
    ) -> pa.Array:
        outputs = solver(*map(as_vector, batch.columns))
        columns = [
            pa.array(
                list(values) if values.ndim > 1 else values,
                field.type,
                from_pandas=True,
            )
            for values, field in zip(outputs, result_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(result_type))

    return lambda solver: _as_udf(solver, apply_solver, return_schema)


def group_udf(return_schema: str) -> Callable[[Solver], Udf]:
    """Create a UDF decorator for a solver that processes one group, collected into a single row's array columns.

    The solver receives each array as a vector, or as a matrix if nested, and returns the fields of ``return_schema``
    in order. The caller must bound the group size. Nulls are handled as in ``batch_udf``.
    """

    def apply_solver(
        solver: Solver, batch: pa.RecordBatch, result_type: pa.StructType
    ) -> pa.Array:
        groups = zip(*map(split_rows, batch.columns), strict=True)
        return pa.array(
            [tuple(solver(*group)) for group in groups], result_type, from_pandas=True
        )

    return lambda solver: _as_udf(solver, apply_solver, return_schema)


def as_vector(column: pa.Array) -> np.ndarray:
    """Flatten an Arrow column of any nesting depth into a 1-D NumPy array."""
    while pa.types.is_nested(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def split_rows(column: pa.Array) -> list[np.ndarray]:
    """Split an array column into one vector per row, or one matrix per row if nested."""
    elements = column.flatten()
    values = as_vector(column)
    if pa.types.is_nested(elements.type):
        values = values.reshape(len(elements), -1)
    return np.split(values, as_vector(column.value_lengths()).cumsum()[:-1])


def _as_udf(
    solver: Solver, apply_solver: Callable[..., pa.Array], return_schema: str
) -> Udf:
    schema = StructType.fromDDL(return_schema)
    result_type = to_arrow_type(schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        is_valid = as_vector(columns[0].is_valid())
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        ).filter(is_valid)
        out = pa.chunked_array(
            [apply_solver(solver, chunk, result_type) for chunk in _split_batch(batch)],
            result_type,
        )
        return out.combine_chunks().take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    evaluate.__name__ = solver.__name__
    # Mark as nondeterministic, or Spark would inline the UDF into every filter on its result and re-evaluate it.
    return F.arrow_udf(evaluate, schema).asNondeterministic()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch
