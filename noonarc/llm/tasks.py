"""Running a small Python function on each document, over Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import noonarc.llm

# Task code travels with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(noonarc.llm)

# Python objects take many times the room of Arrow's, so only this much of a batch is converted at a time.
MAX_SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)
Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], returns: str | StructType
) -> DataFrame:
    """``mapInArrow`` over batches that are at most ``SLICE_BYTES`` large, or a single row.

    Unless the session has chosen a size for the batches that Spark sends, this sets a small one. The default suits
    narrow rows; with documents, its buffers take hundreds of megabytes outside each executor's heap.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, 2 * MAX_SLICE_BYTES)

    def run(batches: Batches) -> Batches:
        yield from work(part for batch in batches for part in split_by_size(batch))
        # A worker outlives its task, and Arrow's allocator would keep the task's peak for all that time.
        pa.default_memory_pool().release_unused()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, returns)


def map_rows(
    rows: DataFrame, work: Callable[..., Sequence], inputs: list[str], returns: str
) -> DataFrame:
    """Replace the columns ``inputs`` of each row by the fields ``returns``, which ``work`` makes of them."""
    made = StructType.fromDDL(returns)
    schema = StructType([*rows.drop(*inputs).schema, *made])
    types = to_arrow_schema(made).types
    names = schema.names

    def each_row(batches: Batches) -> Batches:
        for batch in batches:
            results = map(work, *(batch[name].to_pylist() for name in inputs))
            columns = map(pa.array, zip(*results, strict=True), types)
            yield pa.record_batch(
                [*batch.drop_columns(inputs).columns, *columns], names=names
            )

    return map_batches(rows, each_row, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its classes. A plain broadcast only names them, for executors to import."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def split_by_size(rows: Rows) -> Iterator[Rows]:
    """A batch or an array in consecutive parts that are at most ``SLICE_BYTES`` large, or a single row."""
    if len(rows) > 1 and rows.nbytes > MAX_SLICE_BYTES:
        yield from split_by_size(rows[: len(rows) // 2])
        yield from split_by_size(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix of doubles."""
    values = vectors.flatten().to_numpy().astype(float)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
