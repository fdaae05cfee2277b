"""Shared helpers for starting streaming jobs and writing their output.

A job stores its tables and checkpoints under one folder. They must be kept together, because
a table detects replayed batches using the batch IDs tracked in the checkpoint.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from noonarc.sources.keyed_table import KeyedTable
from noonarc.sources.results import read_stored


class StreamJob(NamedTuple):
    """Configured stream writers and a callable that reads their current output."""

    writers: list[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the streaming queries with a processing-time trigger at the given interval."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the stored result."""
        queries = [writer.trigger(availableNow=True).start() for writer in self.writers]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def build_foreach_batch_writer(
    df: DataFrame, checkpoint: str, write_batch: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that passes new or updated rows to ``write_batch``. A restart may replay the last batch."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_id, batch_df)
    )


def store_changes(
    table: KeyedTable,
    batch_id: int,
    changes: DataFrame,
    delete_where: Column | None = None,
) -> None:
    """Upsert the changed rows of a streaming aggregation."""
    if batch_id > table.last_batch():
        table.upsert(batch_id, changes, delete_where)
    else:
        # The table already has this batch, but the aggregation must still be executed to commit its state.
        changes.write.format("noop").mode("append").save()


def upsert_aggregates(
    aggregates_df: DataFrame, folder: str, keys: list[str]
) -> StreamJob:
    """Build a job that upserts the results of a streaming aggregation into a keyed table."""
    table = KeyedTable(
        aggregates_df.sparkSession,
        f"{folder}/table",
        aggregates_df.schema.toDDL(),
        keys,
    )
    writer = build_foreach_batch_writer(
        aggregates_df, f"{folder}/checkpoint", partial(store_changes, table)
    )
    return StreamJob([writer], table.read)


def append_rows(df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each row of a stream to a Parquet table exactly once."""
    writer = df.writeStream.format("parquet").options(
        path=f"{folder}/table", checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        [writer], partial(read_stored, df.sparkSession, f"{folder}/table", df.schema)
    )
