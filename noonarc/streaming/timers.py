"""Stateful processing with event-time timers that never drops late rows.

Spark's event-time timers follow the watermark, and rows behind the watermark are dropped. Here the latest arrival time
advances the watermark, and each row's event time is then set to null. Timers fire as usual, and rows that are weeks
late are still processed. Times are ``received_at`` values in microseconds, so they are independent of time zone.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BATCHES_PER_PREAGGREGATION = 64
MICROS_PER_HOUR = 3_600_000_000

StateUpdateFunc = Callable[
    [tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
]


def preaggregate_partitions(
    stream: DataFrame, aggregate_func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Pre-aggregate rows map-side. Custom state has no partial aggregation, so a hot key would overload its task."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_PREAGGREGATION)):
            yield from aggregate_func(pa.Table.from_batches(chunk)).to_batches()

    return stream.mapInArrow(aggregate_batches, schema)


def apply_with_state_timers(
    stream: DataFrame,
    keys: list[str],
    arrival_col: str,
    update_func: StateUpdateFunc,
    state_schema: str,
    output_schema: str,
    output_mode: str,
) -> DataFrame:
    """Run ``applyInPandasWithState`` so that ``check_or_set_timer`` follows the maximum ``arrival_col`` of all keys."""
    watermarked = stream.withColumn(
        "_clock", F.timestamp_micros(arrival_col)
    ).withWatermark("_clock", "0 seconds")
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("_clock", metadata=watermarked.schema["_clock"].metadata)
    )
    groups = watermarked.select(*stream.columns, null_event_time).groupBy(keys)
    return groups.applyInPandasWithState(
        update_func,
        output_schema,
        state_schema,
        output_mode,
        GroupStateTimeout.EventTimeTimeout,
    )


def check_or_set_timer(state: GroupState, deadline_micros: int) -> bool:
    """Return whether the watermark has reached the deadline, at millisecond precision. If not, set a timeout for it."""
    timeout_ms = deadline_micros // 1000 - 1
    if timeout_ms < max(state.getCurrentWatermarkMs(), 1):
        return True
    state.setTimeoutTimestamp(timeout_ms)
    return False


def micros_to_timestamp(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp without a time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * {micros_col}"
    )
