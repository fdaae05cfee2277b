"""Streaming outage alarms for instruments that have stopped reporting.

A site's state holds its activity sessions (one more than its outages) and a timer following the last session. A late
sample may fall within an outage, which shortens, splits or retracts that outage.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from noonarc.functions.udfs import as_vector
from noonarc.layout import SITE_KEY, Samples
from noonarc.sources.keyed_table import KeyedTable
from noonarc.streaming.job import StreamJob, build_foreach_batch_writer, store_changes
from noonarc.streaming.timers import (
    MICROS_PER_HOUR,
    micros_to_timestamp,
    check_or_set_timer,
    preaggregate_partitions,
    apply_with_state_timers,
)

SESSION_SCHEMA = "site_id BIGINT, heard_min BIGINT, heard_max BIGINT"
STATE_SCHEMA = "spells ARRAY<ARRAY<BIGINT>>, raised BOOLEAN"
OUTAGE_SCHEMA = "site_id BIGINT, last_heard BIGINT, resumed BIGINT, status STRING"
# A site's latest gap is ``waiting`` until it exceeds the threshold and becomes ``open``. Earlier gaps are ``closed``.
WAITING = "waiting"
OPEN = "open"
CLOSED = "closed"
WITHDRAWN = "withdrawn"


def monitor_outages(
    samples: Samples, folder: str, max_silent_hours: float
) -> StreamJob:
    """Maintain one alarm per outage longer than ``max_silent_hours``. An alarm is rewritten only when it changes.

    The current time is the latest ``received_at`` across all sites, so a stopped job or a replay raises no false alarm.
    """
    max_gap = round(max_silent_hours * MICROS_PER_HOUR)
    if max_gap <= 0:
        raise ValueError(
            f"A silence needs a positive length, not {max_silent_hours} hours"
        )

    def sessionize(events: pa.Table) -> pa.Table:
        """Keep only the first and last arrival per ``max_gap``-wide time bucket, since no outage fits inside one."""
        arrival = as_vector(events["received_at"].cast(pa.int64()))
        bucketed = pa.table(
            {"site_id": events["site_id"], "slot": arrival // max_gap, "heard": arrival}
        )
        buckets = bucketed.group_by([*SITE_KEY, "slot"], use_threads=False)
        return buckets.aggregate([("heard", "min"), ("heard", "max")]).drop_columns(
            "slot"
        )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sessions, alarm_raised = state.get if state.exists else ([], False)
        previous = _find_outages(sessions, alarm_raised)
        for batch in batches:
            sessions = _merge_sessions(
                [*sessions, *batch[["heard_min", "heard_max"]].to_numpy().tolist()],
                max_gap,
            )
        alarm_raised = check_or_set_timer(state, sessions[-1][1] + max_gap + 1)
        state.update((sessions, alarm_raised))
        current = dict.fromkeys(previous, (None, WITHDRAWN)) | _find_outages(
            sessions, alarm_raised
        )
        changes = [
            (*key, start, *outage)
            for start, outage in current.items()
            if outage != previous.get(start)
        ]
        if changes:
            yield pd.DataFrame(
                changes,
                columns=[*SITE_KEY, "last_heard", "resumed", "status"],
                dtype=object,
            )

    events = reduce(
        DataFrame.union, (series.select(*SITE_KEY, "received_at") for series in samples)
    )
    sessions = preaggregate_partitions(events, sessionize, SESSION_SCHEMA)
    changes = apply_with_state_timers(
        sessions,
        SITE_KEY,
        "heard_max",
        update_state,
        STATE_SCHEMA,
        OUTAGE_SCHEMA,
        "update",
    )
    table = KeyedTable(
        events.sparkSession, f"{folder}/table", OUTAGE_SCHEMA, [*SITE_KEY, "last_heard"]
    )
    write_batch = partial(
        store_changes, table, delete_where=F.col("status") == WITHDRAWN
    )
    return StreamJob(
        [build_foreach_batch_writer(changes, f"{folder}/checkpoint", write_batch)],
        lambda: _build_outage_alarms(table.read(), max_gap),
    )


def _merge_sessions(sessions: Iterable[list[int]], max_gap: int) -> list[list[int]]:
    merged = []
    for start, end in sorted(map(list, sessions)):
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_outages(
    sessions: list[list[int]], alarm_raised: bool
) -> dict[int, tuple[int | None, str]]:
    """Return the end time and status of the gap after each session, keyed by the gap's start time."""
    latest_gap = {
        end: (None, OPEN if alarm_raised else WAITING) for _, end in sessions[-1:]
    }
    return {
        end: (next_start, CLOSED) for (_, end), (next_start, _) in pairwise(sessions)
    } | latest_gap


def _build_outage_alarms(outages: DataFrame, max_gap: int) -> DataFrame:
    """Compute durations on read, as open outages keep growing. Recheck ``max_gap``, as timers use milliseconds."""
    current_time = F.lit(outages.agg(F.max("last_heard")).first()[0])
    duration = F.coalesce("resumed", current_time) - F.col("last_heard")
    return outages.where((F.col("status") != WAITING) & (duration > max_gap)).select(
        *SITE_KEY,
        micros_to_timestamp("last_heard").alias("last_heard_at"),
        micros_to_timestamp("resumed").alias("resumed_at"),
        (duration / MICROS_PER_HOUR).alias("silent_hours"),
    )
