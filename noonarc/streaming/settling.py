"""Streaming daily ratio statistics with bounded state.

A day is held in state until its grace period ends. Its moments are then appended to a ledger and its state is evicted.
Late samples are not dropped: they are appended directly to the ledger as additional entries. Every sample is thus in
exactly one entry or in the state of an open day, and a day's statistics are computed by merging its entries.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from noonarc.layout import CURVE_KEY, FIRST_DATE, RATIO
from noonarc.operators.daily import family_aggregates
from noonarc.operators.screening import passes_screen
from noonarc.settings import DEFAULTS, Settings
from noonarc.streaming.job import StreamJob, append_rows
from noonarc.streaming.timers import (
    MICROS_PER_HOUR,
    check_or_set_timer,
    preaggregate_partitions,
    apply_with_state_timers,
)

# An early sample arrives before the day it is dated. It is not held in state, as that day may never be reached.
ON_TIME, LATE, EARLY = TIMINGS = "on_time", "late", "early"
LEDGER_COLUMNS = ["site_id", "channel", "timing", "n", "mean", "variance"]
LEDGER_SCHEMA = "site_id BIGINT, day_no BIGINT, channel INT, timing STRING, n BIGINT, mean DOUBLE, variance DOUBLE"
STATE_SCHEMA = "sites ARRAY<BIGINT>, channels ARRAY<INT>, counts ARRAY<BIGINT>, means ARRAY<DOUBLE>, variances ARRAY<DOUBLE>"
# Per-group call overhead matches the cost of a thousand entries, so each day's sites are hashed into this many groups.
# A group's state takes 36 bytes per site and channel. The shard count cannot change once a stream has started.
SITE_SHARDS = 32
FIRST_DATE_MICROS = int(np.datetime64(FIRST_DATE, "us").astype(np.int64))
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

Moments = tuple[int, float, float]


def finalize_ratio_days(
    ratio: DataFrame, folder: str, grace_days: int, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build a job that writes the ledger to the Parquet table ``table`` and reads it with ``merge_ledger_entries``.

    A day is finalized once any screened sample arrives more than ``grace_days`` days after it. Each sample's own
    ``received_at`` decides whether it is on time, so the merged result is independent of batch boundaries and order.
    """
    if grace_days < 0:
        raise ValueError(f"A period of grace cannot be {grace_days} days")

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        day_no = int(key[-1])
        state_rows = zip(*state.get, strict=True) if state.exists else ()
        entries = {
            (site, channel, ON_TIME): tuple(moments)
            for site, channel, *moments in state_rows
        }
        for batch in batches:
            for site, channel, timing, *moments in zip(
                *(batch[name].tolist() for name in LEDGER_COLUMNS), strict=True
            ):
                entries[site, channel, timing] = _merge_moments(
                    entries.get((site, channel, timing)), moments
                )

        on_time_keys = [
            (site, channel) for site, channel, timing in entries if timing == ON_TIME
        ]
        if on_time_keys and not check_or_set_timer(
            state, FIRST_DATE_MICROS + (day_no + grace_days) * MICROS_PER_DAY
        ):
            pending_rows = [
                (*series_key, *entries.pop((*series_key, ON_TIME)))
                for series_key in on_time_keys
            ]
            state.update(tuple(map(list, zip(*pending_rows, strict=True))))
        elif state.exists:
            state.remove()
        if entries:
            rows = [
                (day_no, *entry_key, *moments) for entry_key, moments in entries.items()
            ]
            yield pd.DataFrame(rows, columns=["day_no", *LEDGER_COLUMNS], dtype=object)

    screened = ratio.where(passes_screen(RATIO, settings)).select(
        *CURVE_KEY, "ratio", "received_at"
    )
    partials = preaggregate_partitions(
        screened,
        partial(_compute_partial_moments, grace_days=grace_days),
        f"{LEDGER_SCHEMA}, latest BIGINT",
    )
    sharded = partials.withColumn("shard", F.pmod(F.xxhash64("site_id"), SITE_SHARDS))
    new_entries = apply_with_state_timers(
        sharded,
        ["shard", "day_no"],
        "latest",
        update_state,
        STATE_SCHEMA,
        LEDGER_SCHEMA,
        "append",
    )
    ledger = append_rows(new_entries, folder)
    return StreamJob(ledger.writers, lambda: merge_ledger_entries(ledger.result()))


def merge_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Return counts by timing, on-time statistics and revised (all-sample) statistics per site, day and channel."""

    def pooled_mean(condition: Column) -> Column:
        n = F.when(condition, F.col("n"))
        mean = F.nvl("mean", F.lit(math.nan))
        return F.sum(n * mean).over(Window.partitionBy(CURVE_KEY)) / F.sum(n).over(
            Window.partitionBy(CURVE_KEY)
        )

    def pooled_stats(condition: Column, mean_col: str) -> Column:
        n = F.when(condition, F.col("n"))
        mean_sq_dev = (
            F.nvl("variance", F.lit(math.nan)) + (F.col("mean") - F.col(mean_col)) ** 2
        )
        return F.struct(
            F.max(mean_col).alias("mean"),
            F.sqrt(F.sum(n * mean_sq_dev) / F.sum(n)).alias("std"),
        ).alias(mean_col)

    filters = {"ratio": F.col("timing") == ON_TIME, "revised": F.lit(True)}
    counts = [
        F.sum(F.when(F.col("timing") == name, F.col("n")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in TIMINGS
    ]
    with_means = ledger.withColumns(
        {prefix: pooled_mean(condition) for prefix, condition in filters.items()}
    )
    days = with_means.groupBy(CURVE_KEY).agg(
        *counts,
        *(pooled_stats(condition, prefix) for prefix, condition in filters.items()),
    )
    for prefix in filters:
        family = RATIO._replace(values=(f"{prefix}_mean", f"{prefix}_std"))
        days = days.select("*", f"{prefix}.*").select(
            *days.drop(prefix).columns, *family_aggregates(family)
        )
    return days


def _compute_partial_moments(samples: pa.Table, grace_days: int) -> pa.Table:
    """Aggregate samples into entries with their latest arrival time. Timing is integer-encoded until aggregated."""
    arrival = samples["received_at"].cast(pa.int64())
    day_no = samples["day_no"].to_numpy()
    arrival_day = (arrival.to_numpy() - FIRST_DATE_MICROS) // MICROS_PER_DAY + 1
    timing = np.full(len(samples), TIMINGS.index(ON_TIME), np.int8)
    timing[arrival_day - grace_days > day_no] = TIMINGS.index(LATE)
    timing[arrival_day < day_no] = TIMINGS.index(EARLY)
    with_timing = samples.append_column("arrival", arrival).append_column(
        "timing", pa.array(timing)
    )
    aggregates = [
        ("ratio", "count"),
        ("ratio", "mean"),
        ("ratio", "variance"),
        ("arrival", "max"),
    ]
    partials = with_timing.group_by(
        [*CURVE_KEY, "timing"], use_threads=False
    ).aggregate(aggregates)
    decoded = partials.set_column(
        len(CURVE_KEY), "timing", pa.array(TIMINGS).take(partials["timing"])
    )
    return decoded.rename_columns(
        [*CURVE_KEY, "timing", "n", "mean", "variance", "latest"]
    )


def _merge_moments(left: Moments | None, right: Moments) -> Moments:
    """Merge the count, mean and population variance of two sets of readings (Chan, Golub and LeVeque, 1979)."""
    if left is None:
        return right
    (n_left, left_mean, left_variance), (n_right, right_mean, right_variance) = (
        left,
        right,
    )
    weight = n_right / (n_left + n_right)
    delta = right_mean - left_mean
    variance = (1 - weight) * (
        left_variance + weight * delta * delta
    ) + weight * right_variance
    return n_left + n_right, left_mean + weight * delta, variance
