"""Time-zone-independent conversions between day numbers, day fractions and timestamps."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from noonarc.layout import FIRST_DATE, SECONDS_PER_DAY

WHOLE_DAY = (0.0, 1.0)


def in_time_window(window: tuple[float, float]) -> Column:
    """Check that ``day_no`` is not null and ``frac`` is within the window (inclusive)."""
    return F.col("day_no").isNotNull() & F.col("frac").between(*window)


def second_of_day() -> Column:
    """Convert ``frac`` to the nearest second of the day."""
    return F.floor(F.col("frac") * SECONDS_PER_DAY + 0.5)


def window_seconds(window: tuple[float, float]) -> tuple[int, int]:
    """Convert the window bounds to the nearest seconds of the day."""
    start, end = (math.floor(frac * SECONDS_PER_DAY + 0.5) for frac in window)
    return start, end


def slot_of_day(slots_per_day: int) -> Column:
    """Return the zero-based index of the equal-width time slot that contains ``frac``."""
    return F.floor(F.col("frac") * slots_per_day).cast("int")


def arrival_day() -> Column:
    """Convert ``received_at`` to a day number."""
    return (
        F.datediff(
            F.col("received_at").cast("date"), F.lit(FIRST_DATE).cast("date")
        ).cast("long")
        + 1
    )


def month_number(timestamp_col: str) -> Column:
    """Return a timestamp's year and month as a sortable integer, such as 202503."""
    return F.year(timestamp_col) * 100 + F.month(timestamp_col)


def month_name(timestamp_col: str) -> Column:
    """Format a timestamp's year and month as a string, such as ``2025-03``."""
    return F.format_string("%04d-%02d", F.year(timestamp_col), F.month(timestamp_col))


def day_rank(partition_keys: list[str]) -> Column:
    """Return the one-based row number within each partition, ordered by ``day_no``."""
    return (
        F.row_number()
        .over(Window.partitionBy(partition_keys).orderBy("day_no"))
        .cast("long")
    )
