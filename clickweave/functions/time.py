"""Event-time expressions over epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SECONDS = (2**63 - 1) // 1_000_000
DAY_MS = 86_400_000
# The days from 0001-01-01 to 9999-12-31, counted from 1970-01-01: those that a DATE holds.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def event_time(ts: Column | str) -> Column:
    """Epoch milliseconds as a UTC TIMESTAMP, keeping the milliseconds."""
    return F.timestamp_millis(F.col(ts) if isinstance(ts, str) else ts)


def ms_div(ts: Column | str, divisor: int) -> Column:
    """Integer division of a BIGINT column that truncates toward zero, like SQL ``div``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c.cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def event_time_seconds(ts: Column | str) -> Column:
    """Epoch milliseconds truncated to whole seconds (``ts div 1000``) as a TIMESTAMP.

    Null when the time does not fit a TIMESTAMP, which counts microseconds in 64 bits.
    """
    seconds = ms_div(ts, 1000)
    return F.when(F.abs(seconds) <= MAX_SECONDS, F.timestamp_seconds(seconds))


def window_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window ``[k * size, (k + 1) * size)`` holding ``ms``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms))




def day_number(ms: Column) -> Column:
    """The UTC day of an epoch-millisecond column, counted from 1970-01-01."""
    return F.floor(ms.cast("decimal(20,0)") / F.lit(DAY_MS)).cast("long")


def utc_day(ms: Column) -> Column:
    """The UTC day as a DATE; null when a DATE cannot hold it."""
    day = day_number(ms)
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int")))
