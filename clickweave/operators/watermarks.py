"""Watermarks replayed over arrival order: audits, late-row filters, event time.

The watermark a row meets is the largest event time among rows that arrived
before it (smaller ``seq``), minus the tolerated delay, minus 1 ms. That is a
global prefix maximum, computed with :func:`clickweave.plans.scans.prefix_max`
so that no task holds more than one range of the arrival axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.time import event_time, window_start
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, prefix_max


def with_met_watermark(
    clicks: DataFrame,
    delay_ms: int,
    *,
    out: str = "watermark",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the watermark each row met on arrival; null for rows at the smallest ``seq``."""
    df = prefix_max(clicks, "seq", "ts", out="_prior", inclusive=False, rows_per_bucket=rows_per_bucket)
    return df.withColumn(out, F.col("_prior") - F.lit(delay_ms + 1)).drop("_prior")


def watermark_audit(
    clicks: DataFrame, delay_ms: int = 5_000, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user, url, ts, watermark, lag_ms, late`` for every row, copies included."""
    df = with_met_watermark(clicks, delay_ms, rows_per_bucket=rows_per_bucket)
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return df.select(
        "seq",
        "user",
        "url",
        "ts",
        "watermark",
        (F.col("watermark") - F.col("ts")).alias("lag_ms"),
        late.alias("late"),
    )


def event_time_assign(
    clicks: DataFrame, delay_ms: int = 2_000, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user, url, ts, et, wm``: event time and the watermark after each row.

    ``wm`` is the largest ``ts`` among rows with ``seq`` at most this one, minus the
    delay, minus 1 ms, so it never falls as ``seq`` rises.
    """
    df = prefix_max(clicks, "seq", "ts", out="_upto", inclusive=True, rows_per_bucket=rows_per_bucket)
    return df.select(
        "seq",
        "user",
        "url",
        "ts",
        event_time("ts").alias("et"),
        (F.col("_upto") - F.lit(delay_ms + 1)).alias("wm"),
    )


def open_window_rows(
    clicks: DataFrame,
    size_ms: int = 10_000,
    delay_ms: int = 0,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows whose tumbling event-time window was still open when they arrived.

    Kept when no watermark was met yet, or ``window_end - 1 > watermark``. The
    columns of ``clicks`` are returned unchanged.
    """
    df = with_met_watermark(clicks, delay_ms, out="_wm", rows_per_bucket=rows_per_bucket)
    end = window_start("ts", size_ms) + F.lit(size_ms)
    keep = F.col("_wm").isNull() | (end - F.lit(1) > F.col("_wm"))
    return df.where(keep).drop("_wm")
