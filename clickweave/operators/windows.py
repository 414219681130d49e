"""Tumbling and sliding time windows over epoch-millisecond columns.

Window bounds are computed arithmetically on BIGINT epoch milliseconds, so they
are exact and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.time import window_start


def sliding_starts(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every ``[s, s + size)`` window, ``s`` a multiple of ``slide``, holding ``ms``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(ms, slide_ms)
    return F.sequence(last - F.lit(size_ms - slide_ms), last, F.lit(slide_ms).cast("long"))


def count_tumbling(df: DataFrame, ms_col: str, key: str, size_ms: int) -> DataFrame:
    """``key, cnt, window_start, window_end`` per tumbling window of ``ms_col``."""
    agg = df.groupBy(window_start(ms_col, size_ms).alias("window_start"), key).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(
        key, "cnt", "window_start", (F.col("window_start") + size_ms).alias("window_end")
    )


def count_sliding(df: DataFrame, ms_col: str, key: str, size_ms: int, slide_ms: int) -> DataFrame:
    """``key, cnt, window_start, window_end`` per sliding window; each row counts in size/slide windows."""
    exploded = df.select(key, F.explode(sliding_starts(F.col(ms_col), size_ms, slide_ms)).alias("window_start"))
    agg = exploded.groupBy("window_start", key).agg(F.count(F.lit(1)).alias("cnt"))
    return agg.select(
        key, "cnt", "window_start", (F.col("window_start") + size_ms).alias("window_end")
    )


def user_clicks_processing_time(clicks: DataFrame, size_ms: int = 10_000, clock: str = "arrival_ms") -> DataFrame:
    """``window_start, user, cnt, window_end`` per tumbling window of the arrival clock."""
    c = count_tumbling(clicks, clock, "user", size_ms)
    return c.select("window_start", "user", "cnt", "window_end")
