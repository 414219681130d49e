"""Grouped counts over clicks: per user, per (user, url), unique visitors per url."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.time import window_start
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, keyed_runs

HOUR_MS = 3_600_000


def user_click_count(clicks: DataFrame) -> DataFrame:
    """``user, cnt``: each user's rows with a non-null url; users with only null urls get 0."""
    return clicks.groupBy("user").agg(F.count("url").alias("cnt"))


def user_url_counts(clicks: DataFrame) -> DataFrame:
    """``user, url, cnt``: visits per (user, url) over rows with a url."""
    return (
        clicks.where(F.col("url").isNotNull())
        .groupBy("user", "url")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def sessions(clicks: DataFrame, gap_ms: int, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per visit: its user, first and last ``ts``, clicks, distinct pages, first and last url.

    A click exactly ``gap_ms`` after the one before it stays in the visit. Clicks
    with equal times are ordered by ``seq``. A busy user's clicks are divided in
    pieces by time, and a long visit is counted by many tasks.
    """
    placed = keyed_runs(clicks, ["user"], "ts", gap_ms, out="session_start", rows_per_bucket=rows_per_bucket)
    order = F.struct("ts", "seq")
    return placed.groupBy("user", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("pages"),
        F.min_by("url", order).alias("entry_url"),
        F.max_by("url", order).alias("exit_url"),
    )


def url_unique_visitors(clicks: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """``url, uv, pv, window_start, window_end`` per tumbling event-time window.

    ``uv`` counts distinct exact user strings, ``pv`` all rows (copies included).
    """
    start = window_start("ts", size_ms)
    agg = (
        clicks.where(F.col("url").isNotNull())
        .groupBy(start.alias("window_start"), "url")
        .agg(F.countDistinct("user").alias("uv"), F.count(F.lit(1)).alias("pv"))
    )
    return agg.select(
        "url", "uv", "pv", "window_start", (F.col("window_start") + size_ms).alias("window_end")
    )


def url_unique_visitors_approx(
    clicks: DataFrame, size_ms: int = HOUR_MS, lg_k: int = 14
) -> DataFrame:
    """As :func:`url_unique_visitors` with ``uv_est`` from an HLL sketch of ``2^lg_k`` buckets.

    The sketch grows with a group's distinct users only up to its fixed size, and
    small groups stay in the sketch's sparse (exact) modes, so memory per group is
    bounded however large a window gets; partial sketches merge across tasks.
    ``lg_k = 14`` gives about 0.8% relative standard error. The estimate is
    clamped to ``[1, pv]``, bounds that always hold for the true value.
    """
    start = window_start("ts", size_ms)
    agg = (
        clicks.where(F.col("url").isNotNull())
        .groupBy(start.alias("window_start"), "url")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).alias("uv_raw"),
            F.count(F.lit(1)).alias("pv"),
        )
    )
    uv_est = F.least(F.greatest(F.col("uv_raw"), F.lit(1)), F.col("pv")).cast("double")
    return agg.select(
        "url",
        uv_est.alias("uv_est"),
        "pv",
        "window_start",
        (F.col("window_start") + size_ms).alias("window_end"),
    )
