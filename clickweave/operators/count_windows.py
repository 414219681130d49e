"""Count windows: every ``size`` consecutive rows of a key, in arrival order, form a window.

Rows are numbered per key with a split scan (see :mod:`clickweave.plans.scans`),
window ``w`` holds rows ``(w-1)*size+1 .. w*size``, and each window is reduced by
an ordinary grouped aggregate on (key, w) - so a hot key's windows spread over
all tasks. Only full windows are emitted unless ``emit_partial`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, keyed_row_number


def assign_count_windows(
    df: DataFrame,
    key: str,
    size: int,
    *,
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``win`` (1-based window number within the key) from the per-key row number."""
    if size < 1:
        raise ValueError("count window size must be at least 1")
    numbered = keyed_row_number(df, [key], order, out="_n", rows_per_bucket=rows_per_bucket)
    return numbered.withColumn("win", F.expr(f"(_n - 1) div {size} + 1")).drop("_n")


def reduce_count_windows(
    df: DataFrame,
    key: str,
    size: int,
    aggs: list[Column],
    *,
    emit_partial: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Group each key's count windows and apply ``aggs``; adds ``key, win`` columns."""
    windows = assign_count_windows(df, key, size, rows_per_bucket=rows_per_bucket)
    grouped = windows.groupBy(key, "win").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    if not emit_partial:
        grouped = grouped.where(F.col("_rows") == size)
    return grouped.drop("_rows")


def count_window_first_sum(scores: DataFrame, size: int = 2, **kw) -> DataFrame:
    """``class_id, win, name, score``: the window's first name and its score sum (BIGINT)."""
    return reduce_count_windows(
        scores,
        "class_id",
        size,
        [F.min_by("name", "seq").alias("name"), F.sum(F.col("score").cast("long")).alias("score")],
        **kw,
    ).select("class_id", "win", "name", "score")


def count_window_seeded_sum(scores: DataFrame, size: int = 3, seed: int = 1000, **kw) -> DataFrame:
    """``class_id, win, total``: ``seed`` plus the window's score sum, nulls ignored."""
    total = F.lit(seed).cast("long") + F.coalesce(F.sum(F.col("score").cast("long")), F.lit(0).cast("long"))
    return reduce_count_windows(scores, "class_id", size, [total.alias("total")], **kw).select(
        "class_id", "win", "total"
    )


def count_window_last_sum(scores: DataFrame, size: int = 1, **kw) -> DataFrame:
    """``class_id, win, name, score``: the window's last name and its score sum (BIGINT)."""
    return reduce_count_windows(
        scores,
        "class_id",
        size,
        [F.max_by("name", "seq").alias("name"), F.sum(F.col("score").cast("long")).alias("score")],
        **kw,
    ).select("class_id", "win", "name", "score")
