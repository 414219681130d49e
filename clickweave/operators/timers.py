"""Processing-time timers replayed from a stored arrival clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_timers(clicks: DataFrame, delay_ms: int = 10_000, *, key: str = "user", clock: str = "arrival_ms") -> DataFrame:
    """``user, kind, at_ms``: an ``arrival`` row per click and one ``timer`` per distinct due time.

    A key's timers for the same instant fire once; none is cancelled.
    """
    arrivals = clicks.select(F.col(key).alias("user"), F.lit("arrival").alias("kind"), F.col(clock).alias("at_ms"))
    timers = (
        clicks.select(F.col(key).alias("user"), (F.col(clock) + F.lit(delay_ms)).alias("at_ms"))
        .distinct()
        .select("user", F.lit("timer").alias("kind"), "at_ms")
    )
    return arrivals.unionByName(timers)
