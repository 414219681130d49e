"""Projection, equality filters, SQL over a view, and redelivery removal."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.time import event_time


def with_event_time(clicks: DataFrame, ts: str = "ts", out: str = "et") -> DataFrame:
    """Add ``et``: the epoch-ms ``ts`` as a UTC TIMESTAMP with millisecond precision."""
    return clicks.withColumn(out, event_time(ts))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (no trimming or case folding)."""
    return df.where(F.col(column) == F.lit(value))


def filter_user_sql(clicks: DataFrame, user: str, view: str | None = None) -> DataFrame:
    """Register ``clicks`` as a temporary view and select one user's clicks in SQL.

    Works the same on a batch table and on a stream. The user is bound as a named
    parameter, so it is compared exactly and never spliced into the SQL text. The
    view gets a name of its own per call unless ``view`` is given, so concurrent
    jobs in one session cannot replace each other's view.
    """
    view = view or f"clicks_{uuid.uuid4().hex[:12]}"
    missing = {"seq", "user", "url"} - set(clicks.columns)
    if missing:
        # A missing `user` column would silently resolve to the SQL session user.
        raise ValueError(f"clicks lack columns {sorted(missing)}")
    clicks.createOrReplaceTempView(view)
    return clicks.sparkSession.sql(
        f"SELECT seq, `user`, url FROM {view} WHERE `user` = :target", args={"target": user}
    )


def drop_redeliveries(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``: redelivered copies carry the same key and equal values.

    A plain ``dropDuplicates`` on the key: a hash aggregate with a map-side partial
    step, so copies are removed before the shuffle.
    """
    return df.dropDuplicates([key])
