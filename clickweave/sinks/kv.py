"""Hashes with an expiry written to a key-value store."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def write_hashes(
    rows: DataFrame,
    make_client: Callable[[], Any],
    *,
    key_col: str = "hash_key",
    fields_col: str = "fields",
    order_col: str = "seq",
    ttl_s: int = 120,
    pipeline_size: int = 500,
    partitions: int | None = None,
) -> None:
    """Merge each row's ``fields`` map into the hash at ``key_col`` and reset its expiry to ``ttl_s``.

    Rows are partitioned by key and written in ``order_col`` order, so the last
    write to a field wins deterministically. ``make_client()`` returns a client
    with ``pipeline()`` whose pipeline offers ``hset(key, mapping=...)``,
    ``expire(key, seconds)`` and ``execute()`` (the common key-value client shape).
    Writes are pipelined ``pipeline_size`` rows at a time over one client per task.
    """
    parts = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = rows.select(key_col, fields_col, order_col).repartition(parts, key_col).sortWithinPartitions(
        key_col, order_col
    )

    def write_partition(batch) -> None:
        client = make_client()
        pipe = client.pipeline()
        queued = 0
        for row in batch:
            fields = row[fields_col] or {}
            if fields:
                pipe.hset(row[key_col], mapping=dict(fields))
            pipe.expire(row[key_col], ttl_s)
            queued += 1
            if queued >= pipeline_size:
                pipe.execute()
                queued = 0
        if queued:
            pipe.execute()
        close = getattr(client, "close", None)
        if close:
            close()

    arranged.foreachPartition(write_partition)
