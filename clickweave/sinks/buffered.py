"""Delivery of numbered rows to an external system in whole groups."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def deliver_groups(
    groups: DataFrame,
    make_writer: Callable[[], Any],
    *,
    group_col: str = "grp",
    pos_col: str = "pos",
    partitions: int | None = None,
) -> None:
    """Call ``writer.deliver(group_id, rows)`` once per group, rows in position order.

    Groups are spread over tasks by group id; each task opens one writer
    (``make_writer()``) and closes it (if it has ``close``) after its last group.
    A retried task re-delivers its groups with the same ids, so a writer that
    keys on the group id stays exactly-once.
    """
    parts = partitions or int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = groups.repartition(parts, group_col).sortWithinPartitions(group_col, pos_col)
    columns = groups.columns

    def deliver_partition(rows) -> None:
        writer = make_writer()
        current, buffer = None, []
        for row in rows:
            gid = row[group_col]
            if gid != current and buffer:
                writer.deliver(current, buffer)
                buffer = []
            current = gid
            buffer.append(tuple(row[c] for c in columns))
        if buffer:
            writer.deliver(current, buffer)
        close = getattr(writer, "close", None)
        if close:
            close()

    arranged.foreachPartition(deliver_partition)
