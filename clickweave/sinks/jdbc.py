"""Append rows to a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    connections: int | None = None,
) -> None:
    """Insert every row into ``table`` (no key, no upsert), in JDBC batches of ``batch_size``.

    ``connections`` caps the number of concurrent writers (one connection each).
    A failed task is retried by Spark, so delivery is at least once.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = rows.coalesce(connections) if connections else rows
    out.write.jdbc(url, table, mode="append", properties=props)


def append_jdbc_stream(rows: DataFrame, url: str, table: str, checkpoint: str, **kw):
    """Start a stream that appends every micro-batch to ``table``; returns the query."""
    return (
        rows.writeStream.foreachBatch(lambda batch, _id: append_jdbc(batch, url, table, **kw))
        .option("checkpointLocation", checkpoint)
        .start()
    )
