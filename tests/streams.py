"""Helpers that land a table as several Parquet files, in arrival order, for stream tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame


def land(df: DataFrame, folder: str, parts: int, order: str = "seq") -> None:
    """Append ``df`` to ``folder`` as ``parts`` files of consecutive ``order`` ranges, oldest first."""
    rows = df.orderBy(order).collect()
    size = max(1, -(-len(rows) // parts))
    for i in range(0, len(rows), size):
        chunk = df.sparkSession.createDataFrame(rows[i : i + size], df.schema)
        chunk.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)


def split_by(df: DataFrame, column: str, value) -> tuple[DataFrame, DataFrame]:
    from pyspark.sql import functions as F

    return df.where(F.col(column) < value), df.where(F.col(column) >= value)


def new_dir(base: str, name: str) -> str:
    path = os.path.join(base, name)
    os.makedirs(path, exist_ok=True)
    return path
