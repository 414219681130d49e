"""Running streaming jobs into tables under the shared folder.

A job writes to ``<location>/output`` (and any side tables) with its checkpoint in
``<location>/checkpoint``. Passing the same location again resumes from the saved
progress and state; a new location starts afresh. Bounded replays use the
``availableNow`` trigger and wait for the stream to drain.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from clickweave.session import configure, shared_dir
from clickweave.sources.tables import read_folder_stream, read_table_stream


@dataclass(frozen=True)
class StreamLocation:
    """The folder of one streaming job: its output table, side tables and checkpoint."""
    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def side(self, name: str) -> str:
        return f"{self.root}/{name}"


def location_for(spark: SparkSession, name: str, root: str | None = None) -> StreamLocation:
    """``root`` when given (to resume a job), else a new folder under the shared folder."""
    if root:
        return StreamLocation(root.rstrip("/"))
    return StreamLocation(f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}")


def source_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The stream of table rows: a landing folder of part files, or the table's files in ``data_dir``."""
    configure(spark)
    if landing:
        return read_folder_stream(spark, landing, table, max_files_per_trigger=max_files_per_trigger)
    return read_table_stream(spark, data_dir, table, max_files_per_trigger=max_files_per_trigger)


def drain(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start the query; with no ``trigger`` process everything available, then stop.

    Failures inside the stream are raised here.
    """
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(**trigger).start()


def is_missing(error: AnalysisException) -> bool:
    """True when a read failed because the table's folder does not exist or has no file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table written by a job; an empty frame of ``schema`` before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return spark.createDataFrame([], schema)
