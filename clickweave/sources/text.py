"""Plain-text files read one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files, one row per line: ``file_name`` and ``line``.

    Only a line feed ends a line, which keeps everything but one trailing carriage return.
    """
    df = spark.read.text(paths, lineSep="\n")
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        strip_cr(F.col("value")).alias("line"),
    )


def read_text_lines_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files landing in ``folder``, one row per line, with no event time."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        strip_cr(F.col("value")).alias("line"),
    )
