"""Headerless click CSV lines (``user, url, ts``) parsed into typed clicks, with a quarantine.

Parsing is column expressions only, so it runs inside whole-stage code generation
and works identically on a batch table and on a stream of landed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import event_time_seconds

HEADER = "user,url,ts"

# Reasons a line is quarantined.
REASON_FIELDS = "field_count"
REASON_USER = "empty_user"
REASON_TS = "bad_ts"


def _trim_blanks_tabs(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def parse_click_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """``line_id, user, url, ts, et, reason`` for every line that is not skipped.

    Skipped silently: lines that are empty or white space only (after dropping one
    trailing carriage return), and the header ``user,url,ts``. A line is valid when
    it has exactly three comma-separated fields (each trimmed of blanks and tabs),
    a non-empty user and a ``ts`` of an optional minus sign and digits fitting a
    BIGINT; ``reason`` is null then. Otherwise ``reason`` names the first failure.
    """
    raw = F.regexp_replace(F.col(line_col), r"\r\z", "")
    df = lines.select(F.col(id_col).alias("line_id"), raw.alias("_raw"))
    blank = F.col("_raw").rlike(r"^\s*\z")
    header = F.regexp_replace(F.col("_raw"), r"^\s+|\s+\z", "") == F.lit(HEADER)
    df = df.where(~blank & ~header)
    parts = F.split(F.col("_raw"), ",", -1)
    df = df.withColumn("_parts", parts)
    user = _trim_blanks_tabs(F.get(F.col("_parts"), 0))
    url = _trim_blanks_tabs(F.get(F.col("_parts"), 1))
    ts_text = _trim_blanks_tabs(F.get(F.col("_parts"), 2))
    n_fields = F.size("_parts")
    ts_ok = ts_text.rlike(r"^-?[0-9]+\z")
    ts_val = F.when(ts_ok, ts_text.try_cast("long"))
    df = df.select("line_id", n_fields.alias("_n"), user.alias("user"), url.alias("url"), ts_val.alias("ts"))
    reason = (
        F.when(F.col("_n") != 3, F.lit(REASON_FIELDS))
        .when(F.col("user") == F.lit(""), F.lit(REASON_USER))
        .when(F.col("ts").isNull(), F.lit(REASON_TS))
    )
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return df.select(
        "line_id",
        F.when(valid, F.col("user")).alias("user"),
        F.when(valid, F.col("url")).alias("url"),
        F.when(valid, F.col("ts")).alias("ts"),
        F.when(valid, event_time_seconds(F.col("ts"))).alias("et"),
        "reason",
    )


def read_click_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of CSV click files, parsed by :func:`parse_click_lines`, with ``file_name`` instead of ``line_id``.

    Only a line feed ends a line; quotes and backslashes are ordinary characters.
    """
    lines = spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return parse_click_lines(lines, id_col="file_name").withColumnRenamed("line_id", "file_name")


def valid_clicks(parsed: DataFrame, *, watermark: str | None = "1 second") -> DataFrame:
    """The valid rows ``line_id, user, url, ts, et``, with a watermark declared on ``et``."""
    out = parsed.where(F.col("reason").isNull()).drop("reason")
    if watermark:
        out = out.withWatermark("et", watermark)
    return out


def quarantined(parsed: DataFrame) -> DataFrame:
    """``line_id, reason`` of every malformed line."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "reason")
