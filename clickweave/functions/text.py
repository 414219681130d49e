"""Tokenising text lines the way the word-count jobs do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Array of tokens of a text line.

    One trailing carriage return is dropped, then all trailing blanks (U+0020).
    The rest is split at every single blank, so leading or doubled blanks give
    empty tokens; tabs and other white space are not separators. An empty line
    gives one empty token; a line of only blanks gives none.
    """
    no_cr = F.regexp_replace(line, r"\r\z", "")
    trimmed = F.regexp_replace(no_cr, r" +\z", "")
    return (
        F.when((trimmed == F.lit("")) & (no_cr != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def explode_tokens(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (from 1) and ``word``."""
    keep = keep or []
    return lines.select(
        *keep, F.posexplode(tokens(F.col(line_col))).alias("pos0", "word")
    ).select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")
