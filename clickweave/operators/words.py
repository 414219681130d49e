"""Word counts over text lines: final counts and per-occurrence running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import explode_tokens
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, keyed_row_number


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, cnt``: occurrences of every distinct token over all lines (one shuffle, map-side combine)."""
    tokens = explode_tokens(lines, line_col)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(
    lines: DataFrame,
    *,
    line_col: str = "line",
    order: str = "line_id",
    before: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``line_id, pos, word, cnt``: the count of the word so far at each occurrence.

    Order is ``line_id`` then token position. A frequent word is numbered in
    pieces by line range and the pieces are offset by the counts before them, so
    no task sees all of its occurrences. ``before`` has each ``word`` and its number
    ``n`` of earlier occurrences.
    """
    tokens = explode_tokens(lines, line_col, keep=[order])
    numbered = keyed_row_number(
        tokens, ["word"], order, [order, "pos"], out="cnt", before=before, rows_per_bucket=rows_per_bucket
    )
    return numbered.select(F.col(order).alias("line_id"), "pos", "word", "cnt")
