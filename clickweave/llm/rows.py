"""Keys and packing that keep a document's own columns apart from working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def document_key(id_col: str, text_col: str) -> Column:
    """A never-null key of a document, equal only for rows with equal id and text.

    Struct fields that are null compare as equal, so documents without an id join too.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def packed(df: DataFrame) -> Column:
    """The whole row as one column, so that no working column can clash with its names."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)
