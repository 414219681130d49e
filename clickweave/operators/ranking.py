"""Top-N rankings: global and per window, ties broken by key ascending.

``row_number() <= n`` over a window lets Spark plan a partial group limit before
the shuffle, so each task forwards at most ``n`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.render import datetime_millis


def top_n(
    counts: DataFrame,
    n: int,
    *,
    by: str = "cnt",
    tie: str,
    partition: Sequence[str] = (),
    out: str = "row_num",
) -> DataFrame:
    """Keep the ``n`` best rows per ``partition`` by ``by`` descending, then ``tie`` ascending."""
    w = Window.partitionBy(*partition).orderBy(F.col(by).desc(), F.col(tie).asc())
    return counts.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def top_n_global(counts: DataFrame, n: int, *, by: str = "cnt", tie: str, out: str = "row_num") -> DataFrame:
    """Global top ``n``: a take-ordered step (per-task top n, then one merge of n rows per task)."""
    best = counts.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(n)
    # Numbering n rows needs no distribution: a single partition of at most n rows.
    w = Window.orderBy(F.col(by).desc(), F.col(tie).asc())
    return best.withColumn(out, F.row_number().over(w))


def window_report(ranked: DataFrame, *, label: str = "url", count: str = "cnt") -> DataFrame:
    """One text block per window: ``window end: <date-time>`` then ``No<rank> url:<u> views:<c>`` lines."""
    line = F.format_string("No%d url:%s views:%d", F.col("row_num"), F.col(label), F.col(count))
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("row_num", line.alias("line")))).alias("lines")
    )
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    header = F.concat(F.lit("window end: "), datetime_millis(F.col("window_end")))
    return per_window.select("window_end", F.concat_ws("\n", header, body).alias("report"))
