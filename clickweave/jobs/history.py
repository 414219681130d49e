"""The click history over both sources, and what is corrected or reported from it.

The history is a table split by day that grows by repeated loads. A load adds the
rows that are not there yet and changes nothing else, so it can be repeated after a
failure, and portions can come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import FIRST_DAY, LAST_DAY, day_number, utc_day
from clickweave.jobs.clicks import clicks, url_views_tumbling
from clickweave.operators.windows import count_tumbling
from clickweave.plans.lineage import cut
from clickweave.sources.csv_clicks import parse_click_lines, quarantined
from clickweave.sources.tables import read_table
from clickweave.streaming.jobs import latest_per_key, write_batch
from clickweave.streaming.runner import location_for, read_parquet_or_empty

HISTORY = "source string, source_id bigint, user string, url string, ts bigint, day date"
ID = ["source", "source_id"]
VIEWS = "url string, window_start bigint, window_end bigint, cnt bigint"
CORRECTIONS = "url string, window_start bigint, window_end bigint, live_cnt bigint, full_cnt bigint"


def history_rows(live: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Clicks of both sources under the columns of the history; copies are still in."""
    valid = parsed_lines.where(F.col("reason").isNull())
    sources = [(live, "stream", "seq"), (valid, "csv", "line_id")]
    both = [
        df.select(F.lit(name).alias("source"), F.col(key).alias("source_id"), "user", "url", "ts", utc_day(F.col("ts")).alias("day"))
        for df, name, key in sources
    ]
    return both[0].unionByName(both[1])


def add_to_history(rows: DataFrame, table: str) -> None:
    """Append the rows whose ``source`` and ``source_id`` are not in the table yet.

    Only the days that the rows span are read. One load at a time may run on a table.
    """
    first, last = rows.agg(F.min("day"), F.max("day")).first()
    stored = read_parquet_or_empty(rows.sparkSession, table, HISTORY)
    known = stored.where(F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last)))
    fresh = rows.dropDuplicates(ID).join(known.select(*ID), ID, "left_anti")
    # The days of a portion may be few, so the rows of a day are spread over several files.
    spread = F.pmod(F.xxhash64(*ID), F.lit(rows.sparkSession.sparkContext.defaultParallelism))
    fresh.repartition("day", spread).write.mode("append").partitionBy("day").parquet(table)


def click_history_load(spark: SparkSession, data_dir: str, *, location: str | None = None) -> DataFrame:
    """``source, source_id, user, url, ts, day``: all clicks of both sources, once each.

    Writes ``<location>/history``, split by day, and the malformed CSV lines with their
    reason to ``<location>/quarantine``. Later loads into one location add what is new.
    """
    loc = location_for(spark, "click_history_load", location)
    live = clicks(spark, data_dir)
    parsed = parse_click_lines(read_table(spark, data_dir, "click_csv_lines"))
    add_to_history(history_rows(live, parsed), loc.side("history"))
    bad = "line_id bigint, reason string"
    refused = read_parquet_or_empty(spark, loc.side("quarantine"), bad)
    quarantined(parsed).join(refused, "line_id", "left_anti").write.mode("append").parquet(loc.side("quarantine"))
    return read_parquet_or_empty(spark, loc.side("history"), HISTORY).select("source", "source_id", "user", "url", "ts", "day")


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_day, day_no, users``: how many of the users first seen on a day come back ``day_no`` days later.

    A user's days are bits, 64 days to a number, which every task combines before
    the rows of a user meet.
    """
    live = clicks(spark, data_dir).select("user", "ts")
    lines = parse_click_lines(read_table(spark, data_dir, "click_csv_lines")).where(F.col("reason").isNull())
    days = live.unionByName(lines.select("user", "ts")).select("user", day_number(F.col("ts")).alias("day"))
    days = days.where(F.col("day").between(FIRST_DAY, LAST_DAY))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("day").bitwiseAND(63).cast("int"))
    masks = days.groupBy("user", F.shiftright("day", 6).alias("part")).agg(F.bit_or(bit).alias("bits"))
    seen = masks.select(
        "user", F.explode(F.expr("transform(filter(sequence(0, 63), i -> getbit(bits, i) = 1), i -> part * 64 + i)")).alias("day")
    )
    per_user = seen.groupBy("user").agg(F.array_sort(F.collect_list("day")).alias("days"))
    first = F.col("days")[0]
    visits = per_user.select(first.alias("first"), F.explode("days").alias("day"))
    return visits.groupBy("first", "day").agg(F.count(F.lit(1)).alias("users")).select(
        F.date_from_unix_date(F.col("first").cast("int")).alias("first_day"),
        (F.col("day") - F.col("first")).cast("int").alias("day_no"),
        "users",
    )


def live_views(spark: SparkSession, table: str) -> DataFrame:
    """``url, window_start, window_end, cnt``: the stored page views as they stand after all corrections."""
    stored = read_parquet_or_empty(spark, table, f"{VIEWS}, batch_id int")
    return latest_per_key(stored, ["url", "window_start", "window_end"], ["cnt"])


def correct_views(history: DataFrame, table: str, report: str, size_ms: int = 10_000) -> DataFrame:
    """Bring stored page views to the full counts of ``history``; return the windows and urls that changed.

    The changed counts go into a part of the table of their own, which readers prefer
    to earlier ones. With nothing to correct, nothing is written.
    """
    spark = history.sparkSession
    counted = count_tumbling(history.where(F.col("url").isNotNull()), "ts", "url", size_ms)
    live = live_views(spark, table).withColumnRenamed("cnt", "live_cnt")
    both = counted.join(live, ["url", "window_start", "window_end"], "left")
    changed = both.select(
        "url", "window_start", "window_end", F.coalesce("live_cnt", F.lit(0)).alias("live_cnt"), F.col("cnt").alias("full_cnt")
    ).where("live_cnt != full_cnt")
    changed = cut(changed)
    if not changed.isEmpty():
        last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
        # The report first: a run that stops in between is repeated with the same difference.
        write_batch(changed, report, last + 1)
        write_batch(changed.select("url", "window_start", "window_end", F.col("full_cnt").alias("cnt")), table, last + 1)
    return changed


def late_view_backfill(spark: SparkSession, data_dir: str, *, location: str | None = None) -> DataFrame:
    """``url, window_start, window_end, live_cnt, full_cnt`` where the live page views missed late clicks.

    The live counts are stored in ``<location>/views`` unless they are there already, and
    then corrected; :func:`live_views` reads them. A second run finds nothing to correct.
    """
    loc = location_for(spark, "late_view_backfill", location)
    history = clicks(spark, data_dir)
    if read_parquet_or_empty(spark, loc.side("views"), VIEWS).isEmpty():
        live = url_views_tumbling(spark, data_dir).select("url", "window_start", "window_end", "cnt")
        write_batch(live, loc.side("views"), 0)
    return correct_views(history, loc.side("views"), loc.side("corrections"))
