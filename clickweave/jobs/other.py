"""Batch jobs over words, CSV landings, readings, scores, marks and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.records import first_value, reading_hash_fields
from clickweave.functions.render import double_text, reading_line
from clickweave.jobs.clicks import HOUR_MS
from clickweave.operators import changelog, count_windows, joins, patterns, ranking, words
from clickweave.operators.funnels import funnel
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET
from clickweave.session import configure
from clickweave.sinks.kv import write_hashes
from clickweave.sources.csv_clicks import parse_click_lines, quarantined, read_click_files, valid_clicks
from clickweave.sources.tables import read_table
from clickweave.streaming.runner import location_for


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


# Words ---------------------------------------------------------------------------------


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of every distinct token over all landed text lines."""
    return words.word_count(_table(spark, data_dir, "word_lines"))


def running_word_count(
    spark: SparkSession, data_dir: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``line_id, pos, word, cnt``: the running count of each token occurrence in line and position order."""
    return words.running_word_count(_table(spark, data_dir, "word_lines"), rows_per_bucket=rows_per_bucket)


# CSV clicks ----------------------------------------------------------------------------


def csv_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed CSV clicks ``line_id, user, url, ts, et`` with a 1 s watermark on ``et``."""
    return valid_clicks(parse_click_lines(_table(spark, data_dir, "click_csv_lines")))


def _ingested(parsed: DataFrame, key: str, folder: str) -> DataFrame:
    """Write parsed lines to the tables ``clicks`` and ``quarantine`` of a new folder, and read the clicks back."""
    parsed.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{folder}/clicks")
    parsed.where(F.col("reason").isNotNull()).select(key, "reason").write.parquet(f"{folder}/quarantine")
    return parsed.sparkSession.read.parquet(f"{folder}/clicks").withWatermark("et", "1 second")


def csv_click_ingest(spark: SparkSession, data_dir: str, *, location: str | None = None) -> DataFrame:
    """``line_id, user, url, ts, et``: valid CSV clicks, written to ``<location>/clicks``.

    Malformed lines go to ``<location>/quarantine`` with ``line_id`` and ``reason``.
    """
    parsed = parse_click_lines(_table(spark, data_dir, "click_csv_lines"))
    return _ingested(parsed, "line_id", location_for(spark, "csv_click_ingest", location).root)


def csv_click_files(spark: SparkSession, folder: str, *, location: str | None = None) -> DataFrame:
    """``user, url, ts, et`` of the valid lines of all CSV click files in ``folder``.

    They are written to ``<location>/clicks``, malformed lines to ``<location>/quarantine``
    with the file that holds them and the reason.
    """
    configure(spark)
    parsed = read_click_files(spark, folder)
    clicks = _ingested(parsed, "file_name", location_for(spark, "csv_click_files", location).root)
    return clicks.select("user", "url", "ts", "et")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, reason`` of the malformed CSV lines."""
    return quarantined(parse_click_lines(_table(spark, data_dir, "click_csv_lines")))


def csv_top_users(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """``user, cnt, row_num``: the ``n`` users with most valid CSV clicks."""
    rows = csv_clicks(spark, data_dir)
    counts = rows.groupBy("user").agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.top_n_global(counts, n, tie="user").select("user", "cnt", F.col("row_num").cast("int"))


def csv_top_users_changelog(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """``epoch_end, op, row_num, ord, user, cnt``: changes to the CSV top-``n`` ranking per event-time hour."""
    rows = csv_clicks(spark, data_dir).withColumn("_et_ms", F.unix_millis("et"))
    return changelog.top_n_changelog(rows, epoch_ms=HOUR_MS, clock="_et_ms", key="user", counted=None, n=n)


# Readings ------------------------------------------------------------------------------


def reading_hash_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, hash_key, fields``: the string hash each reading writes, null fields left out."""
    r = _table(spark, data_dir, "readings")
    return r.select(
        "seq",
        F.col("ts").cast("string").alias("hash_key"),
        reading_hash_fields(F.col("ts"), F.col("num"), F.col("value_list")).alias("fields"),
    )


def reading_kv_final(
    spark: SparkSession,
    data_dir: str,
    *,
    make_client=None,
    text_out: str | None = None,
    ttl_s: int = 120,
) -> DataFrame:
    """``hash_key, timestamp, num, value_list``: the hash each key holds after all writes.

    Each field comes from the highest-``seq`` reading that wrote it (a null field is
    not written). Reduced per key with order-aware aggregates before any text is
    rendered, so doubles are formatted once per key, not once per reading.

    With ``make_client`` (see :mod:`clickweave.sinks.kv`) every reading is also
    written to the store as a hash with a ``ttl_s`` expiry, in ``seq`` order per
    key; with ``text_out`` every reading is also written there as its text line.
    """
    r = _table(spark, data_dir, "readings")
    if make_client is not None:
        write_hashes(reading_hash_fields_job(spark, data_dir), make_client, ttl_s=ttl_s)
    if text_out:
        reading_text_render(spark, data_dir).select(F.col("line").alias("value")).write.mode("append").text(text_out)
    first = first_value(F.col("value_list"))
    per_key = r.groupBy("ts").agg(
        F.max_by("num", F.when(F.col("num").isNotNull(), F.col("seq"))).alias("num"),
        F.max_by(first, F.when(first.isNotNull(), F.col("seq"))).alias("first"),
    )
    return per_key.select(
        F.col("ts").cast("string").alias("hash_key"),
        F.col("ts").cast("string").alias("timestamp"),
        F.col("num").cast("string").alias("num"),
        double_text(F.col("first")).alias("value_list"),
    )


def reading_text_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, line``: each reading as its ``MyData{...}`` text line."""
    r = _table(spark, data_dir, "readings")
    return r.select("seq", reading_line(F.col("key_id"), F.col("ts"), F.col("num"), F.col("value_list")).alias("line"))


# Scores --------------------------------------------------------------------------------


def count_window_reduce(
    spark: SparkSession, data_dir: str, size: int = 2, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``class_id, win, name, score``: per full window of ``size`` scores, the first name and the score sum."""
    return count_windows.count_window_first_sum(
        _table(spark, data_dir, "class_scores"), size, rows_per_bucket=rows_per_bucket
    )


def count_window_aggregate(
    spark: SparkSession,
    data_dir: str,
    size: int = 3,
    seed: int = 1000,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``class_id, win, total``: per full window of ``size`` scores, ``seed`` plus the score sum."""
    return count_windows.count_window_seeded_sum(
        _table(spark, data_dir, "class_scores"), size, seed, rows_per_bucket=rows_per_bucket
    )


def count_window_process(
    spark: SparkSession, data_dir: str, size: int = 1, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``class_id, win, name, score``: per full window of ``size`` scores, the last name and the score sum."""
    return count_windows.count_window_last_sum(
        _table(spark, data_dir, "class_scores"), size, rows_per_bucket=rows_per_bucket
    )


# Marks ---------------------------------------------------------------------------------


def stream_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, left_seq, left_ts, right_seq, right_ts``: every left/right mark pair with an equal key."""
    left, right = joins.split_sides(_table(spark, data_dir, "stream_marks"))
    return joins.inner_join_history(left, right)


def stream_join_time_bounded(spark: SparkSession, data_dir: str, bound_ms: int = 60_000) -> DataFrame:
    """As :func:`stream_inner_join`, keeping pairs whose event times are at most ``bound_ms`` apart."""
    left, right = joins.split_sides(_table(spark, data_dir, "stream_marks"))
    return joins.inner_join_time_bounded(left, right, bound_ms)


# Actions -------------------------------------------------------------------------------


def active_rule_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_broadcast_rules: int = joins.MAX_INLINE_RULES,
) -> DataFrame:
    """``seq, user_id, action, rule_id, action1, action2``: each action with the rule version in force."""
    return patterns.active_rule_lookup(
        _table(spark, data_dir, "user_actions"),
        _table(spark, data_dir, "pattern_rules"),
        rows_per_bucket=rows_per_bucket,
        max_broadcast_rules=max_broadcast_rules,
    )


def behavior_pattern(
    spark: SparkSession, data_dir: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user_id, rule_id, action1, action2``: actions completing the two-step pattern in force."""
    return patterns.behavior_pattern(
        _table(spark, data_dir, "user_actions"),
        _table(spark, data_dir, "pattern_rules"),
        rows_per_bucket=rows_per_bucket,
    )



def purchase_funnel(
    spark: SparkSession, data_dir: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``day, step, action, users``: users who went from viewing to cart, order and payment within a day."""
    actions = _table(spark, data_dir, "user_actions")
    return funnel(actions, ["view", "cart", "order", "pay"], rows_per_bucket=rows_per_bucket)
