"""Batch jobs over the click table of a data folder.

Every job takes ``(spark, data_dir)`` plus its parameters, reads whole tables from
``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.records import single_field_document
from clickweave.functions.render import click_line
from clickweave.operators import aggregates, changelog, keyed_state, ranking, timers, watermarks, windows
from clickweave.operators.relational import drop_redeliveries, filter_user_sql, with_event_time
from clickweave.plans.lineage import cut
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, keyed_previous, keyed_row_number
from clickweave.sinks.buffered import deliver_groups
from clickweave.sinks.jdbc import append_jdbc
from clickweave.sinks.search import index_documents
from clickweave.session import configure
from clickweave.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
SESSION_GAP_MS = 1_800_000


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered click row of ``data_dir`` under the declared click schema."""
    configure(spark)
    return read_table(spark, data_dir, "click_events")


def click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks with ``et``: every delivered row, copies included."""
    return with_event_time(clicks(spark, data_dir))


def dedup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``seq``; redelivered copies removed, all columns unchanged."""
    return drop_redeliveries(clicks(spark, data_dir))


def user_filter_view(spark: SparkSession, data_dir: str, user: str = "velmaro", *, view: str | None = None) -> DataFrame:
    """``seq, user, url`` of one user's clicks, through a SQL query over a temporary view.

    With ``view`` the clicks stay open to further SQL under that name.
    """
    return filter_user_sql(clicks(spark, data_dir), user, view)


def click_sql_view(
    spark: SparkSession, data_dir: str, query: str | None = None, *, view: str = "clickTable"
) -> DataFrame:
    """The rows of a caller's SQL ``query`` over all clicks, which stay open to SQL under the name ``view``.

    The default query counts each user's clicks with a url.
    """
    clicks(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(query or f"SELECT `user`, count(url) AS cnt FROM `{view}` GROUP BY `user`")


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's visits: a click more than ``gap_ms`` after the one before it begins a new one.

    Returns ``user, session_start, session_end, clicks, pages, entry_url, exit_url``;
    redelivered copies count once.
    """
    return aggregates.sessions(dedup_clicks(spark, data_dir), gap_ms)


def next_page_suggestions(
    spark: SparkSession, data_dir: str, n: int = 5, gap_ms: int = SESSION_GAP_MS, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``url, row_num, next_url, cnt, share``: the ``n`` pages most often opened straight after each page.

    A step leads from a click to the next one of the same visit; reloads and clicks
    without a url make none. ``share`` is the part of all steps that leave ``url``.
    """
    c = dedup_clicks(spark, data_dir).select("seq", "user", "url", "ts")
    pairs = keyed_previous(c, ["user"], "ts", ["url", "ts"], order_cols=["ts", "seq"], rows_per_bucket=rows_per_bucket)
    steps = pairs.where((F.col("ts") - F.col("prev_ts") <= gap_ms) & (F.col("url") != F.col("prev_url")))
    counts = steps.groupBy(F.col("prev_url").alias("url"), F.col("url").alias("next_url")).agg(F.count(F.lit(1)).alias("cnt"))
    leaving = counts.groupBy("url").agg(F.sum("cnt").alias("steps"))
    ranked = ranking.top_n(counts, n, tie="next_url", partition=["url"]).join(leaving, "url")
    return ranked.select(
        "url", F.col("row_num").cast("int").alias("row_num"), "next_url", "cnt", (F.col("cnt") / F.col("steps")).alias("share")
    )


def user_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user, cnt``: each user's clicks that have a url (0 when all urls are null)."""
    return aggregates.user_click_count(clicks(spark, data_dir))


def user_click_count_changelog(
    spark: SparkSession, data_dir: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, ord, op, user, cnt``: per-user url counts as a change log, one insert or update pair per counted click."""
    return changelog.count_changelog(clicks(spark, data_dir), rows_per_bucket=rows_per_bucket)


def top_users(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """``user, cnt, row_num``: the ``n`` users with most clicks that have a url."""
    counts = aggregates.user_click_count(clicks(spark, data_dir))
    return ranking.top_n_global(counts, n, tie="user").select(
        "user", "cnt", F.col("row_num").cast("int")
    )


def top_users_changelog(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Changes to the top-``n`` user ranking after each hour of arrivals."""
    return changelog.top_n_changelog(
        clicks(spark, data_dir), epoch_ms=HOUR_MS, clock="arrival_ms", key="user", counted="url", n=n
    )


def top_users_hourly(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """``window_start, window_end, user, cnt, row_num`` per event-time hour."""
    with_url = clicks(spark, data_dir).where(F.col("url").isNotNull())
    counts = windows.count_tumbling(with_url, "ts", "user", HOUR_MS)
    ranked = ranking.top_n(counts, n, tie="user", partition=["window_start"])
    return ranked.select("window_start", "window_end", "user", "cnt", F.col("row_num").cast("int"))


def event_time_assign(
    spark: SparkSession, data_dir: str, delay_ms: int = 2_000, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user, url, ts, et, wm``: each click with its event time and the watermark after it (``delay_ms`` of disorder)."""
    return watermarks.event_time_assign(clicks(spark, data_dir), delay_ms, rows_per_bucket=rows_per_bucket)


def click_text_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, line``: each click as ``Event[user='..', url='..', timestamp=..]``."""
    c = clicks(spark, data_dir)
    return c.select("seq", click_line(F.col("user"), F.col("url"), F.col("ts")).alias("line"))


def watermark_audit(
    spark: SparkSession, data_dir: str, delay_ms: int = 5_000, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user, url, ts, watermark, lag_ms, late``: the watermark each click met on arrival and whether it was late."""
    return watermarks.watermark_audit(clicks(spark, data_dir), delay_ms, rows_per_bucket=rows_per_bucket)


def late_row_filter(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 10_000,
    delay_ms: int = 0,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Clicks whose tumbling window was still open on arrival, columns unchanged."""
    return watermarks.open_window_rows(
        clicks(spark, data_dir), size_ms, delay_ms, rows_per_bucket=rows_per_bucket
    )


def keyed_timers(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """``user, kind, at_ms``: an arrival row per click and one timer row per distinct due time ``delay_ms`` later."""
    return timers.keyed_timers(clicks(spark, data_dir), delay_ms)


def previous_event(spark: SparkSession, data_dir: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``seq, user, url, ts, prev_seq, prev_url, prev_ts``: each click with the same user's previous click."""
    return keyed_state.previous_event(clicks(spark, data_dir), rows_per_bucket=rows_per_bucket)


def first_url_latest_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user, first_url, last_ts``: the url of each user's first click and the event time of the last arrived one."""
    return keyed_state.first_url_latest_ts(clicks(spark, data_dir))


def running_event_count(
    spark: SparkSession, data_dir: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user, n, label``: each user's click count after every click, also as ``count:<n>``."""
    return keyed_state.running_event_count(clicks(spark, data_dir), rows_per_bucket=rows_per_bucket)


def event_history(
    spark: SparkSession, data_dir: str, cap: int | None = None, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``user, history``: each user's ``(seq, url, ts)`` history in arrival order, optionally the last ``cap`` entries."""
    return keyed_state.event_history(clicks(spark, data_dir), cap, rows_per_bucket=rows_per_bucket)


def user_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user, url, cnt``: visits per (user, url) over clicks with a url."""
    return aggregates.user_url_counts(clicks(spark, data_dir))


def url_views_tumbling(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 10_000,
    delay_ms: int = 0,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``url, cnt, window_start, window_end``: page views per url, rows of closed windows left out."""
    kept = watermarks.open_window_rows(clicks(spark, data_dir), size_ms, delay_ms, rows_per_bucket=rows_per_bucket)
    return windows.count_tumbling(kept.where(F.col("url").isNotNull()), "ts", "url", size_ms)


def url_views_sliding(spark: SparkSession, data_dir: str, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """``url, cnt, window_start, window_end``: views per url in ``size_ms`` windows sliding by ``slide_ms``; no row dropped."""
    with_url = clicks(spark, data_dir).where(F.col("url").isNotNull())
    return windows.count_sliding(with_url, "ts", "url", size_ms, slide_ms)


def _open_sliding_counts(
    spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int, delay_ms: int, rows_per_bucket: int
) -> DataFrame:
    """Per (sliding window, url) counts of rows whose window was still open when they arrived.

    Clicks without a url are not counted, but move the watermark like any other.
    """
    c = clicks(spark, data_dir).select("seq", "url", "ts")
    with_wm = watermarks.with_met_watermark(c, delay_ms, out="_wm", rows_per_bucket=rows_per_bucket)
    rows = with_wm.where(F.col("url").isNotNull()).select(
        "url", "_wm", F.explode(windows.sliding_starts(F.col("ts"), size_ms, slide_ms)).alias("window_start")
    )
    end = F.col("window_start") + F.lit(size_ms)
    rows = rows.where(F.col("_wm").isNull() | (end - F.lit(1) > F.col("_wm")))
    counts = rows.groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def top_urls_sliding(
    spark: SparkSession,
    data_dir: str,
    n: int = 2,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    delay_ms: int = 0,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``window_start, window_end, url, cnt, row_num``: top ``n`` urls per sliding window."""
    counts = _open_sliding_counts(spark, data_dir, size_ms, slide_ms, delay_ms, rows_per_bucket)
    ranked = ranking.top_n(counts, n, tie="url", partition=["window_start"])
    return ranked.select("window_start", "window_end", "url", "cnt", F.col("row_num").cast("int"))


def top_urls_report(spark: SparkSession, data_dir: str, n: int = 2, **kw) -> DataFrame:
    """``window_end, report``: one text block per sliding window listing its top urls."""
    return ranking.window_report(top_urls_sliding(spark, data_dir, n, **kw))


def user_clicks_processing_time(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """``window_start, user, cnt, window_end``: clicks per user in tumbling windows of the arrival clock."""
    return windows.user_clicks_processing_time(clicks(spark, data_dir), size_ms)


def url_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url, uv, pv, window_start, window_end``: distinct users and views per url and event-time hour."""
    return aggregates.url_unique_visitors(clicks(spark, data_dir), HOUR_MS)


def url_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url, uv_est, pv, window_start, window_end``: as :func:`url_unique_visitors` with sketched distinct users."""
    return aggregates.url_unique_visitors_approx(clicks(spark, data_dir), HOUR_MS)


def top_urls_approx(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``day, url, est``: the ``n`` most viewed urls per UTC day.

    Counts are exact (``est`` equals the true count, inside any allowed error): a
    grouped count with map-side combining, then a per-day top ``n`` whose partial
    limit runs before the shuffle, so each task forwards at most ``n`` urls per day.
    """
    c = clicks(spark, data_dir).where(F.col("url").isNotNull())
    day = F.to_date(F.timestamp_millis(F.col("ts")))
    counts = c.groupBy(day.alias("day"), "url").agg(F.count(F.lit(1)).alias("est"))
    ranked = ranking.top_n(counts, n, by="est", tie="url", partition=["day"])
    return ranked.select("day", "url", "est")


def buffered_groups(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    *,
    make_writer=None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``grp, pos, seq, user, url, ts``: clicks numbered in ``seq`` order and cut into groups of ``size``.

    The last group may be short; bounded input flushes it. With ``make_writer``
    (a factory of objects with ``deliver(group_id, rows)``), every group is also
    delivered once through :func:`clickweave.sinks.buffered.deliver_groups`.
    """
    c = clicks(spark, data_dir).select("seq", "user", "url", "ts")
    numbered = keyed_row_number(c, [], "seq", out="_n", rows_per_bucket=rows_per_bucket)
    groups = numbered.select(
        F.expr(f"(_n - 1) div {size} + 1").alias("grp"),
        F.expr(f"cast((_n - 1) % {size} + 1 as int)").alias("pos"),
        "seq",
        "user",
        "url",
        "ts",
    )
    if make_writer is not None:
        groups = cut(groups)
        deliver_groups(groups, make_writer)
    return groups


def jdbc_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """``user, url``: the rows appended to the relational table, one per click, copies included.

    With a JDBC ``url`` and ``table`` (and caller ``properties`` such as
    credentials) the rows are also appended there in batches of ``batch_size``.
    """
    rows = clicks(spark, data_dir).select("user", "url")
    if url and table:
        append_jdbc(rows, url, table, properties=properties, batch_size=batch_size)
    return rows


def search_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    index: str | None = None,
    make_sender=None,
    batch_docs: int = 500,
) -> DataFrame:
    """``doc_id, source``: one search document per distinct click ``seq``.

    ``doc_id`` is the ``seq`` as text, so a redelivered click overwrites its
    original and a retried bulk request cannot duplicate documents. With an
    ``index`` and ``make_sender`` (see :mod:`clickweave.sinks.search`) the
    documents are also sent in bulk requests of ``batch_docs``.
    """
    c = drop_redeliveries(clicks(spark, data_dir))
    docs = c.select(
        F.col("seq").cast("string").alias("doc_id"),
        single_field_document(F.col("user"), F.col("url")).alias("source"),
    )
    if index and make_sender is not None:
        index_documents(docs, index, make_sender, batch_docs=batch_docs)
    return docs
