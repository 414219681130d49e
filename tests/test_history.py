"""The click history and its reports: laws, results stated in SQL, and portions in any order."""

import os

import pytest
from pyspark.sql import functions as F

from clickweave.jobs import clicks as J
from clickweave.jobs import history as H
from clickweave.jobs import other as O
from clickweave.sources.tables import read_table
from tests.compare import diff, spark_rows

DAY = 86_400_000


def same(got, want):
    assert got == want, diff(got, want)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_portions_in_any_order_give_one_history(spark, odd, scratch_dir):
    whole = spark_rows(H.click_history_load(spark, odd))
    clicks, lines = (read_table(spark, odd, t) for t in ("click_events", "click_csv_lines"))
    # Each click lands in two of the three portions, the later ones first.
    for i in (2, 0, 1):
        portion = os.path.join(scratch_dir, f"portion{i}")
        clicks.where(F.col("seq") % 3 != i).write.parquet(f"{portion}/click_events.parquet")
        lines.where(F.col("line_id") % 3 == i).write.parquet(f"{portion}/click_csv_lines.parquet")
        out = H.click_history_load(spark, portion, location=f"{scratch_dir}/job")
    same(spark_rows(out), whole)
    same(spark_rows(H.click_history_load(spark, odd, location=f"{scratch_dir}/job")), whole)
    refused = spark.read.parquet(f"{scratch_dir}/job/quarantine")
    same(spark_rows(refused), spark_rows(O.csv_quarantine(spark, odd)))


def test_corrected_views_are_complete_and_stay_so(spark, sf001, scratch_dir):
    changed = H.late_view_backfill(spark, sf001, location=scratch_dir)
    clicks = J.clicks(spark, sf001).where(F.col("url").isNotNull())
    dropped = clicks.count() - J.url_views_tumbling(spark, sf001).agg(F.sum("cnt")).first()[0]
    assert changed.agg(F.sum(F.col("full_cnt") - F.col("live_cnt"))).first()[0] == dropped > 0
    full = H.count_tumbling(clicks, "ts", "url", 10_000).select("url", "window_start", "window_end", "cnt")
    same(spark_rows(H.live_views(spark, f"{scratch_dir}/views")), spark_rows(full))
    assert H.late_view_backfill(spark, sf001, location=scratch_dir).isEmpty()


def reached(rows, steps=("view", "cart", "order", "pay")):
    """``(day, step) -> users`` by trying every first step and the earliest rows after it."""
    users, days = {}, set()
    by_user = {}
    for r in sorted({(r.user_id, r.ts, r.seq, r.action) for r in rows}, key=lambda r: (r[1], r[2])):
        by_user.setdefault(r[0], []).append(r)
    for user, own in by_user.items():
        for i, (_, start, _, action) in enumerate(own):
            if action != steps[0]:
                continue
            day, at = start // DAY, i
            days.add(day)
            for k, step in enumerate(steps, 1):
                at = next((x for x in range(at, len(own)) if own[x][3] == step), None)
                if at is None or own[at][1] - start > DAY:
                    break
                users.setdefault((day, k), set()).add(user)
    return {(d, k): len(users.get((d, k), ())) for d in days for k in range(1, len(steps) + 1)}


@pytest.mark.parametrize("size", [300, 2_000_000])
def test_funnel_equals_a_search_over_all_chains(spark, folder, size):
    rows = O.purchase_funnel(spark, folder, rows_per_bucket=size).collect()
    got = {((r.day.toordinal() - 719_163), r.step): r.users for r in rows}
    assert len(rows) == len(got)
    assert got == reached(read_table(spark, folder, "user_actions").collect())


def test_funnel_at_the_limit_of_the_day_and_with_equal_times(spark, scratch_dir):
    # Made-up actions: exactly 24 hours apart, 1 ms more, and two of one time whose seq decides.
    rows = [(1, "ada", "view", 5), (2, "ada", "cart", DAY + 5), (3, "bo", "view", 5), (4, "bo", "cart", DAY + 6)]
    rows += [(5, "cy", "cart", 9), (6, "cy", "view", 9), (7, "di", "view", 9), (8, "di", "cart", 9), (9, "di", None, 9)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, action string, ts bigint")
    df.write.parquet(f"{scratch_dir}/user_actions.parquet")
    got = [(str(r.day), r.step, r.action, r.users) for r in O.purchase_funnel(spark, scratch_dir).orderBy("step").collect()]
    assert got == [("1970-01-01", 1, "view", 4), ("1970-01-01", 2, "cart", 2), ("1970-01-01", 3, "order", 0), ("1970-01-01", 4, "pay", 0)]
