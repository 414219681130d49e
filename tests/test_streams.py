"""Streaming jobs: same final result as batch over several micro-batches and across restarts."""

import os

import pytest

from clickweave.jobs import clicks as J
from clickweave.sources.tables import read_table
from tests.compare import diff, spark_rows
from tests.streams import land, split_by


def _halves(spark, data_dir, table, order="seq"):
    df = read_table(spark, data_dir, table)
    cut = df.approxQuantile(order, [0.5], 0.0)[0]
    return split_by(df, order, int(cut))


def _run_twice(spark, data_dir, table, job, scratch, parts=3, last_kw=None, **kw):
    """Land half the rows, drain, stop; land the rest, resume from the same location."""
    first, second = _halves(spark, data_dir, table)
    landing = os.path.join(scratch, "landing")
    location = os.path.join(scratch, "job")
    land(first, landing, parts)
    job(spark, data_dir, landing=landing, location=location, max_files_per_trigger=1, **kw)
    land(second, landing, parts)
    return job(spark, data_dir, landing=landing, location=location, max_files_per_trigger=1, **kw, **(last_kw or {}))


def _same(a, b):
    got, want = spark_rows(a), spark_rows(b)
    assert got == want, diff(got, want)


def test_sql_view_over_a_stream(spark, sf0001, scratch_dir):
    from clickweave.operators.relational import filter_user_sql
    from clickweave.sources.tables import read_table_stream

    stream = filter_user_sql(read_table_stream(spark, sf0001, "click_events"), "velmaro")
    assert stream.isStreaming
    out = os.path.join(scratch_dir, "out")
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    _same(spark.read.parquet(out), J.user_filter_view(spark, sf0001))


CLICK = "seq bigint, user string, url string, ts bigint, arrival_ms bigint"


def _land_clicks(spark, rows, folder):
    """One file per click, read in the order given; the clicks are made up for the tests."""
    for row in rows:
        spark.createDataFrame([row], CLICK).coalesce(1).write.mode("append").parquet(folder)
