"""Inputs that do not match the declared schema are rejected, not coerced (tables made up for the test)."""

import os

import pytest
from clickweave.sources.tables import SchemaMismatch, read_table


def _bad_clicks(spark, folder):
    # ts stored as text instead of BIGINT.
    spark.createDataFrame([(1, "u", "./a", "1000", 1000)], "seq bigint, user string, url string, ts string, arrival_ms bigint").write.parquet(
        os.path.join(folder, "click_events.parquet")
    )


def test_batch_read_rejects_a_mistyped_column(spark, scratch_dir):
    _bad_clicks(spark, scratch_dir)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "click_events")


def test_batch_read_rejects_a_missing_column(spark, scratch_dir):
    spark.createDataFrame([(1, "u")], "seq bigint, user string").write.parquet(os.path.join(scratch_dir, "click_events.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "click_events")


CLICK = "seq bigint, user string, url string, ts bigint, arrival_ms bigint"
