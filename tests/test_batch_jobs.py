"""Batch jobs against the DuckDB statements that state their results, over the shipped tables."""

import pytest
from clickweave.jobs import other as O
from clickweave.jobs import sql as result_sql
from tests.compare import diff, duck_rows, spark_rows


def _check(spark, data_dir, job, statement, kwargs):
    got = spark_rows(job(spark, data_dir, **kwargs))
    want = duck_rows(data_dir, result_sql.load(statement))
    assert got == want, diff(got, want)


def test_rule_lookup_without_broadcast(spark, sf001):
    got = spark_rows(O.active_rule_lookup(spark, sf001, max_broadcast_rules=1, rows_per_bucket=900))
    want = duck_rows(sf001, result_sql.load("actions_with_rule"))
    assert got == want, diff(got, want)
