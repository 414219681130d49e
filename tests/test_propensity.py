"""The chance of a payment: better than the usual share, and blind to what comes later."""

import math

from pyspark.sql import functions as F

from clickweave.jobs.propensity import CUTOFF_MS, pay_propensity
from clickweave.sources.tables import read_table

DAY = 86_400_000


def loss(pairs):
    return -sum(math.log(p if paid else 1 - p) for p, paid in pairs) / len(pairs)


def test_scores_beat_the_share_of_payers_and_know_nothing_of_later_rows(spark, sf001, scratch_dir):
    actions = read_table(spark, sf001, "user_actions")
    rows = pay_propensity(spark, sf001).collect()
    before = {r.user_id for r in actions.where(F.col("ts") < CUTOFF_MS).collect()}
    paying = actions.where((F.col("action") == "pay") & F.col("ts").between(CUTOFF_MS, CUTOFF_MS + DAY - 1))
    payers = {r.user_id for r in paying.collect()}
    assert sorted(r.user_id for r in rows) == sorted(before)
    assert all(r.paid == (r.user_id in payers) for r in rows)
    share = sum(r.paid for r in rows) / len(rows)
    ours = loss([(min(max(r.score, 0.001), 0.999), r.paid) for r in rows])
    assert ours <= 0.9 * loss([(share, r.paid) for r in rows])

    earlier = actions.where(F.col("ts") < CUTOFF_MS)
    earlier.write.parquet(f"{scratch_dir}/user_actions.parquet")
    again = {r.user_id: r for r in pay_propensity(spark, scratch_dir).collect()}
    assert not any(r.paid for r in again.values())
    assert all(math.isclose(again[r.user_id].score, r.score, abs_tol=1e-6) for r in rows)


def test_without_a_past_to_learn_from(spark, scratch_dir):
    # Made-up actions of the last hours before the cutoff.
    rows = [(1, "ada", "view", CUTOFF_MS - 1), (2, "ada", "pay", CUTOFF_MS), (3, "bo", "pay", CUTOFF_MS)]
    spark.createDataFrame(rows, "seq bigint, user_id string, action string, ts bigint").write.parquet(f"{scratch_dir}/user_actions.parquet")
    assert [tuple(r) for r in pay_propensity(spark, scratch_dir).collect()] == [("ada", 0.5, True)]
