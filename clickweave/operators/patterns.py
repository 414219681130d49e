"""Two-step behaviour patterns: a user's previous and current action against the rule in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import active_rule_join
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, keyed_previous


def behavior_pattern(
    actions: DataFrame, rules: DataFrame, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``seq, user_id, rule_id, action1, action2`` for every match.

    A row matches when the user's directly preceding row has ``action1`` and the
    row has ``action2`` of the rule in force at the row's ``seq``. The previous
    action moves on at every row, matched or not; null actions never match.
    Matches may overlap and never time out.
    """
    base = actions.select("seq", "user_id", "action")
    with_prev = keyed_previous(base, ["user_id"], "seq", ["action"], rows_per_bucket=rows_per_bucket)
    with_rule = active_rule_join(with_prev, rules, rows_per_bucket=rows_per_bucket)
    hit = (F.col("prev_action") == F.col("action1")) & (F.col("action") == F.col("action2"))
    return with_rule.where(F.coalesce(hit, F.lit(False))).select(
        "seq", "user_id", "rule_id", "action1", "action2"
    )


def active_rule_lookup(actions: DataFrame, rules: DataFrame, **kw) -> DataFrame:
    """``seq, user_id, action, rule_id, action1, action2``: each action with the rule in force."""
    return active_rule_join(actions.select("seq", "user_id", "action"), rules, **kw).select(
        "seq", "user_id", "action", "rule_id", "action1", "action2"
    )
