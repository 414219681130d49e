"""Joins of two tagged streams and the as-of lookup of the rule in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.plans.broadcast import small_enough
from clickweave.plans.scans import DEFAULT_ROWS_PER_BUCKET, carry_forward_last


def split_sides(marks: DataFrame, left_tag: str = "stream-1", right_tag: str = "stream-2") -> tuple[DataFrame, DataFrame]:
    """Left and right rows of a tagged mark table; other tags are ignored."""
    left = marks.where(F.col("tag") == left_tag).select(
        "key", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts")
    )
    right = marks.where(F.col("tag") == right_tag).select(
        "key", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts")
    )
    return left, right


def inner_join_history(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every (left, right) pair with an equal key, over the whole history.

    A shuffled equi-join; adaptive execution splits a hot key's partition into
    several tasks (skew join), since a key's output is its left rows times its
    right rows whatever the plan.
    """
    joined = left.join(right, "key", "inner")
    return joined.select("key", "left_seq", "left_ts", "right_seq", "right_ts")


def inner_join_time_bounded(left: DataFrame, right: DataFrame, bound_ms: int = 60_000) -> DataFrame:
    """Pairs with an equal key and ``|left_ts - right_ts| <= bound_ms``.

    Event time is cut into slices of ``bound_ms``: a right row can only pair with
    left rows of its own or a neighbouring slice, so the left side is replicated to
    three slices and the join runs on (key, slice). A hot key is spread over its
    time slices instead of landing in one task.
    """
    if bound_ms < 1:
        raise ValueError("bound must be at least 1 ms")
    def slice_of(c: str):
        return F.floor(F.col(c) / F.lit(bound_ms)).cast("long")

    lhs = left.withColumn("_slice", F.explode(F.array(*[slice_of("left_ts") + F.lit(d) for d in (-1, 0, 1)])))
    rhs = right.withColumn("_slice", slice_of("right_ts"))
    joined = lhs.join(rhs, ["key", "_slice"], "inner")
    close = F.abs(F.col("left_ts") - F.col("right_ts")) <= F.lit(bound_ms)
    return joined.where(close).select("key", "left_seq", "left_ts", "right_seq", "right_ts")


def rule_versions(rules: DataFrame) -> DataFrame:
    """``valid_from, rule_id, action1, action2``: the one rule that wins at each start value.

    Among rules starting at the same value the larger ``rule_id`` wins; a rule is in
    force from its start until the next start value.
    """
    winners = rules.groupBy("valid_from").agg(
        F.max_by(F.struct("rule_id", "action1", "action2"), "rule_id").alias("r")
    )
    return winners.select("valid_from", "r.rule_id", "r.action1", "r.action2")


MAX_INLINE_RULES = 64


def active_rule_join(
    events: DataFrame,
    rules: DataFrame,
    *,
    order: str = "seq",
    max_broadcast_rules: int = MAX_INLINE_RULES,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach ``rule_id, action1, action2`` of the rule in force at each event's ``order`` value.

    With at most ``max_broadcast_rules`` rule versions (checked with a bounded
    count), their start values become a generated range lookup giving each event
    a rule index, and the rules are joined by a broadcast hash join on that index.
    With more versions, rule starts are merged into the event order and carried
    forward with a split scan, so neither side is ever shipped whole.
    """
    ranges = rule_versions(rules)
    if small_enough(ranges, max_broadcast_rules):
        starts = sorted(r["valid_from"] for r in ranges.select("valid_from").collect())
        pos = F.col(order)
        index = F.lit(None).cast("int")
        for i, start in enumerate(starts):
            # Later starts are tested first: the outermost branch holds the latest start.
            index = F.when(pos >= F.lit(start), F.lit(i)).otherwise(index)
        # At most max_broadcast_rules rows: numbering them in one partition is fine.
        indexed = ranges.select(
            (F.dense_rank().over(Window.orderBy("valid_from")) - 1).cast("int").alias("_rule_ix"),
            "rule_id",
            "action1",
            "action2",
        )
        tagged = events.withColumn("_rule_ix", index)
        return tagged.join(F.broadcast(indexed), "_rule_ix", "left").drop("_rule_ix")
    # As-of merge: rule starts sort before events at the same position.
    rule_type = "struct<rule_id:bigint,action1:string,action2:string>"
    event_rows = events.select(
        F.col(order).alias("_pos"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(rule_type).alias("_rule"),
        F.struct(*events.columns).alias("_event"),
    )
    event_type = event_rows.schema["_event"].dataType.simpleString()
    rule_rows = ranges.select(
        F.col("valid_from").alias("_pos"),
        F.lit(0).alias("_kind"),
        F.struct("rule_id", "action1", "action2").alias("_rule"),
        F.lit(None).cast(event_type).alias("_event"),
    )
    merged = event_rows.unionByName(rule_rows)
    filled = carry_forward_last(
        merged, "_pos", ["_pos", "_kind"], "_rule", out="_active", rows_per_bucket=rows_per_bucket
    )
    return filled.where(F.col("_kind") == 1).select(
        "_event.*",
        F.col("_active.rule_id").alias("rule_id"),
        F.col("_active.action1").alias("action1"),
        F.col("_active.action2").alias("action2"),
    )
