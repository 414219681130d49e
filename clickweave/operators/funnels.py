"""Funnels: how many users take a list of steps in order, within a limited time of the first.

For a given first day it is enough to know, at each row, the latest time at which a
chain of the steps so far may have started: no other start can come closer to the
rows that follow. These latest starts are running maxima, so a user's rows can be
cut into ranges of time: each range is summed up by the starts that it adds and by
the steps with which it prolongs earlier chains, and the summaries are scanned in
order. A user with very many rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import DAY_MS, day_number
from clickweave.plans.scans import BUCKET, DEFAULT_ROWS_PER_BUCKET, order_buckets

KEY = ["user", "day"]


def _latest(*starts: Column | None) -> Column:
    known = [s for s in starts if s is not None]
    return F.greatest(*known) if len(known) > 1 else known[0]


def _added_by_range(rows: DataFrame, n: int) -> DataFrame:
    """Per range: ``from0_<j>``, the latest start of steps 1 to j inside it, and ``from<i>_<j>``,
    1 if a chain of i steps before the range goes on to step j in it."""
    so_far = Window.partitionBy(*KEY, BUCKET).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    found = []
    for i in range(n - 1):
        start = F.col("ts") if i == 0 else F.lit(1)
        for j in range(i + 1, n):
            name = f"from{i}_{j}"
            rows = rows.withColumn(name, F.when(F.col("step") == j, start))
            start = F.max(name).over(so_far)
            found.append(F.max(name).alias(name))
    return rows.groupBy(*KEY, BUCKET).agg(*found)


def _before_range(added: DataFrame, n: int) -> DataFrame:
    """Per range: ``before<j>``, the latest start of a chain of steps 1 to j in all earlier ranges."""
    earlier = Window.partitionBy(*KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    for j in range(1, n):
        prolonged = [F.when(F.col(f"from{i}_{j}").isNotNull(), F.col(f"before{i}")) for i in range(1, j)]
        added = added.withColumn(f"with{j}", _latest(F.col(f"from0_{j}"), *prolonged))
        added = added.withColumn(f"before{j}", F.max(f"with{j}").over(earlier))
    return added.select(*KEY, BUCKET, *[f"before{j}" for j in range(1, n)])


def funnel(
    actions: DataFrame,
    steps: Sequence[str],
    within_ms: int = DAY_MS,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``day, step, action, users``: distinct users that reach each step, by the UTC day of the first.

    ``actions`` has ``user_id``, ``action``, ``ts`` and ``seq``, by which rows of one
    time are ordered. Other actions may lie between the steps; null and unlisted ones
    are no step, and repeated rows make no difference. The last step taken lies at
    most ``within_ms`` after the first. A day without a first step gives no row.
    """
    n = len(steps)
    step = F.coalesce(*[F.when(F.col("action") == a, i + 1) for i, a in enumerate(steps)])
    at = day_number(F.col("ts"))
    # A later step counts for every day on which its chain may have started.
    reach = at - F.when(F.col("step") == 1, 0).otherwise(-(-within_ms // DAY_MS))
    rows = (
        actions.select(F.col("user_id").alias("user"), "ts", "seq", step.alias("step"))
        .where(F.col("step").isNotNull())
        .select("*", F.explode(F.sequence(reach, at)).alias("day"))
    )
    rows, _ = order_buckets(rows, "ts", rows_per_bucket=rows_per_bucket)
    chains = rows.join(_before_range(_added_by_range(rows, n), n), [*KEY, BUCKET])
    so_far = Window.partitionBy(*KEY, BUCKET).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("ts")
    for j in range(1, n + 1):
        chains = chains.withColumn(f"start{j}", F.when(F.col("step") == j, start))
        if j < n:
            start = _latest(F.col(f"before{j}"), F.max(f"start{j}").over(so_far))
    reached = F.greatest(F.lit(0), *[F.when(F.col("ts") - F.col(f"start{j}") <= within_ms, j) for j in range(1, n + 1)])
    furthest = chains.groupBy(*KEY).agg(F.max(reached).alias("furthest")).where("furthest > 0")
    counts = furthest.groupBy("day").agg(
        *[F.count(F.when(F.col("furthest") >= j, 1)).alias(f"users{j}") for j in range(1, n + 1)]
    )
    table = F.array(
        *[F.struct(F.lit(j).alias("step"), F.lit(a).alias("action"), F.col(f"users{j}").alias("users")) for j, a in enumerate(steps, 1)]
    )
    return counts.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.inline(table))
