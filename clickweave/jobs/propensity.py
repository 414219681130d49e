"""How likely users are to take an action soon, learned from what they did before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import DAY_MS
from clickweave.operators.relational import drop_redeliveries
from clickweave.plans.lineage import cut
from clickweave.session import configure
from clickweave.sources.tables import read_table

CUTOFF_MS = 1_772_928_000_000  # 2026-03-08 00:00 UTC
# Learned from how things stood on this many days before the cutoff.
PAST_DAYS = 5
ACTIONS = ["view", "login", "cart", "order", "pay", "logout", "search"]


def user_features(actions: DataFrame, goal: str, cutoff_ms: int, days: int) -> DataFrame:
    """``user_id, back, <features>, reached``: each user as of the cutoff and of each of ``days`` days before it.

    A row holds what was known ``back`` days before the cutoff: how often the user took each action,
    in all and in the last day, and how long ago the last one was. ``reached`` tells whether ``goal``
    followed within a day. Users without a row before that time are left out.
    """
    age = F.lit(cutoff_ms) - F.col("back") * DAY_MS - F.col("ts")
    # A row is known from the first cutoff after it on, and is in the future of the one before.
    backs = F.sequence(F.lit(0), F.lit(days))
    rows = actions.select("user_id", "action", "ts", F.explode(backs).alias("back")).withColumn("age", age)
    rows = rows.where(F.col("age") > -DAY_MS)
    known = F.col("age") > 0
    # The cutoff itself is the first moment of the day to come.
    future = ~known & (F.col("action") == goal)
    recent = known & (F.col("age") <= DAY_MS)
    count = lambda which: F.log1p(F.count_if(which))
    features = [count(known & (F.col("action") == a)).alias(f"all_{a}") for a in ACTIONS]
    features += [count(recent & (F.col("action") == a)).alias(f"day_{a}") for a in ACTIONS]
    features += [
        F.log1p(F.min(F.when(known, F.col("age"))) / DAY_MS).alias("since_last"),
        F.log1p(F.max(F.when(known, F.col("age"))) / DAY_MS).alias("since_first"),
    ]
    reached = F.coalesce(F.bool_or(future), F.lit(False)).alias("reached")
    found = rows.groupBy("user_id", "back").agg(*features, reached, F.count_if(known).alias("known"))
    return found.where("known > 0").drop("known")


def pay_propensity(spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS) -> DataFrame:
    """``user_id, score, paid``: the chance that each user pays within 24 hours of the cutoff, and whether they did.

    Only rows before the cutoff are learned from: the users as they stood on earlier
    days, with what they did on the day after. Without such rows every score is one half.
    """
    configure(spark)
    actions = drop_redeliveries(read_table(spark, data_dir, "user_actions"))
    users = cut(user_features(actions, "pay", cutoff_ms, PAST_DAYS))
    names = [c for c in users.columns if c not in ("user_id", "back", "reached")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(users)
    now = rows.where("back = 0")
    past = rows.where("back > 0").withColumn("label", F.col("reached").cast("double"))
    if past.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("score"), F.col("reached").alias("paid"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(past)
    score = vector_to_array("probability")[1]
    return model.transform(now).select("user_id", score.alias("score"), F.col("reached").alias("paid"))
