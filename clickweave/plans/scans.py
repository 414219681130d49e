"""Order-dependent scans that never put a whole key, or the whole table, in one task.

Running counts, previous rows, watermarks and global numbering all follow an
arrival order column (``seq``). A window ``partitionBy(key).orderBy(seq)`` sends
every row of a key to one task, and a window with no partition sends the whole
table there. Here the order axis is cut into contiguous ranges ("buckets") of
roughly ``rows_per_bucket`` rows:

1. each row gets the bucket of its order value, by a search among the bucket bounds;
2. the scan runs inside (key, bucket) groups, which are bounded by the bucket size
   no matter how hot a key is;
3. a per-(key, bucket) summary (a count, a maximum, a last row) is scanned across
   buckets - that table has one row per (key, bucket), not per input row - and
   joined back as the carry-in of each bucket.

Equal order values always share a bucket, so peers (redelivered copies) stay
together. The bucket bounds are quantiles of the order column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bkt"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Sampled rows per bucket: its size then varies by about a twentieth.
SAMPLED_PER_BUCKET = 400
# Per-range carry tables have one row per range; below this many they are broadcast.
MAX_BROADCAST_BUCKETS = 1_000_000


def order_buckets(
    df: DataFrame,
    range_col: str,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Add ``_bkt``, a non-decreasing function of ``range_col``; return the frame and the bucket count.

    Buckets are of equal size, however unevenly the values lie: at most about
    ``rows_per_bucket`` rows each, and at least one bucket per core. Only a single
    value with more rows than that makes a larger one. Their bounds are quantiles,
    those of many buckets from a sample, which places the bounds and leaves out no
    row. Nulls come first.
    """
    ranges = max(2, df.sparkSession.sparkContext.defaultParallelism)
    at = df.select(F.col(range_col).cast("double").alias("at"))
    shares = [i / ranges for i in range(1, ranges)]
    n, bounds = at.agg(F.count(F.lit(1)), F.percentile_approx("at", shares, 20 * ranges)).first()
    if n > ranges * rows_per_bucket:
        ranges = math.ceil(n / rows_per_bucket)
        shares = [i / ranges for i in range(1, ranges)]
        bounds = at.sample(min(1.0, SAMPLED_PER_BUCKET / rows_per_bucket), seed=1).approxQuantile(
            "at", shares, 0.05 / ranges
        )
    # Without any value to place, one bound is as good as another.
    bounds = sorted(set(bounds or [0.0]))
    # Large integers may lose digits as doubles, but never their order, and equal ones stay equal.
    placed = df.withColumn("_at", F.coalesce(F.col(range_col).cast("double"), F.lit(-math.inf)))
    cut_up = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_at", outputCol=BUCKET).transform(placed)
    return cut_up.withColumn(BUCKET, F.col(BUCKET).cast("long")).drop("_at"), len(bounds) + 1


KEY = "_key"


def _small(carry: DataFrame, buckets: int) -> DataFrame:
    """Broadcast a one-row-per-range table when the range count bounds it; else let the planner join."""
    return F.broadcast(carry) if buckets <= MAX_BROADCAST_BUCKETS else carry


def _with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the key columns into one never-null struct column.

    Struct equality treats null fields as equal, so null keys group and join like
    any other key, and a plain equi-join on the packed column keeps the hash
    partitioning that the following window needs (no second shuffle).
    """
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))


def keyed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    range_col: str,
    order_cols: Sequence[str] | None = None,
    *,
    out: str = "n",
    before: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in order of ``order_cols`` (default: ``range_col``).

    ``range_col`` must be non-decreasing along ``order_cols``. Rows that tie on
    the order columns get distinct numbers in an arbitrary order, which is only
    safe when tied rows are identical (redelivered copies). ``before`` has ``keys`` and
    the number ``n`` of their rows that came earlier; numbers go on from there.
    """
    order_cols = list(order_cols or [range_col])
    keys = list(keys)
    b, _ = order_buckets(df, range_col, rows_per_bucket=rows_per_bucket)
    b = _with_key(b, keys)
    totals = b.groupBy(KEY, BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    if before is not None:
        totals = totals.unionByName(_with_key(before, keys).select(KEY, F.lit(-1).cast("long").alias(BUCKET), F.col("n").alias("_cnt")))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(KEY, BUCKET, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    joined = b.join(carry, [KEY, BUCKET], "inner")
    local = F.row_number().over(Window.partitionBy(KEY, BUCKET).orderBy(*order_cols))
    return joined.withColumn(out, (F.col("_offset") + local).cast("long")).drop("_offset", KEY, BUCKET)


def keyed_runs(
    df: DataFrame, keys: Sequence[str], range_col: str, gap: int, *, out: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out``: where the row's run of the key began, as a value of ``range_col``.

    A run ends where the key's next value is more than ``gap`` higher.
    """
    at = F.col(range_col)
    b, _ = order_buckets(df, range_col, rows_per_bucket=rows_per_bucket)
    b = _with_key(b, list(keys))
    local = Window.partitionBy(KEY, BUCKET).orderBy(range_col)
    # Null up to the first new run within the range: until then, the carry-in tells.
    b = b.withColumn("_new", F.when(at - F.lag(at).over(local) > gap, at)).withColumn("_began", F.max("_new").over(local))
    ends = b.groupBy(KEY, BUCKET).agg(F.min(at).alias("_min"), F.max(at).alias("_max"), F.max("_new").alias("_latest"))
    ranges = Window.partitionBy(KEY).orderBy(BUCKET)
    goes_on = F.coalesce(F.col("_min") - F.lag("_max").over(ranges) <= gap, F.lit(False))
    ends = ends.withColumn("_first", F.when(~goes_on, F.col("_min")))
    # Runs begin in ascending order, so the latest one is the largest.
    earlier = F.max(F.greatest("_first", "_latest")).over(ranges.rowsBetween(Window.unboundedPreceding, -1))
    carry = ends.select(KEY, BUCKET, F.coalesce("_first", earlier).alias("_carry"))
    joined = b.join(carry, [KEY, BUCKET], "inner")
    return joined.withColumn(out, F.coalesce("_began", "_carry")).drop("_new", "_began", "_carry", KEY, BUCKET)


def prefix_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    *,
    out: str,
    inclusive: bool,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Largest ``value_col`` over rows whose ``order_col`` is below (or at most) this row's.

    ``order_col`` must be integral. Peers with an equal order value get equal results.
    Null when no row qualifies.
    """
    b, buckets = order_buckets(df, order_col, rows_per_bucket=rows_per_bucket)
    end = 0 if inclusive else -1
    per_bucket = b.groupBy(BUCKET).agg(F.max(value_col).alias("_bmax"))
    # One row per bucket: a bounded handful of rows, so a single-partition scan is fine.
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(BUCKET, F.max("_bmax").over(earlier).alias("_pmax"))
    joined = b.join(_small(carry, buckets), BUCKET, "left")
    local = F.max(value_col).over(
        Window.partitionBy(BUCKET).orderBy(order_col).rangeBetween(Window.unboundedPreceding, end)
    )
    return joined.withColumn(out, F.greatest(F.col("_pmax"), local)).drop("_pmax", BUCKET)


def keyed_previous(
    df: DataFrame,
    keys: Sequence[str],
    range_col: str,
    value_cols: Sequence[str],
    order_cols: Sequence[str] | None = None,
    *,
    prefix: str = "prev_",
    before: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach the key's directly preceding row as ``prefix + col`` columns.

    Rows are in order of ``order_cols`` (default: ``range_col``), along which
    ``range_col`` must be non-decreasing. Null for the key's first row. Tied order
    values must belong to identical rows. ``before`` has ``keys`` and the ``value_cols``
    of the last row of each that came earlier; it precedes the key's first row.
    """
    order_cols = list(order_cols or [range_col])
    keys = list(keys)
    value_cols = list(value_cols)
    packed = F.struct(*[F.col(c) for c in value_cols])
    b, _ = order_buckets(df, range_col, rows_per_bucket=rows_per_bucket)
    b = _with_key(b.withColumn("_row", packed), keys)
    last = b.groupBy(KEY, BUCKET).agg(F.max_by("_row", F.struct(*order_cols)).alias("_last"))
    if before is not None:
        last = last.unionByName(_with_key(before, keys).select(KEY, F.lit(-1).cast("long").alias(BUCKET), packed.alias("_last")))
    carry = last.select(KEY, BUCKET, F.lag("_last").over(Window.partitionBy(KEY).orderBy(BUCKET)).alias("_carry"))
    joined = b.join(carry, [KEY, BUCKET], "inner")
    local = F.lag("_row").over(Window.partitionBy(KEY, BUCKET).orderBy(*order_cols))
    res = joined.withColumn("_prev", F.coalesce(local, F.col("_carry"))).drop("_carry", KEY)
    for c in value_cols:
        res = res.withColumn(prefix + c, F.col("_prev")[c])
    return res.drop("_row", "_prev", BUCKET)


def carry_forward_last(
    df: DataFrame,
    range_col: str,
    order_cols: Sequence[str],
    value_col: str,
    *,
    out: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """For each row, the last non-null ``value_col`` at or before it in ``order_cols`` order.

    A global as-of fill (no key); ``range_col`` is the first order column.
    """
    b, buckets = order_buckets(df, range_col, rows_per_bucket=rows_per_bucket)
    upto = Window.unboundedPreceding, Window.currentRow
    ordering = F.struct(*[F.col(c) for c in order_cols])
    per_bucket = b.groupBy(BUCKET).agg(
        F.max_by(value_col, F.when(F.col(value_col).isNotNull(), ordering)).alias("_blast")
    )
    # Buckets without a non-null value still need the carry of the buckets before them.
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(BUCKET, F.last("_blast", ignorenulls=True).over(earlier).alias("_carry"))
    joined = b.join(_small(carry, buckets), BUCKET, "left")
    local = F.last(value_col, ignorenulls=True).over(Window.partitionBy(BUCKET).orderBy(*order_cols).rowsBetween(*upto))
    return joined.withColumn(out, F.coalesce(local, F.col("_carry"))).drop("_carry", BUCKET)
