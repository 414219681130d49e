"""Split order scans against brute-force Python on random small tables."""

import random
from collections import Counter

from pyspark.sql import functions as F
from clickweave.plans.scans import (
    BUCKET,
    carry_forward_last,
    keyed_previous,
    keyed_row_number,
    keyed_runs,
    order_buckets,
    prefix_max,
)


def _rows(seed, n=120):
    rnd = random.Random(seed)
    out, seq = [], 0
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 50])
        row = (seq, rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.choice([None, 1, 5, 9, 100]), rnd.randint(-50, 50))
        out.append(row)
        if rnd.random() < 0.1:
            out.append(row)  # a redelivered copy: same seq, same values
    rnd.shuffle(out)
    return out


SCHEMA = "seq bigint, k string, v int, ts bigint"


def test_keyed_row_number(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = sorted((r.seq, r.k, r.n) for r in keyed_row_number(df, ["k"], "seq", rows_per_bucket=7).collect())
        want, seen = [], {}
        for seq, k, _, _ in sorted(rows):
            seen[k] = seen.get(k, 0) + 1
            want.append((seq, k, seen[k]))
        assert got == sorted(want)


def test_prefix_max(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.seq, r.m) for r in prefix_max(df, "seq", "ts", out="m", inclusive=False, rows_per_bucket=9).collect()}
    want = {(s, max((t for s2, _, _, t in rows if s2 < s), default=None)) for s, _, _, _ in rows}
    assert got == want
    got_incl = {(r.seq, r.m) for r in prefix_max(df, "seq", "ts", out="m", inclusive=True, rows_per_bucket=9).collect()}
    want_incl = {(s, max(t for s2, _, _, t in rows if s2 <= s)) for s, _, _, _ in rows}
    assert got_incl == want_incl


def test_keyed_previous(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.seq, r.k, r.prev_seq, r.prev_v) for r in keyed_previous(df, ["k"], "seq", ["seq", "v"], rows_per_bucket=6).collect())
    want, last = [], {}
    for seq, k, v, _ in sorted(rows, key=lambda r: r[0]):
        p = last.get(k)
        want.append((seq, k, p[0] if p else None, p[1] if p else None))
        last[k] = (seq, v)
    assert got == Counter(want)


def test_carry_forward_last(spark):
    rows = [(i, None if i % 4 else i * 10) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "pos bigint, v bigint")
    got = {r.pos: r.f for r in carry_forward_last(df, "pos", ["pos"], "v", out="f", rows_per_bucket=5).collect()}
    last, want = None, {}
    for p, v in rows:
        if v is not None:
            last = v
        want[p] = last
    assert got == want


def test_buckets_are_balanced_on_even_bursty_and_far_values(spark):
    i = F.col("id")
    even, bursty = i, F.floor(i / 1000) * 10_000_000 + i % 1000
    far = F.when(i % 100 == 0, i * 1_000_000_000_000).otherwise(i)
    one_value = F.when(i < 50_000, F.lit(7)).otherwise(i)
    for values, heavy in ((even, 0), (bursty, 0), (far, 0), (one_value, 50_000)):
        df = spark.range(100_000).select(values.cast("long").alias("v"))
        placed, buckets = order_buckets(df, "v", rows_per_bucket=1000)
        found = placed.groupBy(BUCKET).agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        sizes = found.orderBy(BUCKET).collect()
        assert sum(r.n for r in sizes) == 100_000 and len(sizes) <= buckets
        assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
        assert all(r.n <= 2000 or r.n <= heavy + 2000 and r.lo <= 7 <= r.hi for r in sizes)


def test_values_without_order_come_first(spark):
    df = spark.createDataFrame([(None,), (None,), (3,), (1,), (2,)], "v bigint")
    placed, _ = order_buckets(df, "v", rows_per_bucket=1)
    assert [r.v for r in placed.orderBy(BUCKET, "v").collect()] == [None, None, 1, 2, 3]


def test_a_run_goes_on_over_several_ranges(spark):
    rows = [(seq, k, None, ts) for seq, k, _, ts in _rows(5, 200)] + [(10_000 + i, "long", None, i) for i in range(80)]
    df = spark.createDataFrame(rows, SCHEMA)
    for gap in (1, 4):
        want, began, last = [], {}, {}
        for k, ts in sorted((r[1], r[3]) for r in rows):
            if k not in last or ts - last[k] > gap:
                began[k] = ts
            last[k] = ts
            want.append((k, ts, began[k]))
        got = keyed_runs(df, ["k"], "ts", gap, out="began", rows_per_bucket=7)
        assert sorted((r.k, r.ts, r.began) for r in got.collect()) == want


def test_scans_go_on_from_earlier_rows(spark):
    rows = _rows(11)
    cut = sorted(rows)[60][0]
    df = spark.createDataFrame(rows, SCHEMA)
    old, new = df.where(F.col("seq") < cut), df.where(F.col("seq") >= cut)
    counts = old.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    last = old.groupBy("k").agg(F.max("seq").alias("seq"))
    for scan, before in ((keyed_row_number, counts), (lambda *a, **kw: keyed_previous(*a, ["seq"], **kw), last)):
        whole = scan(df, ["k"], "seq", rows_per_bucket=7).where(F.col("seq") >= cut)
        parts = scan(new, ["k"], "seq", before=before, rows_per_bucket=7)
        assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))
