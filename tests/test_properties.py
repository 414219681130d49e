"""Property tests: operators against small Python models on generated inputs.

Generated rows include repeated keys, redelivered copies (same seq, same values),
null values and empty inputs.
"""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickweave.operators import count_windows, watermarks

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _with_copies(rows, copies):
    out = list(rows)
    for i in copies:
        if rows:
            out.append(rows[i % len(rows)])
    return out


score_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "a "]), st.sampled_from(["x", "y", " z"]), st.one_of(st.none(), st.integers(0, 100))),
    max_size=25,
)


@SETTINGS
@given(score_rows, st.lists(st.integers(0, 30), max_size=4), st.integers(1, 4))
def test_count_windows_model(spark, rows, copies, size):
    rows = _with_copies([(i + 1, c, n, s) for i, (c, n, s) in enumerate(rows)], copies)
    df = spark.createDataFrame(rows, "seq bigint, class_id string, name string, score int")
    got = Counter((r.class_id, r.win, r.name, r.score) for r in count_windows.count_window_first_sum(df, size, rows_per_bucket=4).collect())
    want = Counter()
    by_class = {}
    for row in sorted(rows):
        by_class.setdefault(row[1], []).append(row)
    for cls, rs in by_class.items():
        for w in range(len(rs) // size):
            chunk = rs[w * size : (w + 1) * size]
            scores = [r[3] for r in chunk if r[3] is not None]
            want[(cls, w + 1, chunk[0][2], sum(scores) if scores else None)] += 1
    assert got == want


click_rows = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3", "U1"]), st.one_of(st.none(), st.sampled_from(["./a", "./b"])), st.integers(0, 10_000)),
    max_size=30,
)


@SETTINGS
@given(st.lists(st.integers(0, 5_000), max_size=30), st.lists(st.integers(0, 40), max_size=4), st.integers(0, 2_000))
def test_watermark_model(spark, stamps, copies, delay):
    rows = _with_copies([(i * 7, "u", "./a", ts, ts) for i, ts in enumerate(stamps)], copies)
    df = spark.createDataFrame(rows, "seq bigint, user string, url string, ts bigint, arrival_ms bigint")
    got = Counter((r.seq, r.watermark, r.late) for r in watermarks.watermark_audit(df, delay, rows_per_bucket=4).collect())
    want = Counter()
    for seq, _, _, ts, _ in rows:
        earlier = [t for s, _, _, t, _ in rows if s < seq]
        wm = max(earlier) - delay - 1 if earlier else None
        want[(seq, wm, wm is not None and ts <= wm)] += 1
    assert got == want
