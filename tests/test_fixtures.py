"""Small hand-built inputs, including odd rows, with results worked out by plain Python."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickweave.functions.records import reading_hash_fields
from clickweave.functions.render import java_double, reading_line
from clickweave.operators import aggregates, count_windows, joins, patterns, ranking, watermarks, windows
from clickweave.operators.words import running_word_count, word_count

# Made up for the tests: a reader's evening on a recipe site, in order of arrival.
VISITS = [
    ("quill", "/soups", 400), ("ora", "/bread/rye", 2_600), ("quill", "/bread/rye", 2_900),
    ("pim", "/search?q=leek", 7_100), ("ora", "/soups", 6_200), ("quill", "/soups", 9_999),
    ("quill", "/soups", 10_000), ("ora", "/soups", 8_050), ("rex", "/bread/rye", 14_300),
    ("quill", "/search?q=leek", 12_750), ("ora", "/bread/rye", 21_000), ("quill", "/about", 19_400),
    ("quill", "/soups", 16_000),
]


def clicks(spark, rows):
    data = [(i + 1, u, url, ts, ts) for i, (u, url, ts) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, user string, url string, ts bigint, arrival_ms bigint")


def test_user_counts_and_top_users(spark):
    c = clicks(spark, VISITS)
    want = Counter(user for user, _, _ in VISITS)
    assert {r.user: r.cnt for r in aggregates.user_click_count(c).collect()} == want
    top = ranking.top_n_global(aggregates.user_click_count(c), 2, tie="user").collect()
    assert [(r.user, r.cnt, r.row_num) for r in top] == [(u, n, i + 1) for i, (u, n) in enumerate(want.most_common(2))]


def test_tumbling_and_sliding_windows(spark):
    c = clicks(spark, VISITS)
    tumbling = {(r.window_start, r.url): r.cnt for r in windows.count_tumbling(c, "ts", "url", 10_000).collect()}
    assert tumbling == Counter((ts // 10_000 * 10_000, url) for _, url, ts in VISITS)
    sliding = windows.count_sliding(c, "ts", "url", 10_000, 5_000)
    top = ranking.top_n(sliding, 2, tie="url", partition=["window_start"]).collect()
    counts = defaultdict(Counter)
    for _, url, ts in VISITS:
        for start in (ts // 5_000 * 5_000, ts // 5_000 * 5_000 - 5_000):
            counts[start][url] += 1
    best = {s: sorted(n.items(), key=lambda x: (-x[1], x[0]))[:2] for s, n in counts.items()}
    want = {(s, i + 1): pair for s, pairs in best.items() for i, pair in enumerate(pairs)}
    assert {(r.window_start, r.row_num): (r.url, r.cnt) for r in top} == want


def watermarks_met(delay):
    """Per visit, the largest earlier time less the delay and one."""
    return [max((ts for _, _, ts in VISITS[:i]), default=None) for i in range(len(VISITS))], delay + 1


def test_watermark_audit_fixture(spark):
    c = clicks(spark, VISITS)
    for delay in (0, 1_000, 4_000):
        earlier, less = watermarks_met(delay)
        audit = sorted(watermarks.watermark_audit(c, delay).collect(), key=lambda r: r.seq)
        want = [None if top is None else top - less for top in earlier]
        assert [r.watermark for r in audit] == want
        assert [r.late for r in audit] == [w is not None and v[2] <= w for v, w in zip(VISITS, want)]
    earlier, less = watermarks_met(0)
    open_rows = {i + 1 for i, (top, v) in enumerate(zip(earlier, VISITS)) if top is None or v[2] // 5_000 * 5_000 + 4_999 > top - less}
    assert {r.seq for r in watermarks.open_window_rows(c, 5_000, 0).collect()} == open_rows
    assert 0 < len(open_rows) < len(VISITS)


def test_watermark_split_scan_matches_single_range(spark):
    c = clicks(spark, VISITS * 7)
    one = sorted(watermarks.watermark_audit(c, 0).collect())
    many = sorted(watermarks.watermark_audit(c, 0, rows_per_bucket=5).collect())
    assert one == many


def visits_by_user():
    out = defaultdict(list)
    for seq, (user, url, ts) in enumerate(VISITS, 1):
        out[user].append((seq, url, ts))
    return out


# Made up for the tests: marks of two choirs.
SCORES = [("alto", "Wren", 61), ("alto", "Ida", 8), ("bass", "Otto", 77), ("alto", "Juno", 12), ("bass", "王梅", 20),
          ("bass", "Levi", 3)]


def scores(spark, rows):
    data = [(i + 1, c, n, s) for i, (c, n, s) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, class_id string, name string, score int")


def test_count_windows_fixture(spark):
    s = scores(spark, SCORES)
    pairs = {(r.class_id, r.name, r.score) for r in count_windows.count_window_first_sum(s, 2).collect()}
    assert pairs == {("alto", "Wren", 69), ("bass", "Otto", 97)}
    seeded = {(r.class_id, r.total) for r in count_windows.count_window_seeded_sum(s, 3, 1000).collect()}
    assert seeded == {("alto", 1081), ("bass", 1100)}
    last = {(r.class_id, r.name, r.score) for r in count_windows.count_window_last_sum(s, 2).collect()}
    assert last == {("alto", "Ida", 69), ("bass", "王梅", 97)}


def test_count_windows_null_scores(spark):
    s = scores(spark, [("c", "a", None), ("c", "b", None), ("c", "x", 5), ("c", "y", None), ("c", " z", None)])
    pairs = sorted((r.win, r.name, r.score) for r in count_windows.count_window_first_sum(s, 2).collect())
    assert pairs == [(1, "a", None), (2, "x", 5)]
    seeded = sorted((r.win, r.total) for r in count_windows.count_window_seeded_sum(s, 2, 1000).collect())
    assert seeded == [(1, 1000), (2, 1005)]


def test_inner_join_fixture(spark):
    marks = spark.createDataFrame(
        [(1, "a", "stream-1", 1000), (2, "b", "stream-1", 2000), (3, "c", "stream-1", 3000),
         (4, "a", "stream-2", 3000), (5, "b", "stream-2", 4000), (6, "b", "stream-2", 6000),
         (7, "a", "other", 1)],
        "seq bigint, key string, tag string, ts bigint",
    )
    left, right = joins.split_sides(marks)
    pairs = {(r.key, r.left_ts, r.right_ts) for r in joins.inner_join_history(left, right).collect()}
    assert pairs == {("a", 1000, 3000), ("b", 2000, 4000), ("b", 2000, 6000)}
    near = {(r.key, r.left_ts, r.right_ts) for r in joins.inner_join_time_bounded(left, right, 2000).collect()}
    assert near == {("a", 1000, 3000), ("b", 2000, 4000)}


def test_behavior_pattern_rule_versions(spark):
    actions = spark.createDataFrame(
        [(1, "Alice", "login", 0), (2, "Alice", "pay", 0), (3, "Bob", "login", 0), (4, "Bob", "order", 0)],
        "seq bigint, user_id string, action string, ts bigint",
    )
    cases = [((1, 3), {"Alice", "Bob"}), ((0, 1), {"Bob"}), ((1, 5), {"Alice"}), ((5, 6), set())]
    for (pay_from, order_from), expected in cases:
        rules = spark.createDataFrame(
            [(1, "login", "pay", pay_from), (2, "login", "order", order_from)],
            "rule_id bigint, action1 string, action2 string, valid_from bigint",
        )
        got = {r.user_id for r in patterns.behavior_pattern(actions, rules).collect()}
        assert got == expected, (pay_from, order_from)


def test_pattern_ignores_null_and_case(spark):
    actions = spark.createDataFrame(
        [(1, "u", "login", 0), (2, "u", None, 0), (3, "u", "pay", 0), (4, "u", "LOGIN", 0), (5, "u", "pay", 0),
         (6, "u", "login", 0), (6, "u", "login", 0), (7, "u", "pay", 0)],
        "seq bigint, user_id string, action string, ts bigint",
    )
    rules = spark.createDataFrame([(1, "login", "pay", 0)], "rule_id bigint, action1 string, action2 string, valid_from bigint")
    assert [r.seq for r in patterns.behavior_pattern(actions, rules).collect()] == [7]


def test_word_counts_fixture(spark):
    lines = spark.createDataFrame(
        [(1, "rain falls\r"), (2, "rain on tin\r\r"), (3, "more rain"), (4, ""), (5, "   "), (6, " a  b  "), (7, "a\tb")],
        "line_id bigint, line string",
    )
    counts = {r.word: r.cnt for r in word_count(lines).collect()}
    assert counts == {"rain": 3, "falls": 1, "on": 1, "tin\r": 1, "more": 1, "": 3, "a": 1, "b": 1, "a\tb": 1}
    running = sorted((r.line_id, r.pos, r.word, r.cnt) for r in running_word_count(lines, rows_per_bucket=2).collect())
    assert [r[3] for r in running if r[2] == "rain"] == [1, 2, 3]
    assert not [r for r in running if r[0] == 5]


def test_java_double_text():
    assert [java_double(v) for v in (0.5, 0.001, 0.00052, 1e-4, 0.0, 1e7, 12.25)] == [
        "0.5", "0.001", "5.2E-4", "1.0E-4", "0.0", "1.0E7", "12.25"
    ]


def test_click_line_format(spark):
    from clickweave.functions.render import click_line

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("pim ", None, 1250), ("ora", "/soups", 1000)], "user string, url string, ts bigint")
    lines = [r.l for r in df.select(click_line(F.col("user"), F.col("url"), F.col("ts")).alias("l")).collect()]
    assert lines == [
        "Event[user='pim ', url='null', timestamp=1970-01-01 00:00:01.25]",
        "Event[user='ora', url='/soups', timestamp=1970-01-01 00:00:01.0]",
    ]


def test_not_a_number_is_not_null(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, 5, [nan, None, 1.5]), (2, 6, [None]), (3, 7, None)], "ts bigint, num int, v array<double>")
    lines = [r.l for r in df.orderBy("ts").select(reading_line(F.col("ts"), F.col("ts"), F.col("num"), F.col("v")).alias("l")).collect()]
    assert [x.split("valueList= ")[1] for x in lines] == ["[NaN, null, 1.5]}", "[null]}", "null}"]
    fields = [r.f for r in df.orderBy("ts").select(reading_hash_fields(F.col("ts"), F.col("num"), F.col("v")).alias("f")).collect()]
    assert [f.get("value_list") for f in fields] == ["NaN", None, None]
