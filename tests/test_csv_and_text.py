"""CSV click parsing and text tokenising on dirty lines (made up for the tests)."""

from pyspark.sql import functions as F

from clickweave.functions.text import tokens
from clickweave.sources.csv_clicks import parse_click_lines


def test_csv_lines(spark):
    lines = [
        (1, "Mary, ./home, 1000"),
        (2, "Alice,  ./cart, 2000\r"),
        (3, "user,url,ts"),
        (4, ""),
        (5, "  \t "),
        (6, "Bob, ./cart"),
        (7, "Bob, ./cart, 1, x"),
        (8, "Bob, ./cart, 1.5"),
        (9, " , ./cart, 10"),
        (10, "\tEve ,  , -1500 "),
        (11, "Eve, ./x, 99999999999999999999"),
        (12, " user,url,ts \r"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    out = {r.line_id: r for r in parse_click_lines(df).collect()}
    assert set(out) == {1, 2, 6, 7, 8, 9, 10, 11}
    assert (out[1].user, out[1].url, out[1].ts, out[1].reason) == ("Mary", "./home", 1000, None)
    assert (out[2].user, out[2].url, out[2].ts) == ("Alice", "./cart", 2000)
    assert out[6].reason == "field_count" and out[7].reason == "field_count"
    assert out[8].reason == "bad_ts" and out[11].reason == "bad_ts"
    assert out[9].reason == "empty_user"
    assert (out[10].user, out[10].url, out[10].ts, out[10].reason) == ("Eve", "", -1500, None)
    # ts div 1000 truncates toward zero: -1500 ms gives -1 s.
    assert out[10].et.timestamp() == -1


def test_tokens(spark):
    df = spark.createDataFrame([("a b",), ("",), ("   ",), (" a",), ("a  b ",), ("x\r",), ("\r",)], "line string")
    got = [r.t for r in df.select(tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["a", "", "b"], ["x"], [""]]


def test_odd_line_ends_and_times(spark):
    from clickweave.sources.csv_clicks import parse_click_lines

    largest = 2**63 - 1
    # Made up for the test.
    lines = [(1, "ada,/x,12\r"), (2, "ada,/x,12\r\r"), (3, f"ada,/x,{largest}"), (4, "ada,/x,12\n")]
    rows = {r.line_id: r for r in parse_click_lines(spark.createDataFrame(lines, "line_id bigint, line string")).collect()}
    assert [rows[i].reason for i in (1, 2, 3, 4)] == [None, "bad_ts", None, "bad_ts"]
    assert rows[3].ts == largest and rows[3].et is None
