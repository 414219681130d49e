"""Fixed record schemas. Jobs never infer a schema from the data."""

from __future__ import annotations

from pyspark.sql import types as T

CLICK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

READING = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key_id", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("value_list", T.ArrayType(T.DoubleType())),
    ]
)

SCORE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("class_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

MARK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

ACTION = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

RULE = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("action1", T.StringType()),
        T.StructField("action2", T.StringType()),
        T.StructField("valid_from", T.LongType()),
    ]
)

# Table name -> declared schema, for the tables a data folder holds.
TABLES = {
    "click_events": CLICK,
    "click_csv_lines": LINE,
    "word_lines": LINE,
    "readings": READING,
    "class_scores": SCORE,
    "stream_marks": MARK,
    "user_actions": ACTION,
    "pattern_rules": RULE,
}
