"""Text files read one row per line, as a batch and as a bounded stream (files made up for the test)."""

import os

from clickweave.operators.words import word_count
from clickweave.sources.text import read_text_lines, read_text_lines_stream


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_text_lines_and_word_count(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "words")
    _write(folder, "a.txt", "rain falls\r\nrain on tin\r\nmore rain")
    _write(folder, "b.txt", "x  y\n\n   \n")
    lines = read_text_lines(spark, folder)
    got = sorted(r.line for r in lines.collect())
    assert got == sorted(["rain falls", "rain on tin", "more rain", "x  y", "", "   "])
    counts = {r.word: r.cnt for r in word_count(lines).collect()}
    assert counts == {"rain": 3, "falls": 1, "on": 1, "tin": 1, "more": 1, "x": 1, "": 2, "y": 1}


def test_text_lines_stream(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    _write(folder, "a.txt", "one two\r\nthree")
    stream = read_text_lines_stream(spark, folder, max_files_per_trigger=1)
    out = os.path.join(scratch_dir, "out")
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted(r.line for r in rows) == ["one two", "three"]
    assert all(r.file_name.endswith("a.txt") for r in rows)


def test_only_a_line_feed_ends_a_line(spark, scratch_dir):
    _write(scratch_dir, "a.txt", "one\rtwo\r\nthree\u2028\x0b\nfour\r")
    assert [r.line for r in read_text_lines(spark, scratch_dir).collect()] == ["one\rtwo", "three\u2028\x0b", "four"]
