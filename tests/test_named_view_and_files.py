"""Clicks under a view name, in arrival order within a window, and from CSV files (all made up for the tests)."""

import os

import pandas as pd

from clickweave.jobs.clicks import user_filter_view
from clickweave.jobs.other import csv_click_files
from clickweave.sources.csv_clicks import read_click_files


def test_a_named_view_stays_open_to_sql(spark, sf0001):
    found = user_filter_view(spark, sf0001, view="all_clicks")
    again = spark.sql("SELECT count(*) AS n FROM all_clicks WHERE `user` = 'velmaro'").first().n
    assert found.count() == again
    spark.catalog.dropTempView("all_clicks")


def test_click_files_are_parsed_line_by_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "some clicks.csv")
    with open(path, "w", newline="") as f:
        f.write("user,url,ts\r\ntovi, /map ,15\r\n\r\n,/map,16\r\ntovi,/map\r\n")
    got = read_click_files(spark, path).collect()
    assert sorted((r.user or "", r.url or "", r.ts or 0, r.reason is None) for r in got) == [
        ("", "", 0, False), ("", "", 0, False), ("tovi", "/map", 15, True)
    ]
    assert all(r.file_name.endswith(".csv") for r in got)


def test_click_files_are_ingested_with_a_quarantine(spark, scratch_dir):
    for name, text in {"a.csv": 'to"vi, /a\\ ,15\r\n#bo,/m\rap,-16\nuser,url,ts\nada,/x', "b.csv": "\nada,,9223372036854775807\n"}.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(text)
    out = csv_click_files(spark, f"{scratch_dir}/*.csv", location=f"{scratch_dir}/tables")
    assert sorted((r.user, r.url, r.ts, r.et is None) for r in out.collect()) == [
        ("#bo", "/m\rap", -16, False), ("ada", "", 2**63 - 1, True), ('to"vi', "/a\\", 15, False)
    ]
    refused = [(os.path.basename(r.file_name), r.reason) for r in spark.read.parquet(f"{scratch_dir}/tables/quarantine").collect()]
    assert refused == [("a.csv", "field_count")]
