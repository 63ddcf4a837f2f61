"""Saved states from location to location, day reloads, late lines, ties and number text.

All lines here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.functions.text import crawl_day, java_number_text
from linkrank.operators import sketches
from linkrank.plans import rank_reports
from linkrank.sources.state_lines import classify_state_lines

SAMPLE = ["1:2", "1:3", "1:4", "2:1", "3:1", "4:1"]


def test_rank_text_ends_where_the_number_does(spark):
    lines = [("a\t1.0\r:b",), ("b\t1.0\n:b",), ("c\t1.0:b",), ("",), ("",), ("d\t1.0:x",), ("d\t2.0:x",)]
    got = {(r.line, r.reason) for r in classify_state_lines(spark.createDataFrame(lines, "line string")).collect()}
    assert got == {("a\t1.0\r:b", "bad_rank"), ("b\t1.0\n:b", "bad_rank"), ("c\t1.0:b", None), ("", "no_tab"),
                   ("d\t1.0:x", "repeated_id"), ("d\t2.0:x", "repeated_id")}


def test_short_number_text(spark):
    rows = [(2.33796e9, "2.33796E9"), (1e7, "1.0E7"), (-2.5e7, "-2.5E7"), (0.9150001, "0.9150001"), (1.0, "1.0"), (9999999.0, "9999999.0")]
    df = spark.createDataFrame(rows, "x double, t string").select(java_number_text(F.col("x").cast("float")).alias("got"), "t")
    assert all(r.got == r.t for r in df.collect())
    assert spark.createDataFrame([("day=2026-13-45/x",)], "f string").select(crawl_day("f")).first()[0] is None


def test_ties_by_relative_distance(spark):
    ranks = spark.createDataFrame([("b", 1.0), ("a", 0.9999999999999999), ("d", 1.000000004), ("c", 0.5), ("e", 0.5)], "id string, rank double")
    assert [r.id for r in rank_reports.top_ranked(ranks, 3).orderBy("position").collect()] == ["d", "a", "b"]
    assert [r.id for r in rank_reports.top_ranked(ranks, 4).orderBy("position").collect()] == ["d", "a", "b", "c"]
    assert rank_reports.top_ranked(ranks.limit(0), 3).count() == 0


def test_a_share_the_summary_cannot_serve(spark):
    with pytest.raises(ValueError):
        sketches.heavy_targets(spark.createDataFrame([("a", "b")], "src string, dst string"), share=0.00007)
