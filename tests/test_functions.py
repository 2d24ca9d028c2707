"""Cleaning and scoring expressions on hand-made cells, odd ones included."""

import datetime

import pytest
from pyspark.sql import functions as F

from gridcast import functions as G


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_parse_week(spark):
    got = _apply(spark, G.parse_week, ["Week 7", "12", "week 7", "Wild Card", " Week  3 ", None, "Week 1 Week"])
    assert got == [7, 12, 0, 0, 3, 0, 1]


def test_parse_ratio(spark):
    got = _apply(spark, G.parse_ratio, ["3/4", "7", "3/0", "1/2/3", "a/b", None, "", "--", " 12/16 "])
    assert got == [0.75, 7.0, 0.0, 0.0, 0.0, None, None, 0.0, 0.75]


def test_parse_marked_int(spark):
    got = _apply(spark, G.parse_marked_int, ["99t", "T45", "7.9", "-3", "--", None, "-7.9"])
    assert got == [99, 45, 7, -3, 0, 0, -7]


def test_to_number(spark):
    got = _apply(spark, G.to_number, ["1,204", "5.3", "--", "", None, "-2", "1e3", "12abc"])
    assert got == [1204.0, 5.3, None, None, None, -2.0, 1000.0, None]


def test_parse_date(spark):
    got = _apply(spark, G.parse_date, ["09/04/2025", "9/4/2025", "TBD", "02/30/2025", "9/4/25", None])
    day = datetime.date(2025, 9, 4)
    assert got == [day, day, None, None, None, None]


def test_strip_key_unicode_white_space(spark):
    # made-up names padded with tab, no-break space, line break and ideographic space
    got = _apply(spark, G.strip_key, ["\t Harbor City\n", "　A  B ", "x", None])
    assert got == ["Harbor City", "A  B", "x", None]


def test_flatten_header(spark):
    df = spark.createDataFrame([(1, ["Unnamed: 0_level_0", "Team"]), (2, ["Returns", "Lg"]), (3, ["", "Team"]),
                                (4, ["", ""])], "i int, p array<string>")
    got = [r["n"] for r in df.select("i", G.flatten_header("p").alias("n")).orderBy("i").collect()]
    assert got == ["Team", "Returns Lg", "Team", ""]


@pytest.mark.parametrize("inclusive,expected", [(False, [0, 0, 1, None]), (True, [0, 1, 1, None])])
def test_threshold(spark, inclusive, expected):
    got = _apply(spark, lambda c: G.threshold(c, 0.5, inclusive), [0.49, 0.5, 0.51, None], "double")
    assert got == expected


def test_argmax(spark):
    df = spark.createDataFrame([(1, [0.1, 0.7, 0.2]), (2, [0.5, 0.5, 0.1]), (3, []), (4, [0.1, None, 0.3]),
                                (5, None)], "i int, a array<double>")
    got = [r["m"] for r in df.select("i", G.argmax("a").alias("m")).orderBy("i").collect()]
    assert got == [1, 0, None, None, None]


def test_score_to_probability(spark):
    assert _apply(spark, G.score_to_probability, [-1.0, 0.0, 1.0], "double") == [0.0, 0.5, 1.0]


def test_labels(spark):
    df = spark.createDataFrame([(24, 20), (20, 20), (None, 3), (3, 7)], "h int, v int")
    rows = df.select(G.home_win_label("h", "v").alias("w"), G.outcome_class("h", "v").alias("c")).collect()
    assert [(r["w"], r["c"]) for r in rows] == [(1, 2), (0, 1), (0, None), (0, 0)]
