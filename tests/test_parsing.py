"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridtrail.functions.codes import expand_codes
from gridtrail.functions.parsing import color_name, pair_status, parse_date, try_int


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_spellings(spark):
    values = ["01.02.2026", " 5.3.2026 ", "2026-02-03", "7/8/2026", "09-Feb-2026",
              "31.02.2026", "01.02.26", "soon", "TBD", "w/c 01.02.2026", "", None, "12.01.2026\n"]
    got = _one_col(spark, values, parse_date)
    assert got == [dt.date(2026, 2, 1), dt.date(2026, 3, 5), dt.date(2026, 2, 3), dt.date(2026, 8, 7),
                   dt.date(2026, 2, 9), None, None, None, None, None, None, None, None]


def test_try_int(spark):
    assert _one_col(spark, ["2", "+3", "-1", "2.0", "two", "", None, "99999999999"], try_int) == [
        2, 3, -1, None, None, None, None, None]


def test_color_names_and_pairs(spark):
    assert _one_col(spark, ["(255, 255, 255)", "(147, 196, 125)", " (255, 255, 0) ", "(153, 153, 153)",
                            "(255, 0, 0)", "NULL", None], color_name) == [
        "white", "green", "yellow", "gray", None, None, None]
    df = spark.createDataFrame(
        [("(147, 196, 125)", "(147, 196, 125)"), ("(147, 196, 125)", "(255, 255, 255)"),
         ("(147, 196, 125)", "(255, 255, 0)"), ("(255, 255, 255)", "(255, 255, 255)"), (None, None)],
        "s string, e string")
    got = [r[0] for r in df.select(pair_status(F.col("s"), F.col("e"))).collect()]
    assert got == ["finished", "in_process", "in_process", None, None]


def test_expand_codes(spark):
    values = [
        "10(20)KBF71AA201(202,203)",
        "10(20,30)KBF71AA201",
        "10KBF71AA201(202)",
        "10KBF71AA201 20KBF71AA202",
        "PLAIN",
        "",
        "NULL",
        None,
    ]
    got = _one_col(spark, values, expand_codes)
    assert got[0].split("\n") == ["10KBF71AA201", "10KBF71AA202", "10KBF71AA203",
                                  "20KBF71AA201", "20KBF71AA202", "20KBF71AA203"]
    assert got[1].split("\n") == ["10KBF71AA201", "20KBF71AA201", "30KBF71AA201"]
    assert got[2].split("\n") == ["10KBF71AA201", "10KBF71AA202"]
    assert got[3].split("\n") == ["10KBF71AA201", "20KBF71AA202"]
    assert got[4:] == ["PLAIN", "", "NULL", None]
