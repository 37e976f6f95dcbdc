"""Parsing helpers on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendlake.functions import json_shapes as js
from trendlake.functions.dates import iso_day, month_day_year, utc_day_of_millis, written_day
from trendlake.functions.numbers import decimal_or_zero, integer_or_default, owners_lower_bound, truncated_or_zero


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decimal_or_zero(spark):
    values = ["10.0", " 12.5", "1.234e+03", "", "n/a", "NaN", "Infinity", "-3.7", None]
    assert _one_col(spark, values, decimal_or_zero) == [10.0, 12.5, 1234.0, 0.0, 0.0, 0.0, 0.0, -3.7, 0.0]


def test_truncated_or_zero_truncates_toward_zero(spark):
    values = ["10.9", "-3.7", "16777217", "n/a", "1e30", "inf"]
    assert _one_col(spark, values, truncated_or_zero) == [10, -3, 16777217, 0, 0, 0]


def test_integer_or_default_is_strict(spark):
    values = ["100", "-5", "12.0", " 87", "1e6", "", None, "99999999999999999999", "87\n"]
    assert _one_col(spark, values, integer_or_default) == [100, -5, 0, 0, 0, 0, 0, 0, 0]
    assert _one_col(spark, ["10", "x"], lambda c: integer_or_default(c, -1)) == [10, -1]


def test_owners_lower_bound(spark):
    values = ["10,000,000 .. 20,000,000", "5,000,000 .. 10,000,000", "", "N/A", "10,000 .. ", "0..20,000"]
    assert _one_col(spark, values, owners_lower_bound) == [10000000, 5000000, None, None, 10000, 0]


def test_iso_day(spark):
    values = ["2020-03-01", "2020-02-30", "2020-1-5", "20.12.08", " 2020-03-01", None]
    assert _one_col(spark, values, iso_day) == [dt.date(2020, 3, 1), None, None, None, None, None]


def test_month_day_year_matches_the_release_date_rule(spark):
    values = [
        "Aug 21, 2012",
        "Aug 01, 2012",
        "aug 21, 2012",
        "August 21, 2012",
        "Aug 21, 2012 (EA)",
        "Feb 30, 2019",
        "Aug 21, 12",
        "21 Aug, 2012",
        "Aug 2012",
        "Coming soon",
        "",
    ]
    got = _one_col(spark, values, month_day_year)
    assert got == [dt.date(2012, 8, 21), dt.date(2012, 8, 1), dt.date(2012, 8, 21)] + [None] * 8


def test_utc_day_of_millis_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _one_col(spark, [1580342400000, 1580428799999, -1], utc_day_of_millis, "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2020, 1, 30), dt.date(2020, 1, 30), dt.date(1969, 12, 31)]


def test_written_day_keeps_the_written_date(spark):
    values = ["2020-08-12T00:00:00Z", "2020-08-12T23:00:00-05:00", "20.12.08", None]
    assert _one_col(spark, values, written_day) == [dt.date(2020, 8, 12), dt.date(2020, 8, 12), None, None]


def test_json_line_object_rules(spark):
    lines = [
        '{"a": 1}',
        '{"a": 1}\r',
        "\ufeff{\"a\": 1}",
        '{"a": 1',
        "",
        "[1, 2]",
        "null",
        '{"a": 1} trailing',
        '{"a": 1, "a": 2}',
    ]
    got = _one_col(spark, lines, lambda c: js.json_line_object(c).isNotNull())
    assert got == [True, True, False, False, False, False, False, False, False]


def test_has_types(spark):
    spec = [("$.k", js.STRING), ("$.n", js.INTEGER), ("$.p", js.STRING + js.NULL + js.ABSENT)]
    docs = ['{"k": "x", "n": 1}', '{"k": "x", "n": 1, "p": null}', '{"k": "x", "n": 1.5}', '{"k": 5, "n": 1}']
    got = _one_col(spark, docs, lambda c: js.has_types(F.try_parse_json(c), spec))
    assert got == [True, True, False, False]
