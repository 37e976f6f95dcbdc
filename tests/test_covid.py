"""Epidemic pipeline on small made-up series that expose each rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from trendlake.plans import covid

RAW_SCHEMA = ", ".join(
    f"{c} string"
    for c in (
        "iso_code",
        "continent",
        "location",
        "date",
        "total_cases",
        "new_cases",
        "new_cases_per_million",
        "total_deaths",
        "new_deaths",
        "population",
    )
)


def raw(spark, rows):
    """Raw rows from ``(location, date, total_cases, new_cases, total_deaths, new_deaths, per_million)``."""
    full = [("X", "", loc, d, tc, nc, pm, td, nd, "1") for loc, d, tc, nc, td, nd, pm in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_cleaning_and_global_mean(spark):
    df = raw(
        spark,
        [
            ("Aland", "2020-03-01", "10.0", "10.9", "1.0", "", "3.0"),
            ("Aland", "2020-03-02", "16777217", "-3.7", "2.0", "1.0", ""),
            ("New Bland", "2020-03-01", "n/a", "5", "", "0", "6.0"),
        ],
    )
    got = sorted(covid.clean(df).collect())
    counts = {(r.country, r.date): (r.total_cases, r.new_cases, r.total_deaths, r.new_deaths) for r in got}
    assert counts == {
        ("Aland", dt.date(2020, 3, 1)): (10, 10, 1, 0),
        ("Aland", dt.date(2020, 3, 2)): (16777217, -3, 2, 1),
        ("New Bland", dt.date(2020, 3, 1)): (0, 5, 0, 0),
    }
    assert {r.average_global_new_cases_per_million for r in got} == {3.0}
    compat = covid.normalize(df, compat=True).collect()
    assert all(r.total_deaths == r.total_cases for r in compat)
    assert covid.calendar(df).count() == 3
    assert covid.calendar(df).distinct().count() == 2


def test_malformed_row_fails_the_clean_job(spark):
    df = raw(spark, [("Aland", "2020-02-30", "1", "1", "1", "1", "1")])
    with pytest.raises((CapturedException, PySparkException)):
        covid.clean(df, on_bad="fail").collect()
    assert covid.normalize(df, on_bad="drop").count() == 0


SERIES = [("2020-03-01", 10), ("2020-03-02", 20), ("2020-03-03", 0), ("2020-03-05", 30), ("2020-03-14", 5)]


def _series(spark, rows=SERIES, location="Upper Kalo"):
    return raw(spark, [(location, d, "0", str(n), "0", "0", "1") for d, n in rows])


def test_spread_uses_calendar_days(spark):
    got = {r.date.day: r.covid_spread_speed for r in covid.spread(_series(spark)).collect()}
    assert got[1] is None and got[2] == 0.5 and got[3] is None
    assert got[5] == pytest.approx(1 / 3)
    assert got[14] is None  # the previous row is nine days back; a row-count frame would give 3.0


def test_spread_compat_special_values(spark):
    got = {r.date.day: r.covid_spread_speed for r in covid.spread(_series(spark), compat=True).collect()}
    assert math.isnan(got[1]) and got[2] == 0.5 and got[3] == math.inf and math.isnan(got[14])
    negative = _series(spark, [("2020-03-01", -4), ("2020-03-02", 0)])
    got = {r.date.day: r.covid_spread_speed for r in covid.spread(negative, compat=True).collect()}
    assert got[2] == -math.inf
    zero = _series(spark, [("2020-03-01", 0), ("2020-03-02", 0)])
    assert math.isnan(covid.spread(zero, compat=True).where("day(date) = 2").first().covid_spread_speed)


def test_spread_by_anchor_row_set(spark):
    rows = covid.spread_by_anchor(_series(spark)).collect()
    anchors = sorted(r.anchor_date.day for r in rows)
    assert anchors == list(range(1, 13)) + list(range(14, 22))
    by_anchor = {r.anchor_date.day: r for r in rows}
    for k in range(5, 13):
        assert by_anchor[k].date == dt.date(2020, 3, 5)
    for k in range(5, 10):
        assert by_anchor[k].covid_spread_speed == pytest.approx(1 / 3)
    assert by_anchor[10].covid_spread_speed == 0.0
    assert by_anchor[11].covid_spread_speed is None and by_anchor[12].covid_spread_speed is None
    spread = {r.date: r.covid_spread_speed for r in covid.spread(_series(spark)).collect()}
    for r in rows:
        if r.anchor_date == r.date:
            assert r.covid_spread_speed == spread[r.date]


def test_one_row_per_country_day_keeps_the_smallest(spark):
    df = raw(
        spark,
        [
            ("Aland", "2020-03-01", "5", "9", "0", "0", "1"),
            ("Aland", "2020-03-01", "5", "7", "0", "0", "1"),
            ("Aland", "2020-03-01", "5", "7", "0", "0", "1"),
            ("Aland ", "2020-03-01", "5", "8", "0", "0", "1"),
        ],
    )
    got = sorted((r.country, r.new_cases) for r in covid.dedupe_country_day(covid.normalize(df)).collect())
    assert got == [("Aland", 7), ("Aland ", 8)]


def test_spread_does_not_depend_on_partitioning(spark):
    df = _series(spark)
    one = sorted(covid.spread(df.coalesce(1)).collect())
    many = sorted(covid.spread(df.repartition(5)).collect())
    assert one == many


def test_final_order_is_date_then_code_point(spark):
    df = raw(
        spark,
        [
            ("Zeta", "2020-03-01", "1", "1", "1", "1", "1"),
            ("Ålvik", "2020-03-01", "1", "1", "1", "1", "1"),
            ("Alpha Beta", "2020-03-02", "1", "1", "1", "1", "1"),
            ("Alpha", "2020-03-01", "1", "1", "1", "1", "1"),
        ],
    )
    got = [(r.date.day, r.country) for r in covid.by_date(covid.spread(df)).collect()]
    assert got == [(1, "Alpha"), (1, "Zeta"), (1, "Ålvik"), (2, "Alpha Beta")]


def test_weekly_totals(spark):
    rows = [
        ("A", "2020-03-01", "0", "5", "0", "1", "1"),  # a Sunday: the week of Monday 24 February
        ("A", "2020-03-02", "0", "7", "0", "0", "1"),
        ("A", "2020-03-02", "0", "7", "0", "0", "1"),  # exact repeat counts once
        ("A", "2020-03-04", "0", "n/a", "0", "1", "1"),  # unparseable count is 0
        ("A", "2020-03-08", "0", "3", "0", "2", "1"),
        ("A", "03/05/2020", "0", "9", "0", "9", "1"),  # no ISO date: dropped
        ("B", "2020-03-03", "0", "4", "0", "0", "1"),
    ]
    got = {(r.country, r.week_start.isoformat()): (r.new_cases, r.new_deaths, r.n_days)
           for r in covid.weekly_totals(raw(spark, rows)).collect()}
    assert got == {("A", "2020-02-24"): (5, 1, 1), ("A", "2020-03-02"): (10, 3, 3), ("B", "2020-03-02"): (4, 0, 1)}
