"""Player-count histories on small made-up series."""

from __future__ import annotations

import datetime as dt

from trendlake.operators import daily_fill
from trendlake.plans import playcounts
from trendlake.sources import responses as resp

HISTORY_SCHEMA = "game_id bigint, playcounts array<struct<timestamp:bigint,count:bigint>>"
JAN30, JAN31, FEB1, FEB2 = 1580342400000, 1580428800000, 1580515200000, 1580601600000


def histories(spark):
    return spark.createDataFrame(
        [
            (10, [(JAN30, 100), (JAN31, 200), (FEB2, 50)]),
            (20, [(JAN30, 151), (FEB1, 50)]),
            (30, []),
        ],
        HISTORY_SCHEMA,
    )


def calendar(spark):
    days = ["2020-01-30", "2020-01-30", "2020-02-01", "2020-02-02", "2020-02-03"]
    return spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "date date")


def _filled(df):
    return {(r.game_id, r.date.isoformat()[5:]): r.player_count for r in df.collect()}


def test_month_last_and_observed_first_fills(spark):
    samples = playcounts.flatten(histories(spark))
    w4 = _filled(playcounts.fill_month_last(samples))
    w5 = _filled(playcounts.fill_observed_first(samples))
    assert w4 == {
        (10, "01-30"): 200, (10, "01-31"): 200, (10, "02-01"): 50, (10, "02-02"): 50,
        (20, "01-30"): 151, (20, "01-31"): 151, (20, "02-01"): 50,
    }
    assert w5 == {**w4, (10, "01-30"): 100}


def test_daily_leaders_on_the_calendar(spark):
    def stats(observed_first):
        rows = playcounts.daily_stats(histories(spark), calendar(spark), observed_first).collect()
        return {r.date.isoformat()[5:]: (r.mostPopular, r.averageGamersCount, r.total) for r in rows}

    assert stats(False) == {"01-30": (10, 175, 351), "02-01": (10, 50, 100), "02-02": (10, 50, 50)}
    assert stats(True) == {"01-30": (20, 125, 251), "02-01": (10, 50, 100), "02-02": (10, 50, 50)}


def test_month_without_samples_gives_no_rows(spark):
    mar1 = 1583020800000
    h = spark.createDataFrame([(1, [(JAN31, 5), (mar1, 7)])], HISTORY_SCHEMA)
    samples = playcounts.flatten(h)
    assert playcounts.daily_spine(samples).count() == 31
    assert sorted(_filled(playcounts.fill_month_last(samples)).values()) == [5, 7]


def test_last_sample_is_by_array_position(spark):
    h = spark.createDataFrame([(1, [(JAN31 + 5000, 9), (JAN31, 4)])], HISTORY_SCHEMA)
    samples = playcounts.flatten(h)
    assert [r.pos for r in samples.orderBy("pos").collect()] == [1, 2]
    assert [r.player_count for r in playcounts.last_sample_per_day(samples).collect()] == [4]
    month = daily_fill.last_per_month(samples).first()
    assert (month.month, month.player_count) == (dt.date(2020, 1, 1), 4)


def test_body_decoding_cases(spark):
    bodies = {
        1: "[[1,2]]",
        2: "[[1,2,3]]",
        3: "[[7]]",
        4: "[]",
        5: "<html><body>busy</body></html>",
        6: "[[1,null]]",
        7: None,
        8: "[[1, 2], [], [3, 4]]",
        9: "[[1.5,2]]",
        10: "[[1,2]] trailing",
    }
    rows = [(k, dt.datetime(2023, 1, 1), 200, b, None) for k, b in bodies.items()]
    df = spark.createDataFrame(rows, "game_id bigint, requested_at timestamp, status bigint, body string, error string")
    got = {r.game_id: [tuple(p) for p in r.playcounts] for r in resp.decode(df).collect()}
    assert got == {
        1: [(1, 2)], 2: [(1, 3)], 3: [(7, 7)], 4: [], 5: [], 6: [], 7: [], 8: [(1, 2), (3, 4)], 9: [], 10: [],
    }


def test_latest_response_wins_and_errors_are_reported(spark):
    t0, t1 = dt.datetime(2023, 1, 10), dt.datetime(2023, 1, 12)
    rows = [
        (1, t0, None, None, "connection reset by peer"),
        (1, t1, 200, "[[5,6]]", None),
        (2, t0, 200, "[[5,6]]", None),
        (2, t1, None, None, "read timed out"),
        (3, t1, 503, "<html>", None),
        (3, t1, 200, "[[1,1]]", None),
    ]
    df = spark.createDataFrame(rows, "game_id bigint, requested_at timestamp, status bigint, body string, error string")
    assert [tuple(r)[0::2] for r in resp.transport_errors(df).collect()] == [(2, "read timed out")]
    h = {r.game_id: [tuple(p) for p in r.playcounts] for r in resp.histories(df).collect()}
    assert h == {1: [(5, 6)], 3: [(1, 1)]}


def test_monthly_summary(spark):
    h = spark.createDataFrame(
        [
            # peak 200 reached twice: the first in series order (Jan 31) is the peak day
            (10, [(JAN30, 100), (JAN31, 200), (JAN30 + 5000, 200), (FEB2, 50)]),
            (20, [(FEB1, 7)]),
            (30, []),
        ],
        HISTORY_SCHEMA,
    )
    got = {
        (r.game_id, r.month.isoformat()): (
            r.n_samples, r.min_players, r.mean_players, r.peak_players, r.peak_date.isoformat(), r.last_players
        )
        for r in playcounts.monthly_summary(playcounts.flatten(h)).collect()
    }
    assert got == {
        (10, "2020-01-01"): (3, 100, 500 / 3, 200, "2020-01-31", 200),
        (10, "2020-02-01"): (1, 50, 50.0, 50, "2020-02-02", 50),
        (20, "2020-02-01"): (1, 7, 7.0, 7, "2020-02-01", 7),
    }
