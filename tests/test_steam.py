"""Game catalog plan on small made-up catalogs."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import json

import pytest

from trendlake.jobs.steam import spy_rows_as_text
from trendlake.plans import steam
from trendlake.sinks.files import keyed_json, write_csv, write_keyed_lines
from trendlake.sources.envelopes import SPY_FIELDS, unwrap_spy, unwrap_store

GAME_SCHEMA = "game_id bigint, name string, positive bigint, negative bigint, owners string, ccu bigint, release_date date"
BASE = dict(
    game_id=1,
    name="Base",
    positive=40000,
    negative=9999,
    owners="10,000,000 .. 20,000,000",
    ccu=5001,
    release_date=dt.date(2019, 12, 31),
)


def games(spark, rows):
    cols = [c.split()[0] for c in GAME_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], GAME_SCHEMA)


@pytest.mark.parametrize(
    "change",
    [
        {"release_date": dt.date(2020, 1, 1)},
        {"negative": 10000},
        {"positive": 30000, "negative": 0},
        {"positive": 0, "negative": 0},
        {"ccu": 5000},
        {"owners": "5,000,000 .. 10,000,000"},
        {"owners": ""},
    ],
)
def test_each_boundary_fails_selection(spark, change):
    assert steam.choose(games(spark, [BASE])).count() == 1
    assert steam.choose(games(spark, [{**BASE, **change}])).count() == 0


SPY_SCHEMA = (
    "key string, value struct<appid bigint, name string, developer string, publisher string, score_rank string, "
    "positive bigint, negative bigint, userscore bigint, owners string, average_forever bigint, "
    "average_2weeks bigint, median_forever bigint, median_2weeks bigint, price string, initialprice string, "
    "discount string, ccu bigint>"
)
STORE_SCHEMA = (
    "key string, value struct<steam_appid bigint, type string, name string, is_free boolean, "
    "release_date struct<coming_soon boolean, date string>>"
)


def spy_row(appid, name="g", price="999", key=None):
    return (key or str(appid), (appid, name, "dev", "pub", "", 10, 1, 0, "0 .. 20,000", 0, 0, 0, 0, price, price, "0", 1))


def store_row(appid, date="Jan 1, 2015", coming_soon=False):
    return (str(appid), (appid, "game", "n", False, (coming_soon, date)))


def test_combine_and_unmatched(spark):
    spy = unwrap_spy(spark.createDataFrame([spy_row(1), spy_row(2, "b"), spy_row(2, "a"), spy_row(3)], SPY_SCHEMA))
    store = unwrap_store(
        spark.createDataFrame([store_row(2), store_row(3, "Coming soon", True), store_row(4)], STORE_SCHEMA)
    )
    combined = steam.combine(spy, store).collect()
    assert [(r.game_id, r.name, r.release_date) for r in combined] == [(2, "a", dt.date(2015, 1, 1))]
    unmatched = sorted(tuple(r) for r in steam.unmatched(spy, store).collect())
    assert unmatched == [(1, "store"), (4, "spy")]


def test_picked_store_row_decides_even_if_another_parses(spark):
    spy = unwrap_spy(spark.createDataFrame([spy_row(7)], SPY_SCHEMA))
    store = unwrap_store(
        spark.createDataFrame([store_row(7, "Aug 1, 2012 (EA)"), store_row(7, "Sep 1, 2012", True)], STORE_SCHEMA)
    )
    assert steam.combine(spy, store).count() == 0


def test_invalid_envelopes_are_dropped_and_the_id_comes_from_the_payload(spark):
    rows = [spy_row(5, key="999"), ("6", None), ("7", (None,) + spy_row(7)[1][1:]), spy_row(8, price=None)]
    got = unwrap_spy(spark.createDataFrame(rows, SPY_SCHEMA)).collect()
    assert sorted(r.appid for r in got) == [5, 8]
    assert [r.price for r in got if r.appid == 8] == [None]


def test_take_orders_ids_as_text(spark):
    rows = [{**BASE, "game_id": i, "name": str(i)} for i in (20, 100, 3)]
    assert [r.game_id for r in steam.take_first(games(spark, rows), 2).collect()] == [100, 20]


def test_top_by_ccu_ranks_and_breaks_ties_by_id(spark):
    rows = [{**BASE, "game_id": i, "ccu": c} for i, c in ((5, 10), (3, 10), (9, 50))]
    got = [(r.game_id, r.rank) for r in steam.top_by_ccu(games(spark, rows), 2).collect()]
    assert got == [(9, 1), (3, 2)]


def test_keyed_lines_are_in_text_order(spark, out_dir):
    rows = [{**BASE, "game_id": i} for i in (1002, 1001990, 1002000)]
    keyed = keyed_json(games(spark, rows), "game_id", steam.GAME_COLUMNS)
    write_keyed_lines(keyed, out_dir)
    lines = [ln for f in sorted(glob.glob(f"{out_dir}/part-*")) for ln in open(f, encoding="utf-8").read().splitlines()]
    assert [ln.split("\t", 1)[0] for ln in lines] == ["1001990", "1002", "1002000"]
    assert json.loads(lines[0].split("\t", 1)[1])["release_date"] == "2019-12-31"


def test_spy_csv_round_trip(spark, out_dir):
    rows = [
        spy_row(1, name='Quoted "one", with comma'),
        spy_row(2, name="  spaced  ", price=None),
        spy_row(3, "Ünï 游戏"),
        spy_row(4, "two\nlines"),
    ]
    text = spy_rows_as_text(unwrap_spy(spark.createDataFrame(rows, SPY_SCHEMA)))
    write_csv(text.coalesce(1), out_dir, header=False)
    raw = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{out_dir}/part-*")))
    assert '"Quoted ""one"", with comma"' in raw
    parsed = list(csv.reader(io.StringIO(raw, newline="")))
    by_id = {r[0]: r for r in parsed}
    assert len(parsed) == 4 and all(len(r) == len(SPY_FIELDS) for r in parsed)
    assert by_id["1"][1] == 'Quoted "one", with comma'
    assert by_id["2"][1] == "  spaced  " and by_id["2"][SPY_FIELDS.index("price")] == ""
    assert by_id["3"][1] == "Ünï 游戏"
    assert by_id["4"][1] == "two\nlines" and '"two\nlines"' in raw
