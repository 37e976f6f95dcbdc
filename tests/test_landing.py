"""Landing-line readers, shape routing, validation and resumable ingest."""

from __future__ import annotations

import datetime as dt
import json

from trendlake.sources import ingest, landing

SPY = {
    "key": "10",
    "value": {
        "appid": 10, "name": "Game", "developer": "d", "publisher": "p", "score_rank": 97, "positive": 5,
        "negative": 1, "userscore": 0, "owners": "0 .. 20,000", "average_forever": 0, "average_2weeks": 0,
        "median_forever": 0, "median_2weeks": 0, "ccu": 3, "extra": [1],
    },
}
STORE = {"key": "20", "value": {"steam_appid": 20, "release_date": {"coming_soon": False, "date": "Aug 1, 2012"}}}
COVID = dict(
    date="2021-07-05", location="Upper Kalo", total_cases="1.0", new_cases="1.0",
    total_deaths="0", new_deaths="0", new_cases_per_million="0.5",
)

# Made-up lines for the test; the broken ones (BOM, truncation, junk) are deliberate.
LINES = [
    ("landing/d1/spy-1.jsonl", 1, json.dumps(SPY)),
    ("landing/d1/spy-1.jsonl", 2, "\ufeff" + json.dumps(SPY)),
    ("landing/d1/spy-1.jsonl", 3, json.dumps({**SPY, "value": {**SPY["value"], "price": None}}) + "\r"),
    ("landing/d1/spy-1.jsonl", 4, ""),
    ("landing/d1/spy-1.jsonl", 5, json.dumps(SPY)[:40]),
    ("landing/d1/spy-1.jsonl", 6, json.dumps({**SPY, "value": {**SPY["value"], "appid": 1.5}})),
    ("landing/d2/mixed-1.jsonl", 1, json.dumps(STORE) + "\r"),
    ("landing/d2/mixed-1.jsonl", 2, "<!doctype html>\r"),
    ("landing/d2/mixed-1.jsonl", 3, json.dumps(SPY)),
    ("landing/d3/covid-1.jsonl", 1, json.dumps(COVID)),
    ("landing/d3/covid-1.jsonl", 2, json.dumps({**COVID, "date": "05/07/2021"})),
    ("landing/d3/covid-1.jsonl", 3, json.dumps({k: v for k, v in COVID.items() if k != "new_deaths"})),
    ("landing/d3/covid-1.jsonl", 4, "[1, 2, 3]"),
    ("stage/steam_01/p/part-r-00000", 1, '31710\t{"game_id": 31710, "name": "A", "positive": 5, "negative": 1, '
     '"owners": "0 .. 20,000", "ccu": 9, "release_date": "2008-10-01"}\r'),
    ("stage/steam_01/p/part-r-00000", 2, '31711 {"game_id": 31711}'),
    ("stage/covid_03/p/part-r-00000", 1, 'Upper Kalo/2022-04-13\t{"date": "2022-04-13", "country": "Upper Kalo", '
     '"total_cases": 1, "new_cases": 2, "total_deaths": 3, "new_deaths": 4, "covid_spread_speed": null, '
     '"average_global_new_cases_per_million": 12.5}'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, line string")


def test_spy_lines_follow_the_line_rules(spark):
    got = {r.line_no: r for r in landing.spy_lines(lines(spark)).collect()}
    assert sorted(got) == [1, 3]
    assert got[1].score_rank == "97" and got[3].price is None


def test_route_by_shape(spark):
    got = sorted((r.source_file.split("/")[-1], r.line_no, r.shape) for r in landing.route_by_shape(lines(spark)).collect())
    spy = [("spy-1.jsonl", n, "spy") for n in (1, 3)] + [("spy-1.jsonl", n, "junk") for n in (2, 4, 5, 6)]
    mixed = [("mixed-1.jsonl", 1, "store"), ("mixed-1.jsonl", 2, "junk"), ("mixed-1.jsonl", 3, "spy")]
    covid = [("covid-1.jsonl", 1, "covid"), ("covid-1.jsonl", 2, "covid"), ("covid-1.jsonl", 3, "junk"),
             ("covid-1.jsonl", 4, "junk")]
    assert got == sorted(spy + mixed + covid)


def test_covid_line_validation_reasons(spark):
    got = sorted((r.line_no, r.reason) for r in landing.quarantined_covid_lines(lines(spark)).collect())
    assert got == [(2, "bad_date"), (3, "missing_field"), (4, "not_json")]
    assert [r.location for r in landing.valid_covid_records(lines(spark)).collect()] == ["Upper Kalo"]


def test_validate_files(spark):
    got = {r.source_file.split("/")[-1]: (r.n_lines, r.n_blank, r.n_valid) for r in landing.validate_files(lines(spark)).collect()}
    assert got == {"spy-1.jsonl": (6, 1, 2), "mixed-1.jsonl": (3, 0, 2), "covid-1.jsonl": (4, 0, 1)}


def test_keyed_stage_outputs(spark):
    games = landing.keyed_games(lines(spark)).collect()
    assert [(g.game_id, g.release_date) for g in games] == [(31710, dt.date(2008, 10, 1))]
    spread = landing.keyed_spread(lines(spark)).collect()
    assert [(s.country, s.covid_spread_speed) for s in spread] == [("Upper Kalo", None)]


MANIFEST = [
    ("landing/d1/spy-1.jsonl", "failed", dt.datetime(2023, 1, 5), None, None, "unexpected end of input"),
    ("landing/d1/spy-1.jsonl", "done", dt.datetime(2023, 1, 6), "out/a", 6, None),
    ("landing/d2/mixed-1.jsonl", "done", dt.datetime(2023, 1, 6), "out/b", 3, None),
    ("landing/d2/mixed-1.jsonl", "failed", dt.datetime(2023, 1, 6), None, None, "same time as done"),
    ("landing/d3/covid-1.jsonl", "started", dt.datetime(2023, 1, 7), None, None, None),
    ("landing/d0/gone.jsonl", "failed", dt.datetime(2023, 1, 7), None, None, None),
]


def test_files_to_convert_and_a_second_run(spark, out_dir):
    manifest = spark.createDataFrame(MANIFEST, ingest.MANIFEST_SCHEMA)
    more = lines(spark).unionByName(spark.createDataFrame([("landing/d4/store-9.jsonl", 1, json.dumps(STORE))], "source_file string, line_no bigint, line string"))
    todo = sorted(tuple(r) for r in ingest.files_to_convert(more, manifest).collect())
    assert todo == [("landing/d3/covid-1.jsonl", "unfinished"), ("landing/d4/store-9.jsonl", "new")]

    manifest_path = f"{out_dir}/manifest"
    manifest.write.parquet(manifest_path)
    appended = ingest.convert_pending(spark, more, manifest_path, f"{out_dir}/run1")
    assert sorted(r.source_file for r in appended.collect()) == [r[0] for r in todo]
    store_rows = spark.read.parquet(f"{out_dir}/run1/routed_store").collect()
    assert [r.steam_appid for r in store_rows] == [20]
    again = ingest.files_to_convert(more, spark.read.parquet(manifest_path))
    assert again.count() == 0


def test_ingest_job_converts_on_its_own_manifest_copy(spark, data_root, out_dir):
    import os

    from trendlake.jobs import landing as landing_jobs

    folder = os.path.join(data_root, "sf0.01")
    listed = sorted(tuple(r) for r in landing_jobs.ingest_new_files(spark, folder, out_dir).collect())
    assert listed and all(reason in ("new", "retry", "unfinished") for _, reason in listed)
    after = ingest.files_to_convert(
        spark.read.parquet(f"{folder}/landing_lines.parquet"), spark.read.parquet(f"{out_dir}/manifest")
    )
    assert after.count() == 0
    given = spark.read.parquet(f"{folder}/ingest_manifest.parquet").count()
    assert spark.read.parquet(f"{out_dir}/manifest").count() == given + len(listed)
    assert landing_jobs.ingest_new_files(spark, folder, out_dir).count() == 0


def test_typed_records_drop_or_fail(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from trendlake.functions import json_shapes as js

    fields = [
        ("appid", "$.value.appid", js.INTEGER, "bigint"),
        ("name", "$.value.name", js.STRING, "string"),
        ("price", "$.value.price", js.STRING + js.NULL + js.ABSENT, "string"),
    ]
    spy_file = lines(spark).where("source_file LIKE '%spy-1%'")
    got = sorted((r.line_no, r.appid, r.price) for r in landing.typed_records(spy_file, fields).collect())
    assert got == [(1, 10, None), (3, 10, None)]
    with pytest.raises((CapturedException, PySparkException)):
        landing.typed_records(spy_file, fields, on_bad="fail").collect()


def test_unknown_shapes(spark):
    # Made-up landing lines, damaged ones included.
    lines = ['{"a": 1, "b": [1, 2.5]}', '{"b":[7],"a":-1e9}\r', '{"a": "1", "b": []}', "<html>", '{"a": 1', "\ufeff{}", "[NaN]", "\r", "", " {} ", "9" * 5000, "null", "true"]
    rows = [(f"landing/d/mixed-{i % 3}.jsonl", i, line) for i, line in enumerate(lines, 1)]
    found = landing.unknown_shapes(spark.createDataFrame(rows, "source_file string, line_no bigint, line string").repartition(4))
    name = "landing/d/mixed-{}.jsonl".format
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        (name(1), 1, lines[0], 2, 2),
        (name(0), 3, lines[2], 1, 1),
        (name(0), 6, lines[5], 4, 3),
        (name(1), 10, " {} ", 1, 1),
        (name(2), 11, lines[10], 1, 1),
        (name(0), 12, "null", 1, 1),
        (name(1), 13, "true", 1, 1),
    ])
