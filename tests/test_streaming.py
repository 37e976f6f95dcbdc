"""Streams fed the given tables as many shuffled files, stopped midway, restarted and replayed."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from trendlake.jobs import covid, landing, playcounts
from trendlake.streaming import covid_spread, landing_route, player_chart, video_daily
from trendlake.streaming import batch_log
from trendlake.streaming.batch_log import BatchLog, latest_per_key, summed

N_FILES = 6


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    """Snapshot the batch logs every two batches so the streams read through snapshots."""
    monkeypatch.setattr(batch_log, "DEFAULT_COMPACT_EVERY", 2)


def _split(spark, table_path: str, out: str, key: str | None = None) -> list[str]:
    """Write the table as ``N_FILES`` files in a shuffled order (late rows included) and list them."""
    df = spark.read.parquet(table_path)
    shuffled = df.orderBy(F.rand(7)).repartition(N_FILES, *([key] if key else []))
    shuffled.write.parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


def _feed(files: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def _rows(df):
    """Rows as sorted tuples; floats rounded, since a running sum adds in arrival order."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _run_in_two_parts(spark, module, files, out_dir, **kw):
    incoming, state = f"{out_dir}/incoming", f"{out_dir}/state"
    _feed(files[: len(files) // 2], incoming)
    module.run(spark, incoming, state, max_files_per_trigger=1, **kw)
    _feed(files[len(files) // 2 :], incoming)
    module.run(spark, incoming, state, max_files_per_trigger=1, **kw)
    return state


def test_covid_spread_stream_equals_batch(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.01")
    files = _split(spark, f"{folder}/covid_daily.parquet", f"{out_dir}/split")
    state = _run_in_two_parts(spark, covid_spread, files, out_dir)
    assert _rows(covid_spread.current(spark, state)) == _rows(covid.covid_spread(spark, folder))


def test_player_chart_stream_equals_batch(spark, data_root, out_dir):
    folder = os.path.join(data_root, "odd")
    files = _split(spark, f"{folder}/chart_responses.parquet", f"{out_dir}/split")
    state = _run_in_two_parts(spark, player_chart, files, out_dir)
    got = [(r.game_id, [tuple(p) for p in r.playcounts]) for r in player_chart.current(spark, state).collect()]
    want = [(r.game_id, [tuple(p) for p in r.playcounts]) for r in playcounts.steam_fetch_job(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert _rows(player_chart.errors(spark, state)) == _rows(playcounts.fetch_errors(spark, folder))


def test_landing_stream_routes_each_line_once(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.01")
    files = _split(spark, f"{folder}/landing_lines.parquet", f"{out_dir}/split", key="source_file")
    incoming, state = f"{out_dir}/incoming", f"{out_dir}/state"
    _feed(files[:3], incoming)
    landing_route.run(spark, incoming, state, max_files_per_trigger=1)
    _feed(files[3:], incoming)
    _feed([files[0]], f"{incoming}/again")  # the same lines delivered a second time
    landing_route.run(spark, incoming + "/*", state)
    landing_route.run(spark, incoming, state)
    assert _rows(landing_route.current(spark, state)) == _rows(landing.route_by_shape(spark, folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_video_daily_stream_counts_each_row_once(spark, data_root, out_dir, scale):
    folder = os.path.join(data_root, scale)
    files = _split(spark, f"{folder}/video_trending.parquet", f"{out_dir}/split")
    state = _run_in_two_parts(spark, video_daily, files, out_dir)
    got = _rows(video_daily.current(spark, state))
    rows = video_daily.keyed_rows(spark.read.parquet(f"{folder}/video_trending.parquet")).dropDuplicates(["fp"])
    want = rows.groupBy("date", "category_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("video_id").alias("n_videos"), F.sum("views").alias("views")
    )
    assert got == _rows(want)


def test_batch_log_skips_a_replayed_batch(spark, out_dir):
    log = BatchLog(spark, f"{out_dir}/log", "x bigint")
    assert log.write(spark.createDataFrame([(1,)], "x bigint"), 0)
    assert not log.write(spark.createDataFrame([(2,)], "x bigint"), 0)
    assert log.write(spark.createDataFrame([(3,)], "x bigint"), 1)
    assert sorted((r.x, r.batch_id) for r in log.read().collect()) == [(1, 0), (3, 1)]
    assert [r.x for r in log.read(up_to=0).collect()] == [1]


def test_later_snapshots_do_not_rewrite_earlier_rows(spark, out_dir):
    log = BatchLog(spark, f"{out_dir}/log", "x bigint", compact_every=2, gather=True)
    for number in range(5):
        log.write(spark.createDataFrame([(number,)], "x bigint"), number)
    snapshots = log._finished("snapshot")
    assert {n: sorted(r.x for r in spark.read.parquet(path).collect()) for n, path in snapshots.items()} == {1: [0, 1], 3: [2, 3]}
    assert sorted(r.x for r in log.read().collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.x for r in log.read(up_to=2).collect()) == [0, 1, 2]


def test_snapshots_keep_the_same_view(spark, out_dir):
    latest = BatchLog(spark, f"{out_dir}/latest", "k bigint, v bigint", latest_per_key(["k"]), compact_every=2)
    sums = BatchLog(spark, f"{out_dir}/sums", "k bigint, v bigint", summed(["k"], ["v"]), compact_every=2)
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (3, 31)], [(1, 12)]]
    for i, rows in enumerate(batches):
        latest.write(spark.createDataFrame(rows, "k bigint, v bigint"), i)
        sums.write(spark.createDataFrame(rows, "k bigint, v bigint"), i)
    assert sorted(latest._finished("snapshot")) == [1, 3]
    view = latest_per_key(["k"])(latest.read())
    assert sorted((r.k, r.v) for r in view.collect()) == [(1, 12), (2, 21), (3, 31)]
    totals = summed(["k"], ["v"])(sums.read())
    assert sorted((r.k, r.v) for r in totals.collect()) == [(1, 33), (2, 41), (3, 61)]
    as_of_2 = latest_per_key(["k"])(latest.read(up_to=2))
    assert sorted((r.k, r.v) for r in as_of_2.collect()) == [(1, 11), (2, 20), (3, 30)]
