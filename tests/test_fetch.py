"""The chart fetch with an in-process fake service; no network is used."""

from __future__ import annotations

import os

from trendlake.jobs import playcounts, steam
from trendlake.sources import fetch as fetching
from trendlake.sources import responses as resp

# Made-up replies for the test: a clean series, an HTML error page, a null pair and a transport failure.
REPLIES = {
    1: (200, "[[1580342400000, 10], [1580428800000, 12]]"),
    2: (429, "<html><body>slow down</body></html>"),
    3: (200, "[[1580342400000, null]]"),
}


def make_fake_service(replies: dict):
    """An in-process stand-in for the chart service (built locally so it ships to the workers by value)."""

    def fake_service(game_id: int) -> tuple[int, str]:
        if game_id not in replies:
            raise ConnectionError("name resolution failed")
        return replies[game_id]

    return fake_service


def test_one_request_per_game_and_errors_as_rows(spark, out_dir):
    games = spark.createDataFrame([(1,), (2,), (3,), (4,), (1,)], "game_id bigint")
    replies = fetching.fetch_once(spark, games, make_fake_service(REPLIES), out_dir, partitions=3)
    rows = {r.game_id: r for r in replies.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[2].status == 429 and rows[2].error is None
    assert rows[4].status is None and rows[4].body is None and "name resolution failed" in rows[4].error
    histories = {r.game_id: [tuple(p) for p in r.playcounts] for r in resp.histories(replies).collect()}
    assert histories == {1: [(1580342400000, 10), (1580428800000, 12)], 2: [], 3: []}
    assert [r.game_id for r in resp.transport_errors(replies).collect()] == [4]


def test_live_fetch_job_requests_the_chosen_games(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.01")
    replies = playcounts.steam_fetch_live(spark, folder, make_fake_service(REPLIES), out_dir)
    chosen = sorted(r.game_id for r in steam.steam_take_job(spark, folder).collect())
    assert sorted(r.game_id for r in replies.collect()) == chosen
    assert all(r.error for r in replies.collect())
    assert spark.read.parquet(f"{out_dir}/errors").count() == len(chosen)
