"""Trending videos against game names and the epidemic."""

from __future__ import annotations

import datetime as dt
import re
import statistics

import pytest

from trendlake.plans import trends

MAY_1, MAY_2 = dt.date(2021, 5, 1), dt.date(2021, 5, 2)


@pytest.fixture(scope="module")
def mentions(spark):
    """Mentions in a few made-up rows: repeats, changed and shared titles, and missing values."""
    videos = [
        ("a", "Half-Life 3 is here", "2021-05-01T00:00:00Z", "5"),
        ("a", "Half-Life 3 is here", "2021-05-01T00:00:00Z", "5"),
        ("a", "Half-Life 3 is here", "2021-05-02T00:00:00Z", "9"),
        ("a", "HALF LIFE, half life!", "2021-05-02T00:00:00Z", "7"),
        ("b", "Half-Life 3 is here", "2021-05-02T00:00:00Z", "no number"),
        ("b", "Half a lifetime", "2021-05-01T00:00:00Z", "100"),
        (None, "Playing half life", "2021-05-01T00:00:00Z", None),
        (None, "Playing half life", "2021-05-01T00:00:00Z", "2"),
        ("c", None, "2021-05-01T00:00:00Z", "3"),
        ("c", "", "2021-05-01T00:00:00Z", "3"),
        ("c", "Half life", "soon", "3"),
    ]
    games = [(1, "Half-Life"), (2, "half life"), (3, "3"), (4, "?!"), (5, None), (6, "Here is")]
    phrases = trends.name_phrases(spark.createDataFrame(games, "game_id bigint, name string"))
    players = spark.createDataFrame([(1, MAY_2, 40), (6, MAY_1, 1)], "game_id bigint, date date, player_count bigint")
    rows = spark.createDataFrame(videos, "video_id string, title string, trending_date string, view_count string")
    return trends.game_mentions(rows, phrases, players)


def test_each_video_counts_once_a_day_with_its_most_views(mentions):
    assert sorted(map(tuple, mentions.collect()), key=lambda row: row[:2]) == [
        (1, MAY_1, 2, 7, None),
        (1, MAY_2, 2, 9, 40),
        (2, MAY_1, 2, 7, None),
        (2, MAY_2, 2, 9, None),
        (3, MAY_1, 1, 5, None),
        (3, MAY_2, 2, 9, None),
    ]


def test_a_title_is_cut_into_runs_once_for_all_its_days(mentions):
    text = mentions._jdf.queryExecution().executedPlan().toString()
    cut = [line for line in text.splitlines() if "Generate explode(array_distinct(" in line]
    assert cut and all(re.search(r"\[title_hash#\d+L\], false, \[phrase#\d+\]", line) for line in cut)
    assert re.search(r"HashAggregate\(keys=\[title_hash#\d+L, title#\d+\]", text)


CASES = {MAY_1: 10.0, MAY_2: 40.0, dt.date(2021, 5, 3): 20.0}


@pytest.fixture(scope="module")
def tagged_videos():
    """Made-up rows: repeats, tags that change from day to day or within a day, and missing values."""
    return [
        ("a", "Game|game|Fun", "2021-05-01T00:00:00Z"),
        ("a", "Game|game|Fun", "2021-05-01T00:00:00Z"),
        ("a", "Game|game|Fun", "2021-05-02T00:00:00Z"),
        ("b", "fun|news", "2021-05-01T00:00:00Z"),
        ("b", "news|sport", "2021-05-01T00:00:00Z"),
        ("b", "NEWS||sport", "2021-05-02T00:00:00Z"),
        ("b", "[None]", "2021-05-03T00:00:00Z"),
        ("c", None, "2021-05-01T00:00:00Z"),
        ("c", "", "2021-05-02T00:00:00Z"),
        ("c", "[none]|fun", "2021-05-03T00:00:00Z"),
        (None, "news", "2021-05-02T00:00:00Z"),
        (None, "news|fun", "2021-05-03T00:00:00Z"),
        ("d", "late", "2021-06-01T00:00:00Z"),
        ("d", "late", "soon"),
    ]


@pytest.fixture(scope="module")
def correlations(spark, tagged_videos):
    days = [(day, len({v for v, _, d in tagged_videos if d[:10] == str(day)}), cases) for day, cases in CASES.items()]
    rows = spark.createDataFrame(tagged_videos, "video_id string, tags string, trending_date string")
    return trends.tag_correlations(rows, spark.createDataFrame(days, "date date, day_videos bigint, cases double"))


def test_a_video_counts_once_per_tag_and_day_when_its_tags_change(correlations, tagged_videos):
    found = {row["tag"]: row for row in correlations.collect()}
    assert found.keys() == {"game", "fun", "news", "sport", "[none]"}
    for tag, row in found.items():
        having = {(v, d[:10]) for v, t, d in tagged_videos if t and t.lower() != "[none]" and tag in t.lower().split("|")}
        shares = [
            sum(d == str(day) for _, d in having) / len({v for v, _, d in tagged_videos if d[:10] == str(day)}) for day in CASES
        ]
        assert (row["n_days"], row["n_videos"]) == (len({d for _, d in having}), len({v for v, _ in having}))
        assert row["correlation"] == pytest.approx(statistics.correlation(shares, list(CASES.values())))


def test_days_are_gathered_before_tags_are_split(correlations):
    text = correlations._jdf.queryExecution().executedPlan().toString()
    gathered = re.findall(r"keys=\[([^]]*)\], functions=\[partial_collect_set\(date#", text)
    assert gathered and all(re.fullmatch(r"video_id#\d+, tags#\d+", keys) for keys in gathered)
