"""Trending video plan and category documents on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from trendlake.plans import youtube
from trendlake.sources import documents

VIDEO_SCHEMA = ", ".join(f"{c} string" for c in youtube.VIDEO_RAW_COLUMNS)


def videos(spark, rows):
    """Video rows from ``(video_id, categoryId, view_count, trending_date)``; other fields filled."""
    full = []
    for vid, cat, views, day in rows:
        r = dict.fromkeys(youtube.VIDEO_RAW_COLUMNS, "x")
        r.update(video_id=vid, categoryId=cat, view_count=views, trending_date=day, comment_count="1")
        full.append(tuple(r[c] for c in youtube.VIDEO_RAW_COLUMNS))
    return spark.createDataFrame(full, VIDEO_SCHEMA)


def docs(spark, items):
    return spark.createDataFrame(items, "source_file string, document string")


CATEGORY_DOCS = [
    ("a.json", json.dumps({"kind": "list", "items": [{"id": "10", "snippet": {"title": "Music"}}]})),
    ("b.json", json.dumps({"items": [{"id": "x", "snippet": {"title": "Odd"}}, {"id": "10", "snippet": {"title": "Zz"}}]})),
    ("c.json", json.dumps({"items": [{"id": "11"}, {"id": 12, "snippet": {"title": "Num"}}]})),
    ("d.json", json.dumps([{"id": "13", "snippet": {"title": "Array doc"}}])),
    ("e.json", "{}"),
    ("f.json", '{"items": [{"id": "3", '),
]


def test_category_rows_and_documents_split(spark):
    d = docs(spark, CATEGORY_DOCS)
    cats = sorted(tuple(r) for r in documents.category_rows(d).collect())
    assert cats == [("a.json", "10", "Music"), ("b.json", "10", "Zz"), ("b.json", "x", "Odd")]
    rows = documents.documents_to_rows(d).collect()
    assert sorted((r.source_file, r.key) for r in rows if r.source_file == "a.json") == [
        ("a.json", "items"),
        ("a.json", "kind"),
    ]
    assert [(r.key, json.loads(r.value)) for r in rows if r.source_file == "d.json"] == [
        (None, {"id": "13", "snippet": {"title": "Array doc"}})
    ]
    assert not [r for r in rows if r.source_file == "e.json"]
    assert [r.source_file for r in documents.failed_documents(d).collect()] == ["f.json"]


def test_enrich_and_calendar(spark):
    cats = documents.category_rows(docs(spark, CATEGORY_DOCS))
    v = videos(
        spark,
        [
            ("a", "10", "100", "2020-08-12T00:00:00Z"),
            ("b", "x", "12.0", "2020-08-12T23:00:00-05:00"),
            ("c", "10", "", "2020-08-13T00:00:00Z"),
            ("d", "99", "5", "2020-08-12T00:00:00Z"),
            ("e", None, "5", "2020-08-12T00:00:00Z"),
            ("f", "10", "5", "20.12.08"),
        ],
    )
    enriched = youtube.enrich(v, cats)
    got = {r.video_id: (r.category_id, r.category_name, r.view_count) for r in enriched.collect()}
    assert got == {"a": (10, "Music", 100), "b": (-1, "Odd", 0), "c": (10, "Music", 0), "f": (10, "Music", 5)}
    cal = spark.createDataFrame([(dt.date(2020, 8, 12),), (dt.date(2020, 8, 12),)], "date date")
    kept = sorted(r.video_id for r in youtube.on_calendar(enriched, cal).collect())
    assert kept == ["a", "b"]
    totals = youtube.daily_totals(youtube.on_calendar(enriched, cal)).collect()
    assert [(r.date, r.video_count, r.video_views, r.video_comments) for r in totals] == [
        (dt.date(2020, 8, 12), 2, 100, 2)
    ]


def test_dedupe_snapshot_and_text_rows(spark):
    v = videos(spark, [("a", "10", "5", "d1"), ("a", "10", "3", "d1"), ("a", "10", "5", "d1"), ("a", "10", None, "d2")])
    got = sorted((r.trending_date, r.view_count) for r in youtube.dedupe_snapshot(v).collect())
    assert got == [("d1", "3"), ("d2", None)]
    nul = videos(spark, [("a\u0000b", "10", None, "d1")])
    row = youtube.as_json_ready_text(nul).first()
    assert row.video_id == "ab" and row.view_count == ""


def test_category_day_totals(spark):
    cats = documents.category_rows(docs(spark, CATEGORY_DOCS))
    v = videos(
        spark,
        [
            ("a", "10", "100", "2020-08-12T00:00:00Z"),
            ("a", "10", "100", "2020-08-12T00:00:00Z"),  # repeated row: counted twice, one video
            ("b", "10", "7", "2020-08-12T10:00:00Z"),
            ("c", "x", "oops", "2020-08-12T23:00:00-05:00"),
            ("d", "10", "1", "2020-08-13T00:00:00Z"),
            ("e", "10", "5", "20.12.08"),  # no written day: left out
            ("f", "10", "5", None),
            ("g", "99", "5", "2020-08-12T00:00:00Z"),  # unknown category: dropped by the join
        ],
    )
    got = {
        (r.date, r.category_id): (r.category_name, r.n_rows, r.n_videos, r.views, r.comments, r.day_share)
        for r in youtube.category_day_totals(youtube.enrich(v, cats)).collect()
    }
    day1, day2 = dt.date(2020, 8, 12), dt.date(2020, 8, 13)
    assert got == {
        (day1, 10): ("Music", 3, 2, 207, 3, 0.75),
        (day1, -1): ("Odd", 1, 1, 0, 1, 0.25),
        (day2, 10): ("Music", 1, 1, 1, 1, 1.0),
    }


def test_channel_day_leaders(spark):
    def row(vid, channel, day):
        r = dict.fromkeys(youtube.VIDEO_RAW_COLUMNS, "x")
        r.update(video_id=vid, channelId=channel, trending_date=day)
        return tuple(r[c] for c in youtube.VIDEO_RAW_COLUMNS)

    v = spark.createDataFrame(
        [
            row("v1", "c2", "2020-08-12T00:00:00Z"),
            row("v1", "c2", "2020-08-12T00:00:00Z"),  # repeated row: two rows, one video
            row("v2", "c2", "2020-08-12T10:00:00Z"),
            row("v3", "c1", "2020-08-12T00:00:00Z"),  # c1 ties c2 on rows and wins as the smaller id
            row("v4", "c1", "2020-08-12T00:00:00Z"),
            row("v5", "c1", "2020-08-12T23:00:00-05:00"),
            row("v6", None, "2020-08-12T00:00:00Z"),  # no channel: counts for the day only
            row("v7", "c3", "2020-08-13T00:00:00Z"),
            row("v8", "c3", "later"),  # no written day: left out
        ],
        VIDEO_SCHEMA,
    )
    got = {r.date.isoformat(): (r.channel_id, r.n_rows, r.n_videos, r.day_rows)
           for r in youtube.channel_day_leaders(v).collect()}
    assert got == {"2020-08-12": ("c1", 3, 3, 7), "2020-08-13": ("c3", 1, 1, 1)}
