"""Approximate queries against exact brute-force answers on the given tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from trendlake.functions.dates import written_day
from trendlake.jobs import youtube


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_distinct_videos_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    approx = {r.date: (r.n_rows, r.approx_videos) for r in youtube.approx_daily_distinct_videos(spark, folder).collect()}
    v = spark.read.parquet(f"{folder}/video_trending.parquet")
    exact = {
        r.date: (r.n, r.d)
        for r in v.groupBy(written_day("trending_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("video_id").alias("d"))
        .where("date IS NOT NULL")
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, (n, d) in exact.items():
        assert approx[day][0] == n
        assert abs(approx[day][1] - d) <= max(1, 0.1 * d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_view_quantiles_within_rank_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.category_id: r for r in youtube.approx_view_quantiles(spark, folder).collect()}
    groups = {}
    for r in youtube.youtube_enrich_job(spark, folder).select("category_id", "view_count").collect():
        groups.setdefault(r.category_id, []).append(r.view_count)
    assert got.keys() == groups.keys()
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks, f"{value} does not occur in category {cat}"
            assert min(abs(r - target) for r in ranks) <= slack
