"""Physical plan properties that keep the jobs scalable."""

from __future__ import annotations

import os

from trendlake.jobs import covid, playcounts, steam, youtube


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_row_per_key_is_limited_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(steam.spy_dedupe(spark, folder))
    partial = text.index("Partial")
    assert "WindowGroupLimit" in text and partial > text.index("Exchange")


def test_global_mean_is_a_scalar_subquery_not_a_join(spark, data_root):
    df = covid.covid_spread(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in text.lower() and "Join" not in text


def test_calendar_and_categories_are_broadcast(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(youtube.video_daily_stats(spark, folder))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_no_python_evaluation_in_table_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (
        covid.covid_spread(spark, folder),
        playcounts.fill_observed_first(spark, folder),
        youtube.youtube_enrich_job(spark, folder),
        youtube.video_category_day_totals(spark, folder),
        youtube.video_channel_day_leaders(spark, folder),
        covid.covid_weekly_country_totals(spark, folder),
        playcounts.game_monthly_players(spark, folder),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_the_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(youtube.video_daily_stats(spark, folder))
    video_scan = [ln for ln in text.splitlines() if "video_trending" in ln]
    assert video_scan and all("description" not in ln for ln in video_scan)


def test_distinct_videos_per_category_spread_over_videos(spark, data_root):
    text = plan(youtube.video_category_day_totals(spark, os.path.join(data_root, "sf0.001")))
    spread = [ln for ln in text.splitlines() if "Exchange hashpartitioning" in ln and "video_id" in ln]
    assert spread and "BroadcastHashJoin" in text and "SortMergeJoin" not in text
