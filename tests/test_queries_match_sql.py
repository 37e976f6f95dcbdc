"""Every table-level query against its DuckDB statement over the same raw tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys). Rows are compared as multisets; floats to six decimals.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import Row

from trendlake.jobs import covid, covid_sql, landing, landing_sql, panel, panel_sql, playcounts, playcounts_sql
from trendlake.jobs import steam, steam_sql, trends, trends_sql, youtube, youtube_sql

CASES = [
    (covid.covid_normalize, covid_sql.NORMALIZED_ROWS_SQL),
    (covid.covid_global_average, covid_sql.GLOBAL_AVERAGE_SQL),
    (covid.covid_dedupe_country_day, covid_sql.ONE_ROW_PER_COUNTRY_DAY_SQL),
    (covid.covid_clean_job, covid_sql.CLEANED_ROWS_SQL),
    (covid.covid_calendar_job, covid_sql.CALENDAR_SQL),
    (covid.covid_spread, covid_sql.SPREAD_SQL),
    (covid.covid_spread_compat, covid_sql.SPREAD_COMPAT_SQL),
    (covid.covid_spread_job, covid_sql.SPREAD_BY_ANCHOR_SQL),
    (covid.covid_end_to_end, covid_sql.SPREAD_SQL),
    (steam.unwrap_spy, steam_sql.SPY_ROWS_SQL),
    (steam.unwrap_store, steam_sql.STORE_ROWS_SQL),
    (steam.spy_dedupe, steam_sql.ONE_SPY_ROW_PER_ID_SQL),
    (steam.normalize_release_date, steam_sql.RELEASE_DATES_SQL),
    (steam.filter_store_release, steam_sql.KEPT_RELEASES_SQL),
    (steam.steam_combine_job, steam_sql.GAMES_SQL),
    (steam.steam_unmatched, steam_sql.UNMATCHED_IDS_SQL),
    (steam.filter_released_before, steam_sql.RELEASED_BEFORE_2020_SQL),
    (steam.filter_well_reviewed, steam_sql.WELL_REVIEWED_SQL),
    (steam.filter_many_owners, steam_sql.MANY_OWNERS_SQL),
    (steam.steam_choose_job, steam_sql.CHOSEN_GAMES_SQL),
    (steam.steam_take_job, steam_sql.FIRST_TWENTY_GAMES_SQL),
    (steam.top_games_by_ccu, steam_sql.TOP_TWENTY_BY_CCU_SQL),
    (steam.spy_to_csv, steam_sql.SPY_TEXT_ROWS_SQL),
    (steam.store_to_csv, steam_sql.STORE_TEXT_ROWS_SQL),
    (playcounts.latest_response_per_game, playcounts_sql.LATEST_RESPONSE_SQL),
    (playcounts.decode_playcounts, playcounts_sql.DECODED_RESPONSES_SQL),
    (playcounts.fetch_errors, playcounts_sql.TRANSPORT_ERRORS_SQL),
    (playcounts.steam_fetch_job, playcounts_sql.HISTORIES_SQL),
    (playcounts.flatten_playcounts, playcounts_sql.SAMPLES_SQL),
    (playcounts.last_sample_per_month, playcounts_sql.LAST_SAMPLE_PER_MONTH_SQL),
    (playcounts.game_monthly_players, playcounts_sql.GAME_MONTHLY_PLAYERS_SQL),
    (playcounts.last_sample_per_day, playcounts_sql.LAST_SAMPLE_PER_DAY_SQL),
    (playcounts.daily_spine, playcounts_sql.DAILY_SPINE_SQL),
    (playcounts.fill_month_last, playcounts_sql.FILL_MONTH_LAST_SQL),
    (playcounts.fill_observed_first, playcounts_sql.FILL_OBSERVED_FIRST_SQL),
    (playcounts.playcounts_in_calendar, playcounts_sql.MONTH_LAST_ON_CALENDAR_SQL),
    (playcounts.daily_player_stats, playcounts_sql.OBSERVED_FIRST_DAILY_STATS_SQL),
    (playcounts.steam_merge_job, playcounts_sql.MONTH_LAST_DAILY_STATS_SQL),
    (playcounts.steam_end_to_end, playcounts_sql.CHOSEN_GAMES_DAILY_STATS_SQL),
    (playcounts.playcounts_to_csv, playcounts_sql.SAMPLES_AS_TEXT_SQL),
    (youtube.youtube_categories, youtube_sql.CATEGORY_ROWS_SQL),
    (youtube.youtube_enrich_job, youtube_sql.ENRICHED_VIDEOS_SQL),
    (youtube.youtube_calendar_job, youtube_sql.CALENDAR_VIDEOS_SQL),
    (youtube.youtube_end_to_end, youtube_sql.CALENDAR_VIDEOS_SQL),
    (youtube.video_daily_stats, youtube_sql.VIDEO_DAILY_TOTALS_SQL),
    (youtube.video_dedupe_snapshot, youtube_sql.ONE_ROW_PER_VIDEO_DAY_SQL),
    (youtube.videos_to_jsonl, youtube_sql.VIDEO_TEXT_ROWS_SQL),
    (landing.read_lines, landing_sql.LINES_SQL),
    (landing.read_spy_lines, landing_sql.SPY_LINES_SQL),
    (landing.route_by_shape, landing_sql.SHAPE_ROWS_SQL),
    (landing.covid_line_validation, landing_sql.QUARANTINED_COVID_LINES_SQL),
    (landing.covid_clean_landing, landing_sql.CLEANED_LANDING_COVID_SQL),
    (landing.validate_files, landing_sql.FILE_VALIDATION_SQL),
    (landing.ingest_new_files, landing_sql.FILES_TO_CONVERT_SQL),
    (landing.read_keyed_games, landing_sql.KEYED_GAMES_SQL),
    (landing.read_keyed_spread, landing_sql.KEYED_SPREAD_SQL),
    (landing.steam_combine_from_landing, landing_sql.GAMES_FROM_LANDING_SQL),
    (panel.daily_panel, panel_sql.DAILY_PANEL_SQL),
    (panel.panel_country_correlations, panel_sql.COUNTRY_CORRELATIONS_SQL),
    (covid.covid_weekly_country_totals, covid_sql.WEEKLY_COUNTRY_TOTALS_SQL),
    (youtube.video_channel_day_leaders, youtube_sql.CHANNEL_DAY_LEADERS_SQL),
    (youtube.video_category_day_totals, youtube_sql.CATEGORY_DAY_TOTALS_SQL),
    (trends.video_trending_runs, trends_sql.VIDEO_TRENDING_RUNS_SQL),
    (trends.tag_epidemic_correlation, trends_sql.TAG_EPIDEMIC_CORRELATION_SQL),
    (trends.game_video_mentions, trends_sql.GAME_VIDEO_MENTIONS_SQL),
    (trends.video_versions, trends_sql.VIDEO_VERSIONS_SQL),
    (trends.game_epidemic_lags, trends_sql.GAME_EPIDEMIC_LAGS_SQL),
    (playcounts.game_dropout_report, playcounts_sql.GAME_DROPOUTS_SQL),
    (panel.panel_refresh, panel_sql.PANEL_REFRESH_SQL),
]


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (str(v) if math.isinf(v) else round(v, 6))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    assert _rows(query(spark, folder).collect()) == _rows(con.sql(sql).fetchall())


def test_ordered_outputs_are_ordered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = covid.covid_final_job(spark, folder).collect()
    assert [(r.date, r.country.encode()) for r in rows] == sorted((r.date, r.country.encode()) for r in rows)
    keys = [r.key for r in steam.keyed_games_export(spark, folder).collect()]
    assert keys == sorted(keys)
