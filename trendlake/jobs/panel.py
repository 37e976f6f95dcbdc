"""The daily panel entry point, joining all three datasets by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs._io import calendar_days, categories, publish, run_dir
from trendlake.plans import covid, playcounts, youtube
from trendlake.plans.panel import changed_player_days, country_correlations, with_players
from trendlake.plans.panel import daily_panel as _panel
from trendlake.sources import responses
from trendlake.sources.tables import read_table


def daily_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spread rows per country and day with the day's player statistics and video totals; written.

    The two per-day inputs are written first, so the panel starts from small
    durable tables rather than re-running their lineage.
    """
    path = run_dir(spark, "daily_panel", out_dir)
    raw_covid = read_table(spark, tables_dir, "covid_daily")
    calendar = calendar_days(spark, tables_dir)
    histories = responses.histories(read_table(spark, tables_dir, "chart_responses"))
    players = publish(spark, playcounts.daily_stats(histories, calendar), f"{path}/player_stats")
    enriched = youtube.enrich(read_table(spark, tables_dir, "video_trending"), categories(spark, tables_dir))
    videos = publish(spark, youtube.daily_totals(youtube.on_calendar(enriched, calendar)), f"{path}/video_stats")
    return publish(spark, _panel(covid.spread(raw_covid), players, videos), f"{path}/panel")


def panel_country_correlations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per country, the correlation of daily new cases with player totals and with video views.

    Computed from the written daily panel, so it measures the same days and
    values a reader of the panel sees.
    """
    return country_correlations(daily_panel(spark, tables_dir, out_dir))


def refresh_players(spark: SparkSession, panel_path: str, player_stats: DataFrame, work_dir: str) -> DataFrame:
    """Bring the panel at ``panel_path``, kept in one folder per date, up to date with ``player_stats``.

    Only the dates whose values change are rewritten. Returns them with their new and old values. The new rows are written to
    ``work_dir`` first, so a run that stops half way can be repeated: dates that are done already don't differ any more.
    """
    panel = spark.read.parquet(panel_path)
    changed = publish(spark, changed_player_days(panel, player_stats), f"{work_dir}/changed")
    rows = publish(spark, with_players(panel, changed), f"{work_dir}/rows")
    dates = rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    dates.partitionBy("date").parquet(panel_path)
    return changed


def panel_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily panel, then bring it up to date with the replies of a later chart run; returns the dates rewritten."""
    path = run_dir(spark, "panel_refresh", out_dir)
    before = daily_panel(spark, tables_dir, f"{path}/before")
    before.repartition("date").write.partitionBy("date").parquet(f"{path}/panel")
    earlier = read_table(spark, tables_dir, "chart_responses")
    replies = earlier.unionByName(read_table(spark, tables_dir, "chart_request_log").select(*earlier.columns))
    stats = playcounts.daily_stats(responses.histories(replies), calendar_days(spark, tables_dir))
    players = publish(spark, stats, f"{path}/player_stats")
    return refresh_players(spark, f"{path}/panel", players, f"{path}/refresh")
