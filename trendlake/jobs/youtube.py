"""Trending video entry points over ``video_trending``, ``category_docs`` and the epidemic calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs._io import calendar_days, categories, publish, run_dir
from trendlake.plans import youtube
from trendlake.sinks.files import write_json_lines
from trendlake.sources import documents
from trendlake.sources.tables import read_table


def _videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_trending")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_docs")


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return youtube.enrich(_videos(spark, tables_dir), categories(spark, tables_dir))


def category_docs_to_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each category document into key/value rows; write them as JSON lines and report failures."""
    path = run_dir(spark, "category_rows", out_dir)
    docs = _docs(spark, tables_dir)
    publish(spark, documents.failed_documents(docs), f"{path}/failed")
    rows = documents.documents_to_rows(docs)
    write_json_lines(rows, f"{path}/rows")
    return spark.read.schema(rows.schema).json(f"{path}/rows")


def youtube_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_file, id, title`` rows from the documents' ``items`` lists."""
    return documents.category_rows(_docs(spark, tables_dir))


def youtube_enrich_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join trending rows to category names, parse counts, and write the enriched table."""
    path = run_dir(spark, "youtube_enrich", out_dir)
    return publish(spark, _enriched(spark, tables_dir), f"{path}/videos")


def youtube_calendar_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched videos whose written trending day is a calendar day."""
    path = run_dir(spark, "youtube_calendar", out_dir)
    kept = youtube.on_calendar(_enriched(spark, tables_dir), calendar_days(spark, tables_dir))
    return publish(spark, kept, f"{path}/videos")


def youtube_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw trending rows, category documents and the calendar to calendar-filtered enriched videos.

    Writes the category rows, the enriched videos and the filtered videos, each
    stage reading the previous one back from storage.
    """
    path = run_dir(spark, "youtube_pipeline", out_dir)
    cats = publish(spark, documents.category_rows(_docs(spark, tables_dir)), f"{path}/categories")
    enriched = publish(spark, youtube.enrich(_videos(spark, tables_dir), cats), f"{path}/enriched")
    return publish(spark, youtube.on_calendar(enriched, calendar_days(spark, tables_dir)), f"{path}/videos")


def video_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: trending rows, summed views and comments."""
    kept = youtube.on_calendar(_enriched(spark, tables_dir), calendar_days(spark, tables_dir))
    return youtube.daily_totals(kept)


def video_dedupe_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trending row per video and trending date."""
    return youtube.dedupe_snapshot(_videos(spark, tables_dir))


def videos_to_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every trending row as one JSON object of text values per line."""
    path = run_dir(spark, "videos_jsonl", out_dir)
    rows = youtube.as_json_ready_text(_videos(spark, tables_dir))
    write_json_lines(rows, f"{path}/jsonl")
    return spark.read.schema(rows.schema).json(f"{path}/jsonl")


def approx_daily_distinct_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trending day: rows and an approximate count of distinct videos."""
    return youtube.daily_distinct_estimate(_videos(spark, tables_dir))


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: rows and approximate median and 90th percentile of views."""
    return youtube.view_quantiles(_enriched(spark, tables_dir))


def video_channel_day_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trending day, the channel with the most trending rows and its share of the day."""
    return youtube.channel_day_leaders(_videos(spark, tables_dir))


def video_category_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trending day and category, the rows, distinct videos, views, comments and share of the day."""
    return youtube.category_day_totals(_enriched(spark, tables_dir))
