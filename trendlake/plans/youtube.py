"""Trending videos: category names, parsed counts and the epidemic calendar.

The category list is small (tens of ids per region) and is broadcast behind a
size check, so the skewed ``categoryId`` of the video table (one category can
hold a large share of rows) never meets a shuffle join. The calendar filter is
a semi join against the distinct calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import written_day
from trendlake.functions.numbers import integer_or_default
from trendlake.operators.calendar import in_calendar
from trendlake.operators.dedupe import ascending_nulls_first, first_per_key

# Raw trending-row columns in table order.
VIDEO_RAW_COLUMNS = (
    "video_id",
    "title",
    "publishedAt",
    "channelId",
    "channelTitle",
    "categoryId",
    "trending_date",
    "tags",
    "view_count",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "description",
)
VIDEO_COLUMNS = (
    "video_id",
    "title",
    "category_id",
    "category_name",
    "comment_count",
    "view_count",
    "trending_date",
)


def one_title_per_id(categories: DataFrame) -> DataFrame:
    """``id, category_name``: the title from the smallest source file, then the smallest title."""
    picked = first_per_key(categories, ["id"], ascending_nulls_first(["source_file", "title"]))
    return picked.select("id", F.col("title").alias("category_name"))


def enrich(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Video rows joined to category names on the exact id text, counts parsed.

    Rows whose ``categoryId`` matches no category (NULL included) are dropped;
    repeats are kept. ``category_id`` is the id as an integer or -1; view and
    comment counts are integers when the text is an optional minus and digits,
    else 0. Give written categories: Spark then knows their size and needn't
    shuffle the videos.
    """
    names = one_title_per_id(categories)
    joined = videos.join(names, videos["categoryId"] == names["id"], "inner")
    return joined.select(
        "video_id",
        "title",
        integer_or_default(F.col("id"), -1).alias("category_id"),
        "category_name",
        integer_or_default("comment_count").alias("comment_count"),
        integer_or_default("view_count").alias("view_count"),
        "trending_date",
    )


def on_calendar(enriched: DataFrame, calendar: DataFrame) -> DataFrame:
    """Videos whose written trending day is a calendar day (no zone conversion)."""
    return in_calendar(enriched, written_day("trending_date"), calendar)


def daily_totals(videos: DataFrame) -> DataFrame:
    """Per trending day: ``video_count`` rows, summed ``video_views`` and ``video_comments``."""
    return (
        videos.groupBy(written_day("trending_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("video_count"),
            F.sum("view_count").alias("video_views"),
            F.sum("comment_count").alias("video_comments"),
        )
        .where(F.col("date").isNotNull())
    )


def dedupe_snapshot(videos: DataFrame) -> DataFrame:
    """One row per ``(video_id, trending_date)``: the first by the other columns in table order, NULL first."""
    others = [c for c in VIDEO_RAW_COLUMNS if c not in ("video_id", "trending_date")]
    return first_per_key(videos, ["video_id", "trending_date"], ascending_nulls_first(others))


def as_json_ready_text(videos: DataFrame) -> DataFrame:
    """All 16 columns as text: NULL becomes ``''`` and NUL characters are removed, nothing else changes."""
    return videos.select(
        *[F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"\x00", "").alias(c) for c in VIDEO_RAW_COLUMNS]
    )


def daily_distinct_estimate(videos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trending day: exact row count and a HyperLogLog++ estimate of distinct video ids."""
    return (
        videos.groupBy(written_day("trending_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("video_id", rsd).alias("approx_videos"),
        )
        .where(F.col("date").isNotNull())
    )


def view_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact row count and approximate median and 90th percentile of views.

    ``percentile_approx`` returns values that occur in the group, with rank
    error about ``n / accuracy``.
    """
    q = F.percentile_approx("view_count", [0.5, 0.9], accuracy)
    return enriched.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def channel_day_leaders(videos: DataFrame) -> DataFrame:
    """Per trending day: the channel with the most trending rows (ties to the smallest id) and its share.

    Rows are counted per ``(day, channel)`` with partial aggregation first, so a
    channel holding a large share of all rows is reduced map-side; only the
    per-channel counts are summed and ranked within each day. Rows without a
    channel count for the day's total but can't lead.
    """
    day = written_day("trending_date")
    counted = (
        videos.where(day.isNotNull())
        .groupBy(day.alias("date"), F.col("channelId").alias("channel_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("video_id").alias("n_videos"))
    )
    counted = counted.withColumn("day_rows", F.sum("n_rows").over(Window.partitionBy("date")))
    named = counted.where(F.col("channel_id").isNotNull())
    top = first_per_key(named, ["date"], [F.col("n_rows").desc(), F.col("channel_id").asc()])
    return top.select("date", "channel_id", "n_rows", "n_videos", "day_rows")


def category_day_totals(enriched: DataFrame) -> DataFrame:
    """Per trending day and category: rows, distinct videos, summed views and comments, share of the day's rows.

    Counts are reduced per ``(day, category)`` with partial aggregation, so the
    category holding most rows is summed map-side; the distinct videos are
    counted after a shuffle on ``(day, category, video)``, which spreads a hot
    category over many tasks. The day share is then a window over at most one
    row per category and day. Rows without a written day are left out.
    """
    day = written_day("trending_date")
    counted = (
        enriched.where(day.isNotNull())
        .groupBy(day.alias("date"), "category_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("video_id").alias("n_videos"),
            F.sum("view_count").alias("views"),
            F.sum("comment_count").alias("comments"),
        )
    )
    day_rows = F.sum("n_rows").over(Window.partitionBy("date"))
    return counted.select("*", (F.col("n_rows") / day_rows).alias("day_share"))
