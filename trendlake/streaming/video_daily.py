"""Per trending day and category id: distinct rows, distinct videos and views, as rows arrive.

Late rows are never discarded and exact repeats anywhere in the stream count
once. Two streaming queries share the source, each with its own streaming
de-duplication (state kept in the checkpoint, so a restart neither loses nor
double-counts rows):

* distinct rows, keyed by a SHA-256 fingerprint of all sixteen columns, give
  per-day-and-category deltas of ``n_rows`` and ``views``;
* distinct ``(date, category_id, video_id)`` give deltas of ``n_videos``.

The current table sums the logged deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import written_day
from trendlake.functions.numbers import integer_or_default
from trendlake.plans.youtube import VIDEO_RAW_COLUMNS
from trendlake.streaming.batch_log import BatchLog, summed
from trendlake.streaming.sources import file_stream, run_available

VIDEO_RAW_SCHEMA = ", ".join(f"{c} string" for c in VIDEO_RAW_COLUMNS)
ROW_DELTAS = "date date, category_id string, n_rows bigint, views bigint"
VIDEO_DELTAS = "date date, category_id string, n_videos bigint"


def fingerprint() -> F.Column:
    """SHA-256 of the row's sixteen columns (NULLs and empty text kept apart)."""
    return F.sha2(F.to_json(F.struct(*VIDEO_RAW_COLUMNS), {"ignoreNullFields": "false"}), 256)


def keyed_rows(videos: DataFrame) -> DataFrame:
    """Rows with a parseable trending day and a category id: ``fp, date, category_id, video_id, views``."""
    return videos.select(
        fingerprint().alias("fp"),
        written_day("trending_date").alias("date"),
        F.col("categoryId").alias("category_id"),
        "video_id",
        integer_or_default("view_count").alias("views"),
    ).where(F.col("date").isNotNull() & F.col("category_id").isNotNull())


def _logs(spark: SparkSession, state_dir: str) -> tuple[BatchLog, BatchLog]:
    keys = ["date", "category_id"]
    return (
        BatchLog(spark, f"{state_dir}/row_deltas", ROW_DELTAS, summed(keys, ["n_rows", "views"])),
        BatchLog(spark, f"{state_dir}/video_deltas", VIDEO_DELTAS, summed(keys, ["n_videos"])),
    )


def run(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every trending-row file available in ``source_dir``, resuming from ``state_dir``."""
    rows = keyed_rows(file_stream(spark, source_dir, VIDEO_RAW_SCHEMA, name_glob, max_files_per_trigger))
    row_log, video_log = _logs(spark, state_dir)

    def row_deltas(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("date", "category_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("views").alias("views")
        )
        row_log.write(deltas, batch_id)

    def video_deltas(batch: DataFrame, batch_id: int) -> None:
        video_log.write(batch.groupBy("date", "category_id").agg(F.count(F.lit(1)).alias("n_videos")), batch_id)

    run_available(spark, rows.dropDuplicates(["fp"]).writeStream.foreachBatch(row_deltas), f"{state_dir}/checkpoints/rows")
    distinct_videos = rows.select("date", "category_id", "video_id").dropDuplicates()
    run_available(spark, distinct_videos.writeStream.foreachBatch(video_deltas), f"{state_dir}/checkpoints/videos")


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """``date, category_id, n_rows, n_videos, views`` summed over every finished micro-batch."""
    row_log, video_log = _logs(spark, state_dir)
    rows, videos = row_log.read(), video_log.read()
    r = rows.groupBy("date", "category_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("views").alias("views"))
    v = videos.groupBy("date", "category_id").agg(F.sum("n_videos").alias("n_videos"))
    return r.join(v, ["date", "category_id"], "inner").select("date", "category_id", "n_rows", "n_videos", "views")
