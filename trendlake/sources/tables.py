"""Access to the raw tables by name.

A tables folder holds one Parquet table per name (``covid_daily.parquet``,
``video_trending.parquet``, ...). Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "covid_daily",
    "video_trending",
    "category_docs",
    "spy_catalog",
    "store_catalog",
    "chart_responses",
    "chart_request_log",
    "landing_lines",
    "ingest_manifest",
    "raw_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
