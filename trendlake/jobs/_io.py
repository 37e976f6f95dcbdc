"""Shared helpers for the table-level entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans import covid
from trendlake.session import new_run_dir
from trendlake.sinks.files import write_table
from trendlake.sources import documents
from trendlake.sources.tables import read_table


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    write_table(df, path)
    return spark.read.parquet(path)


def calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct days of the epidemic table, written so that joins know their size."""
    days = covid.calendar(read_table(spark, tables_dir, "covid_daily")).distinct()
    return publish(spark, days, new_run_dir(spark, "calendar_days"))


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category rows of all category documents, written so that joins know their size."""
    rows = documents.category_rows(read_table(spark, tables_dir, "category_docs"))
    return publish(spark, rows, new_run_dir(spark, "categories"))
