"""Epidemic entry points over the ``covid_daily`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs._io import publish, run_dir
from trendlake.plans import covid
from trendlake.sinks.files import keyed_json, write_keyed_lines
from trendlake.sources.tables import read_table
from pyspark.sql import functions as F


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "covid_daily")


def covid_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven typed columns per raw row; rows whose date is not a real day are dropped."""
    return covid.normalize(_raw(spark, tables_dir), on_bad="drop")


def covid_global_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single global mean of new cases per million and the number of rows averaged."""
    return covid.global_average(covid.normalize(_raw(spark, tables_dir), on_bad="drop"))


def covid_dedupe_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalized row per country and day."""
    return covid.dedupe_country_day(covid.normalize(_raw(spark, tables_dir), on_bad="drop"))


def covid_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every raw row (failing on a malformed one), attach the global mean and write the table."""
    path = run_dir(spark, "covid_clean", out_dir)
    return publish(spark, covid.clean(_raw(spark, tables_dir), on_bad="fail"), f"{path}/clean")


def covid_calendar_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar: the date of every cleaned row, repeats kept."""
    path = run_dir(spark, "covid_calendar", out_dir)
    return publish(spark, covid.calendar(_raw(spark, tables_dir)), f"{path}/calendar")


def covid_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day spread ratio per country and day."""
    return covid.spread(_raw(spark, tables_dir))


def covid_spread_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spread ratio with deaths read from the cases column and IEEE special values instead of NULL."""
    return covid.spread(_raw(spark, tables_dir), compat=True)


def covid_spread_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the per-anchor spread rows and write them keyed by ``country/anchor_date``."""
    path = run_dir(spark, "covid_spread", out_dir)
    rows = publish(spark, covid.spread_by_anchor(_raw(spark, tables_dir)), f"{path}/spread")
    key = F.concat_ws("/", F.col("country"), F.date_format("anchor_date", "yyyy-MM-dd"))
    write_keyed_lines(keyed_json(rows, key), f"{path}/keyed")
    return rows


def covid_final_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spread rows, unchanged, in date order and then country order."""
    return covid.by_date(covid.spread(_raw(spark, tables_dir)))


def covid_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows to the date-ordered spread table, writing the calendar on the way.

    A malformed row fails the run before anything is published.
    """
    path = run_dir(spark, "covid_pipeline", out_dir)
    raw = _raw(spark, tables_dir)
    publish(spark, covid.calendar(raw), f"{path}/calendar")
    written = publish(spark, covid.by_date(covid.spread(raw)), f"{path}/spread")
    return covid.by_date(written)


def covid_weekly_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths per country from one row per country and day."""
    return covid.weekly_totals(_raw(spark, tables_dir))
