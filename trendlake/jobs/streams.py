"""Streaming entry points: each runs its stream over the table's files as they stand, then returns the current table.

The source of each stream is the table itself, whether it is one file or a folder
of part files; in production it is the folder where that table's files land.
State and outputs go to a fresh run folder below ``spark.checkpoint.dir``
(or ``out_dir``); running again with the same ``out_dir`` resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs._io import run_dir
from trendlake.streaming import covid_spread, landing_route, player_chart, video_daily


def _files(tables_dir: str, table: str) -> str:
    """A stream source for a table; a pattern, as a file stream refuses the plain path of a single file."""
    return f"{tables_dir}/{table}.parquet*"


def covid_spread_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The spread table maintained from epidemic rows arriving as a stream."""
    state = run_dir(spark, "covid_spread_stream", out_dir)
    covid_spread.run(spark, _files(tables_dir, "covid_daily"), state)
    return covid_spread.current(spark, state)


def video_daily_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rows, distinct videos and views per trending day and category from a stream."""
    state = run_dir(spark, "video_daily_stream", out_dir)
    video_daily.run(spark, _files(tables_dir, "video_trending"), state)
    return video_daily.current(spark, state)


def landing_stream_route(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing lines routed by shape as their files arrive."""
    state = run_dir(spark, "landing_stream_route", out_dir)
    landing_route.run(spark, _files(tables_dir, "landing_lines"), state)
    return landing_route.current(spark, state)


def player_chart_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Player-count histories kept current from chart responses arriving as a stream."""
    state = run_dir(spark, "player_chart_stream", out_dir)
    player_chart.run(spark, _files(tables_dir, "chart_responses"), state)
    return player_chart.current(spark, state)
