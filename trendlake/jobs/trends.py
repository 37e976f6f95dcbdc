"""Entry points that set trending videos against time, the epidemic and the game catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs import covid, playcounts
from trendlake.jobs._io import publish, run_dir
from trendlake.plans import steam, trends
from trendlake.session import new_run_dir
from trendlake.sources.envelopes import unwrap_spy, unwrap_store
from trendlake.sources.tables import read_table


def video_trending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, each unbroken run of trending days with its length and the views gained."""
    return trends.trending_runs(read_table(spark, tables_dir, "video_trending"))


def tag_epidemic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, how its share of a day's trending videos moves with that day's new cases per million."""
    videos = read_table(spark, tables_dir, "video_trending")
    days = trends.epidemic_days(videos, covid.covid_dedupe_country_day(spark, tables_dir))
    return trends.tag_correlations(videos, publish(spark, days, new_run_dir(spark, "epidemic_days")))


def game_video_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and day, the trending videos whose titles name the game, their views, and the game's players."""
    spy = unwrap_spy(read_table(spark, tables_dir, "spy_catalog"))
    games = steam.combine(spy, unwrap_store(read_table(spark, tables_dir, "store_catalog")))
    phrases = publish(spark, trends.name_phrases(games), new_run_dir(spark, "game_names"))
    videos = read_table(spark, tables_dir, "video_trending")
    return trends.game_mentions(videos, phrases, playcounts.fill_observed_first(spark, tables_dir))


def video_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the version history of all trending videos: each period in which a video's descriptive data stayed the same."""
    path = run_dir(spark, "video_versions", out_dir)
    return publish(spark, trends.version_history(read_table(spark, tables_dir, "video_trending")), f"{path}/versions")


def game_epidemic_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, how closely its daily players follow the epidemic of the same day and of up to 28 days before."""
    return trends.epidemic_lags(playcounts.fill_observed_first(spark, tables_dir), covid.covid_dedupe_country_day(spark, tables_dir))
