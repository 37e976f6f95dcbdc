"""Player-count histories: from stored replies to daily statistics on the epidemic calendar.

``histories -> samples -> daily fill -> calendar days -> per-day leaders``.
The fill is :mod:`trendlake.operators.daily_fill`; the calendar filter is a
semi join against the distinct calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.dates import utc_day_of_millis
from trendlake.operators import daily_fill
from trendlake.operators.calendar import in_calendar
from trendlake.sources import responses as resp


def flatten(histories: DataFrame) -> DataFrame:
    """One row per sample: ``game_id, pos`` (1-based array position), ``timestamp, date`` (UTC day), ``player_count``."""
    # The outer form keeps Spark from inferring a ``size(playcounts) > 0`` filter
    # below the projection, which would decode every body a second time.
    exploded = histories.select("game_id", F.posexplode_outer("playcounts").alias("p", "s"))
    return exploded.where(F.col("p").isNotNull()).select(
        "game_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("s.timestamp").alias("timestamp"),
        utc_day_of_millis(F.col("s.timestamp")).alias("date"),
        F.col("s.count").alias("player_count"),
    )


def last_sample_per_day(samples: DataFrame) -> DataFrame:
    return daily_fill.last_per_day(samples).select("game_id", "date", "player_count")


def last_sample_per_month(samples: DataFrame) -> DataFrame:
    return daily_fill.last_per_month(samples)


def daily_spine(samples: DataFrame) -> DataFrame:
    return daily_fill.spine(samples)


def fill_month_last(samples: DataFrame) -> DataFrame:
    """Every spine day takes its month's last sample, sampled days included (the default fill)."""
    return daily_fill.fill_daily(samples, observed_first=False)


def fill_observed_first(samples: DataFrame) -> DataFrame:
    """A sampled day keeps its own last value; other days take the month's."""
    return daily_fill.fill_daily(samples, observed_first=True)


def daily_stats(histories: DataFrame, calendar: DataFrame, observed_first: bool = False) -> DataFrame:
    """Per calendar day with at least one game: ``mostPopular, averageGamersCount, total``."""
    filled = daily_fill.fill_daily(flatten(histories), observed_first=observed_first)
    return daily_fill.daily_leaders(in_calendar(filled, "date", calendar))


def histories_of(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Histories of the given games only (a semi join on the game id)."""
    ids = games.select("game_id").distinct()
    return resp.histories(responses.join(ids, "game_id", "left_semi"))


def monthly_summary(samples: DataFrame) -> DataFrame:
    """Per game and month: sample count, lowest, mean and peak player count, the peak's day and the last sample.

    The peak day is the day of the first sample in series order that reaches
    the peak; the last sample is the last in series order, as the daily fill
    uses it. One partial aggregation on ``(game_id, month)``, so a game with
    most of the samples is reduced before the shuffle.
    """
    return samples.groupBy("game_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("player_count").alias("min_players"),
        F.avg("player_count").alias("mean_players"),
        F.max("player_count").alias("peak_players"),
        F.max_by("date", F.struct("player_count", -F.col("pos"))).alias("peak_date"),
        F.max_by("player_count", "pos").alias("last_players"),
    )


def request_outcomes(games: DataFrame, responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """What became of the charts of ``games``: not requested, failed, empty, without a calendar day, or counted."""
    latest = resp.latest_per_game(responses.join(F.broadcast(games.select("game_id")), "game_id", "left_semi"))
    filled = fill_month_last(flatten(resp.decode(latest).select("game_id", "playcounts")))
    known = filled.select("game_id").distinct().withColumn("known", F.lit(True))
    counted = in_calendar(filled, "date", calendar).select("game_id").distinct().withColumn("counted", F.lit(True))
    requests = latest.select("game_id", F.col("error").isNotNull().alias("failed"))
    steps = games.select("game_id").join(requests, "game_id", "left").join(known, "game_id", "left").join(counted, "game_id", "left")
    outcome = (
        F.when(F.col("failed").isNull(), "not_requested")
        .when(F.col("failed"), "request_failed")
        .when(F.col("known").isNull(), "no_history")
        .when(F.col("counted").isNull(), "outside_calendar")
        .otherwise("counted")
    )
    return steps.select("game_id", outcome.alias("outcome"))
