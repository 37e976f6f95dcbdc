"""Upsample sparse, ordered samples to one value per day.

A series is a set of samples ``(key, pos, date, value)`` where ``pos`` is the
position in the source array. The last sample of a period is the one with the
greatest ``pos`` (array order), not the latest timestamp or the maximum.

The fill never joins a day spine to the samples: it reduces samples to one row
per key and day, then to one row per key and month holding the month's value
and its (at most 31) sampled days, and only then expands each sampled month to
its days within the key's first and last sampled day. Every aggregation is
partial before its shuffle, so a key holding a third of all samples is reduced
map-side; no group holds more than one month of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_per_day(samples: DataFrame, key: str = "game_id") -> DataFrame:
    """``key, date, value, last_pos``: the value of each day's last sample."""
    return samples.groupBy(key, "date").agg(
        F.max_by("player_count", "pos").alias("player_count"), F.max("pos").alias("last_pos")
    )


def last_per_month(samples: DataFrame, key: str = "game_id") -> DataFrame:
    """``key, month, player_count``: the value of each month's last sample (month is its first day)."""
    return samples.groupBy(key, F.trunc("date", "month").alias("month")).agg(
        F.max_by("player_count", "pos").alias("player_count")
    )


def spine(samples: DataFrame, key: str = "game_id") -> DataFrame:
    """Every day from each key's first sample day to its last, inclusive."""
    bounds = samples.groupBy(key).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.select(key, F.explode(F.sequence("lo", "hi")).alias("date"))


def fill_daily(samples: DataFrame, observed_first: bool, key: str = "game_id") -> DataFrame:
    """``key, date, player_count`` for every spine day whose month has a sample.

    With ``observed_first=False`` every day takes its month's last sample, also
    on days with their own samples (it looks ahead within the month). With
    ``observed_first=True`` a sampled day keeps its own last value.
    """
    days = last_per_day(samples, key)
    months = days.groupBy(key, F.trunc("date", "month").alias("month")).agg(
        F.max_by("player_count", "last_pos").alias("month_count"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.map_from_entries(F.collect_list(F.struct("date", "player_count"))).alias("day_counts"),
    )
    series = Window.partitionBy(key)
    bounded = months.select(
        key,
        F.greatest(F.col("month"), F.min("first_day").over(series)).alias("start"),
        F.least(F.last_day("month"), F.max("last_day").over(series)).alias("end"),
        "month_count",
        "day_counts",
    )
    start, end = F.col("start"), F.col("end")
    expanded = bounded.select(
        key,
        F.explode(F.sequence(start, end)).alias("date"),
        "month_count",
        "day_counts",
    )
    value = F.col("month_count")
    if observed_first:
        value = F.coalesce(F.try_element_at("day_counts", F.col("date")), value)
    return expanded.select(key, "date", value.alias("player_count"))


def daily_leaders(daily: DataFrame, key: str = "game_id") -> DataFrame:
    """Per date: the key with the highest count (ties to the smallest key), the integer mean and the total."""
    stats = daily.groupBy("date").agg(
        F.min(F.struct((-F.col("player_count")).alias("neg"), F.col(key).alias("k"))).alias("lead"),
        F.sum("player_count").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select(
        "date",
        F.col("lead.k").alias("mostPopular"),
        F.expr("total div n").alias("averageGamersCount"),
        "total",
    )
