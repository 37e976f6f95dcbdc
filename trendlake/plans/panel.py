"""The daily panel: epidemic spread, game player statistics and trending video totals on one calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_panel(spread_rows: DataFrame, player_stats: DataFrame, video_stats: DataFrame) -> DataFrame:
    """One row per spread row with that day's player statistics and video totals (NULL when absent).

    Both per-day tables hold at most one row per calendar day. Give written
    ones: Spark then knows their size and broadcasts them, so the spread rows
    aren't shuffled for the joins.
    """
    players = player_stats.select("date", "mostPopular", "averageGamersCount", "total")
    videos = video_stats.select("date", "video_count", "video_views", "video_comments")
    return spread_rows.join(players, "date", "left").join(videos, "date", "left")


def _pearson(x: str, y: str) -> Column:
    """Pearson correlation of the days where both ``x`` and ``y`` are present; NULL when a side is constant.

    Built from population covariance and variances over the same paired days,
    all partial aggregates; one pair or a constant side gives NULL instead of a
    division by zero.
    """
    paired = F.col(x).isNotNull() & F.col(y).isNotNull()
    spread = F.sqrt(F.var_pop(F.when(paired, F.col(x))) * F.var_pop(F.when(paired, F.col(y))))
    return F.try_divide(F.covar_pop(x, y), spread)


def country_correlations(panel: DataFrame) -> DataFrame:
    """Per country: how daily new cases move with that day's total players and trending video views.

    ``player_days`` and ``video_days`` count the panel days on which both
    values are present; ``players_corr`` and ``views_corr`` are the Pearson
    correlations over those days. Every aggregate is partial, so a country with
    many rows is reduced before its shuffle.
    """

    def both(other: str) -> Column:
        return F.count_if(F.col("new_cases").isNotNull() & F.col(other).isNotNull())

    return panel.groupBy("country").agg(
        both("total").alias("player_days"),
        _pearson("new_cases", "total").alias("players_corr"),
        both("video_views").alias("video_days"),
        _pearson("new_cases", "video_views").alias("views_corr"),
    )


PLAYER_COLUMNS = ("mostPopular", "averageGamersCount", "total")


def changed_player_days(panel: DataFrame, player_stats: DataFrame) -> DataFrame:
    """The dates of ``panel`` whose player statistics differ from ``player_stats``: new and ``old_`` values, and the rows of the date."""
    old = panel.groupBy("date").agg(*(F.first(c).alias(f"old_{c}") for c in PLAYER_COLUMNS), F.count(F.lit(1)).alias("n_rows"))
    both = old.join(player_stats.select("date", *PLAYER_COLUMNS), "date", "left")
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in PLAYER_COLUMNS]
    return both.where(~(same[0] & same[1] & same[2])).select("date", *PLAYER_COLUMNS, *(f"old_{c}" for c in PLAYER_COLUMNS), "n_rows")


def with_players(panel: DataFrame, player_stats: DataFrame) -> DataFrame:
    """The panel rows of the dates in ``player_stats``, with the player statistics given there."""
    kept = panel.drop(*PLAYER_COLUMNS).join(player_stats.select("date", *PLAYER_COLUMNS), "date")
    return kept.select(*panel.columns)
