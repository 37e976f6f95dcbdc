"""Keep one whole row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_key"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first under ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps one row per key,
    so a key repeated in a third of all rows still reaches its reducer as at
    most one row per map partition. ``order`` should be total (break ties on
    every column that can differ) so the result is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def ascending_nulls_first(columns: Sequence[str]) -> list[Column]:
    """Ascending order on each column with NULL before any value (text by code point)."""
    return [F.col(c).asc_nulls_first() for c in columns]
