"""Typed rows out of ``{key, value}`` envelopes.

The game catalogs arrive as one envelope per line: ``key`` is normally the id
as text but can disagree with the payload, so the id always comes from
``value``. A row a strict reader would reject (NULL payload or a required field
missing) is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Game statistics fields in declared order; the three prices may be absent.
SPY_FIELDS = (
    "appid",
    "name",
    "developer",
    "publisher",
    "score_rank",
    "positive",
    "negative",
    "userscore",
    "owners",
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
    "price",
    "initialprice",
    "discount",
    "ccu",
)
SPY_OPTIONAL = ("price", "initialprice", "discount")
SPY_REQUIRED = tuple(f for f in SPY_FIELDS if f not in SPY_OPTIONAL)
SPY_INTEGERS = (
    "appid",
    "positive",
    "negative",
    "userscore",
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
    "ccu",
)
SPY_STRINGS = ("name", "developer", "publisher", "owners")
STORE_COLUMNS = ("steam_appid", "coming_soon", "date")


def _all(conditions):
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def unwrap_spy(envelopes: DataFrame) -> DataFrame:
    """The 17 statistics fields of every valid envelope, repeats kept, text unchanged."""
    required = _all([F.col("value").isNotNull()] + [F.col(f"value.{f}").isNotNull() for f in SPY_REQUIRED])
    return envelopes.where(required).select(*[F.col(f"value.{f}").alias(f) for f in SPY_FIELDS])


def unwrap_store(envelopes: DataFrame) -> DataFrame:
    """``steam_appid, coming_soon, date`` of every valid store envelope, repeats kept."""
    required = _all(
        [
            F.col("value").isNotNull(),
            F.col("value.steam_appid").isNotNull(),
            F.col("value.release_date").isNotNull(),
            F.col("value.release_date.coming_soon").isNotNull(),
            F.col("value.release_date.date").isNotNull(),
        ]
    )
    return envelopes.where(required).select(
        F.col("value.steam_appid").alias("steam_appid"),
        F.col("value.release_date.coming_soon").alias("coming_soon"),
        F.col("value.release_date.date").alias("date"),
    )
