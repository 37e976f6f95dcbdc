"""Stored replies of the player-count service.

Each row of ``chart_responses`` is one request for one game: a body of JSON
``[[epoch_ms, players], ...]`` on success, or an ``error`` text when the
request failed in transport. A stopped and restarted fetch leaves several rows
per game; the latest request wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from trendlake.operators.dedupe import first_per_key

SAMPLE = StructType([StructField("timestamp", LongType()), StructField("count", LongType())])
PLAYCOUNTS = ArrayType(SAMPLE)


def latest_per_game(responses: DataFrame) -> DataFrame:
    """One row per ``game_id``: the greatest ``requested_at``, ties to the smallest ``(status, body, error)``."""
    order = [
        F.col("requested_at").desc(),
        F.col("status").asc_nulls_first(),
        F.col("body").asc_nulls_first(),
        F.col("error").asc_nulls_first(),
    ]
    return first_per_key(responses, ["game_id"], order)


def parsed_body(body) -> F.Column:
    """The body as ``array<array<bigint>>`` when it can only be integer pairs, else NULL.

    Only digits, minus signs, brackets, commas and white space can spell an
    array of arrays of integers. The parser stops after the first value, so the body is
    parsed with an empty array after it: text that goes on fails or gives other than two elements.
    """
    shaped = body.rlike(r"^[\[\]0-9,\s-]*\z")
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), "array<array<array<bigint>>>")
    return F.when(shaped & (F.size(wrapped) == 2), wrapped[0])


def playcounts_from_pairs(pairs) -> F.Column:
    """Parsed pairs as ``array<struct<timestamp, count>>``; empty unless they form a clean series.

    The pairs must contain no null. Each non-empty inner array gives one
    sample, its first element the timestamp and its last the count (``[7]``
    gives ``(7, 7)``, ``[1, 2, 3]`` gives ``(1, 3)``), in body order. Anything
    else (HTML, a null, a non-integer) gives an empty series.
    """
    clean = pairs.isNotNull() & F.forall(pairs, lambda p: p.isNotNull() & F.forall(p, lambda x: x.isNotNull()))
    samples = F.transform(
        F.filter(pairs, lambda p: F.size(p) > 0),
        lambda p: F.struct(p.getItem(0).alias("timestamp"), F.element_at(p, -1).alias("count")),
    )
    return F.when(clean, samples).otherwise(F.array().cast(PLAYCOUNTS)).cast(PLAYCOUNTS)


def decode(responses: DataFrame) -> DataFrame:
    """``game_id, requested_at, playcounts`` for every row without a transport error (status is not consulted).

    The body is parsed once into its own column; the series is built from it.
    """
    parsed = responses.where(F.col("error").isNull()).select(
        "game_id", "requested_at", parsed_body(F.col("body")).alias("pairs")
    )
    return parsed.select("game_id", "requested_at", playcounts_from_pairs(F.col("pairs")).alias("playcounts"))


def histories(responses: DataFrame) -> DataFrame:
    """One history per game whose latest request succeeded in transport."""
    return decode(latest_per_game(responses)).select("game_id", "playcounts")


def failed(responses: DataFrame) -> DataFrame:
    """``game_id, requested_at, error`` for every row with a transport error."""
    return responses.where(F.col("error").isNotNull()).select("game_id", "requested_at", "error")


def transport_errors(responses: DataFrame) -> DataFrame:
    """``game_id, requested_at, error`` for games whose latest request failed in transport."""
    return failed(latest_per_game(responses))
