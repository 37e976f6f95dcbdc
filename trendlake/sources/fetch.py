"""Request each game's player-count chart from a remote service, once per game.

The requests run on the executors with ``mapInPandas``: the distinct game ids
are hash-partitioned, and each task sends its games' requests in turn, so the
number of partitions bounds the concurrency the service sees. A transport
failure (DNS, connection, timeout) becomes an error row rather than failing
the job; an HTTP error status with a body is a response, not a failure.

Requests are side effects inside a lazy plan: every action or task retry would
repeat them. :func:`fetch_once` therefore writes the responses once and returns
the written table.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

RESPONSES_SCHEMA = "game_id bigint, requested_at timestamp, status bigint, body string, error string"

# A fetcher takes a game id and returns ``(status, body)``; it raises on a transport failure.
Fetcher = Callable[[int], tuple[int, str]]


def http_fetcher(url_template: str, timeout: float = 30.0) -> Fetcher:
    """A fetcher sending one GET to ``url_template.format(game_id=...)``; HTTP error pages are returned."""

    def fetch(game_id: int) -> tuple[int, str]:
        url = url_template.format(game_id=game_id)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as reply:
            return reply.code, reply.read().decode("utf-8", errors="replace")

    return fetch


def fetch_playcounts(games: DataFrame, fetch: Fetcher, partitions: int = 8) -> DataFrame:
    """``game_id, requested_at, status, body, error``: one request per distinct ``game_id`` of ``games``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for game_id in batch["game_id"].tolist():
                requested_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(int(game_id))
                    out.append((game_id, requested_at, status, body, None))
                except Exception as failure:  # any transport failure becomes an error row
                    out.append((game_id, requested_at, None, None, f"{type(failure).__name__}: {failure}"))
            yield pd.DataFrame(out, columns=["game_id", "requested_at", "status", "body", "error"]).astype(
                {"status": "Int64"}
            )

    ids = games.select("game_id").distinct().repartition(partitions, "game_id")
    return ids.mapInPandas(run, RESPONSES_SCHEMA)


def fetch_once(spark: SparkSession, games: DataFrame, fetch: Fetcher, path: str, partitions: int = 8) -> DataFrame:
    """Fetch every game's chart once, write the responses to ``path`` and return the written table."""
    fetch_playcounts(games, fetch, partitions).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
