"""Player-count histories kept current as stored chart responses arrive.

A streaming aggregation keeps, per game, the winning response: the greatest
``requested_at``, ties to the smallest ``(status, body, error)`` with NULL first,
whatever order the rows arrive in. Each micro-batch logs the games whose winner
changed; the current histories decode the latest logged winner of each game,
and games whose winner failed in transport form the error report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.dedupe import first_per_key
from trendlake.sources import responses
from trendlake.streaming.batch_log import BATCH_ID, BatchLog, latest_per_key
from trendlake.streaming.sources import file_stream, run_available

RESPONSES_SCHEMA = "game_id bigint, requested_at timestamp, status bigint, body string, error string"
WINNERS = RESPONSES_SCHEMA


def run(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold every stored response available in ``source_dir`` into the per-game winners."""
    rows = file_stream(spark, source_dir, RESPONSES_SCHEMA, name_glob, max_files_per_trigger)
    # The smallest struct wins: latest request first (negated), then status, body, error with NULL first.
    ranked = F.struct(
        (-F.unix_micros("requested_at")).alias("newest_first"), "status", "body", "error", "requested_at"
    )
    winners = rows.groupBy("game_id").agg(F.min(ranked).alias("w")).select(
        "game_id", "w.requested_at", "w.status", "w.body", "w.error"
    )
    log = BatchLog(spark, f"{state_dir}/winners", WINNERS, latest_per_key(["game_id"]))
    writer = winners.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: log.write(df, batch_id))
    run_available(spark, writer, f"{state_dir}/checkpoints/winners")


def latest(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each game's winning response as of the last finished micro-batch."""
    log = BatchLog(spark, f"{state_dir}/winners", WINNERS).read()
    return first_per_key(log, ["game_id"], [F.col(BATCH_ID).desc()]).drop(BATCH_ID)


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """``game_id, playcounts`` for every game whose winning response has no transport error."""
    return responses.decode(latest(spark, state_dir)).select("game_id", "playcounts")


def errors(spark: SparkSession, state_dir: str) -> DataFrame:
    """``game_id, requested_at, error`` for games whose winning response failed in transport."""
    return latest(spark, state_dir).where(F.col("error").isNotNull()).select("game_id", "requested_at", "error")
