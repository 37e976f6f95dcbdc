"""The seven-day spread table, maintained as epidemic rows arrive in any order.

Two streaming queries share the source:

* *days*: a streaming aggregation keeps, per ``(country, date)``, the row that
  the per-day rule picks (smallest new cases, then the other measures). Each
  micro-batch receives only the days whose pick changed; it logs them and
  recomputes the spread ratio for exactly the days a change can reach (its own
  day and the seven following) from the logged picks of ``[d-7, d+7]``.
* *global*: a running sum and count of new cases per million, for the one
  global mean attached to every row.

The current table takes, per country and day, the latest recomputed row and
attaches the latest global mean; once every row has arrived it equals the
batch spread over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.dedupe import first_per_key
from trendlake.plans import covid
from trendlake.streaming.batch_log import BATCH_ID, BatchLog, latest_per_key
from trendlake.streaming.sources import file_stream, run_available

_PICK = ("new_cases", "total_cases", "new_deaths", "total_deaths", "new_cases_per_million")
DAYS_SCHEMA = (
    "country string, date date, new_cases bigint, total_cases bigint, new_deaths bigint, "
    "total_deaths bigint, new_cases_per_million double"
)
SPREAD_SCHEMA = (
    "date date, country string, total_cases bigint, new_cases bigint, total_deaths bigint, "
    "new_deaths bigint, covid_spread_speed double"
)
GLOBAL_SCHEMA = "per_million_sum double, n_rows bigint"


def _logs(spark: SparkSession, state_dir: str) -> tuple[BatchLog, BatchLog, BatchLog]:
    return (
        BatchLog(spark, f"{state_dir}/days", DAYS_SCHEMA, latest_per_key(["country", "date"])),
        BatchLog(spark, f"{state_dir}/spread", SPREAD_SCHEMA, latest_per_key(["country", "date"])),
        BatchLog(spark, f"{state_dir}/global", GLOBAL_SCHEMA, latest_per_key([])),
    )


def _days_around(changed: DataFrame, before: int, after: int) -> DataFrame:
    span = F.sequence(F.date_sub("date", before), F.date_add("date", after))
    return changed.select("country", F.explode(span).alias("date")).distinct()


def _update_days(spark: SparkSession, state_dir: str, changed: DataFrame, batch_id: int) -> None:
    days, spread, _ = _logs(spark, state_dir)
    days.write(changed.select("country", "date", "pick.*"), batch_id)
    if spread.has(batch_id):
        return
    this = days.read_batch(batch_id)
    # Only the days a change can reach are read back: the logged picks are
    # semi-joined to them before the shuffle that takes each day's latest pick.
    needed = _days_around(this, covid.TRAILING_DAYS, covid.TRAILING_DAYS)
    logged = days.read(up_to=batch_id).join(needed, ["country", "date"], "left_semi")
    window_rows = first_per_key(logged, ["country", "date"], [F.col(BATCH_ID).desc()])
    recomputed = covid.with_speed(window_rows).join(
        _days_around(this, 0, covid.TRAILING_DAYS), ["country", "date"], "left_semi"
    )
    spread.write(recomputed, batch_id)


def run(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every raw epidemic file available in ``source_dir``, resuming from ``state_dir``."""
    raw = file_stream(spark, source_dir, covid.RAW_TABLE_SCHEMA, name_glob, max_files_per_trigger)
    normalized = covid.normalize(raw, on_bad="drop")
    picks = normalized.groupBy("country", "date").agg(F.min(F.struct(*_PICK)).alias("pick"))
    days_writer = (
        picks.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _update_days(spark, state_dir, df, batch_id))
    )
    run_available(spark, days_writer, f"{state_dir}/checkpoints/days")

    _, _, global_log = _logs(spark, state_dir)
    totals = normalized.agg(
        F.sum("new_cases_per_million").alias("per_million_sum"), F.count(F.lit(1)).alias("n_rows")
    )
    global_writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: global_log.write(df, batch_id)
    )
    run_available(spark, global_writer, f"{state_dir}/checkpoints/global")


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The spread table as of the last finished micro-batch."""
    _, spread, global_log = _logs(spark, state_dir)
    rows = first_per_key(spread.read(), ["country", "date"], [F.col(BATCH_ID).desc()])
    latest = global_log.read().orderBy(F.col(BATCH_ID).desc()).limit(1)
    mean = latest.select(F.col("per_million_sum") / F.col("n_rows")).scalar()
    return rows.select(*covid.SPREAD_COLUMNS[:-1], mean.alias(covid.GLOBAL_MEAN))
