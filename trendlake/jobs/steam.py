"""Game catalog entry points over ``spy_catalog`` and ``store_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.jobs._io import publish, run_dir
from trendlake.plans import steam
from trendlake.sinks.files import keyed_json, write_csv, write_keyed_lines
from trendlake.sources.envelopes import SPY_FIELDS, SPY_OPTIONAL, unwrap_spy as _unwrap_spy
from trendlake.sources.envelopes import unwrap_store as _unwrap_store
from trendlake.sources.tables import read_table


def _spy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unwrap_spy(read_table(spark, tables_dir, "spy_catalog"))


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unwrap_store(read_table(spark, tables_dir, "store_catalog"))


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steam.combine(_spy(spark, tables_dir), _store(spark, tables_dir))


def unwrap_spy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid game statistics rows out of their envelopes."""
    return _spy(spark, tables_dir)


def unwrap_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid store release rows out of their envelopes."""
    return _store(spark, tables_dir)


def spy_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One statistics row per game id."""
    return steam.dedupe_spy(_spy(spark, tables_dir))


def normalize_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows whose month-day-year text parses, as dates."""
    return steam.release_dates(_store(spark, tables_dir))


def filter_store_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows that are coming soon or carry a parseable date."""
    return steam.kept_releases(_store(spark, tables_dir))


def steam_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ids found in only one catalog."""
    return steam.unmatched(_spy(spark, tables_dir), _store(spark, tables_dir))


def steam_combine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combine both catalogs, report one-sided ids, and write the games keyed by id as text."""
    path = run_dir(spark, "steam_combine", out_dir)
    spy, store = _spy(spark, tables_dir), _store(spark, tables_dir)
    publish(spark, steam.unmatched(spy, store), f"{path}/unmatched")
    games = publish(spark, steam.combine(spy, store), f"{path}/games")
    write_keyed_lines(keyed_json(games, "game_id", steam.GAME_COLUMNS), f"{path}/keyed")
    return games


def filter_released_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined games released before 2020."""
    return steam.released_before(_games(spark, tables_dir))


def filter_well_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined games with many positive reviews and a high positive share."""
    return steam.well_reviewed(_games(spark, tables_dir))


def filter_many_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined games whose owners range starts above five million."""
    return steam.many_owners(_games(spark, tables_dir))


def steam_choose_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select the popular games and write them keyed by id."""
    path = run_dir(spark, "steam_choose", out_dir)
    chosen = publish(spark, steam.choose(_games(spark, tables_dir)), f"{path}/selected")
    write_keyed_lines(keyed_json(chosen, "game_id", steam.GAME_COLUMNS), f"{path}/keyed")
    return chosen


def steam_take_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the first twenty selected games by id as text: the fetch job's input."""
    path = run_dir(spark, "steam_take", out_dir)
    return publish(spark, steam.take_first(steam.choose(_games(spark, tables_dir))), f"{path}/chosen")


def top_games_by_ccu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty selected games with the most concurrent players, ranked."""
    return steam.top_by_ccu(steam.choose(_games(spark, tables_dir)))


def keyed_games_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined games as ``id<TAB>json`` lines in id-as-text order."""
    path = run_dir(spark, "keyed_games", out_dir)
    games = publish(spark, _games(spark, tables_dir), f"{path}/games")
    keyed = keyed_json(games, "game_id", steam.GAME_COLUMNS)
    write_keyed_lines(keyed, f"{path}/keyed")
    return keyed


def spy_rows_as_text(spy: DataFrame) -> DataFrame:
    """The 17 statistics fields as text in declared order; absent prices become ``''``."""
    cols = []
    for f in SPY_FIELDS:
        c = F.col(f).cast("string")
        if f in SPY_OPTIONAL:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f))
    return spy.select(*cols)


def spy_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every valid statistics row as header-less CSV."""
    path = run_dir(spark, "spy_csv", out_dir)
    rows = publish(spark, spy_rows_as_text(_spy(spark, tables_dir)), f"{path}/rows")
    write_csv(rows, f"{path}/csv", header=False)
    return rows


def store_rows_as_text(store: DataFrame) -> DataFrame:
    """``steam_appid, date, coming_soon`` as text, the date unchanged."""
    return store.select(
        F.col("steam_appid").cast("string").alias("steam_appid"),
        "date",
        F.col("coming_soon").cast("string").alias("coming_soon"),
    )


def store_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the kept store releases as header-less CSV."""
    path = run_dir(spark, "store_csv", out_dir)
    rows = publish(spark, store_rows_as_text(steam.kept_releases(_store(spark, tables_dir))), f"{path}/rows")
    write_csv(rows, f"{path}/csv", header=False)
    return rows
