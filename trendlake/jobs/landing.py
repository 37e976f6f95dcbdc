"""Landing-folder entry points over ``landing_lines`` (and ``ingest_manifest``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs._io import publish, run_dir
from trendlake.plans import covid, steam
from trendlake.sinks.files import keyed_json, write_keyed_lines
from trendlake.sources import ingest, landing
from trendlake.sources.envelopes import SPY_FIELDS, STORE_COLUMNS
from trendlake.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing and stage line as text, unchanged."""
    return landing.read_lines(_lines(spark, tables_dir))


def read_spy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed statistics rows from landing ``spy-*`` files."""
    return landing.spy_lines(_lines(spark, tables_dir))


def route_by_shape(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every landing line by the shapes that decode it and write one typed table per shape."""
    path = run_dir(spark, "route_by_shape", out_dir)
    routed = publish(spark, landing.routed(_lines(spark, tables_dir)), f"{path}/routed")
    for shape in (*landing.SHAPES, landing.JUNK):
        publish(spark, landing.typed_table(routed, shape), f"{path}/{shape}")
    return landing.shape_rows(routed)


def _checked_covid_lines(spark: SparkSession, tables_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """The epidemic lines, parsed once and written with their ``reason``, and the rejected ones among them."""
    checked = publish(spark, landing.covid_line_checks(_lines(spark, tables_dir)), f"{path}/checked")
    rejected = checked.where("reason IS NOT NULL").select("source_file", "line_no", "reason")
    return checked, publish(spark, rejected, f"{path}/quarantine")


def covid_line_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rejected epidemic lines with their reason; valid lines are written apart."""
    path = run_dir(spark, "covid_line_validation", out_dir)
    checked, quarantined = _checked_covid_lines(spark, tables_dir, path)
    publish(spark, checked.where("reason IS NULL").drop("reason"), f"{path}/valid")
    return quarantined


def covid_clean_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the accepted epidemic lines (rejected ones quarantined, not failing the run)."""
    path = run_dir(spark, "covid_clean_landing", out_dir)
    checked, _ = _checked_covid_lines(spark, tables_dir, path)
    valid = checked.where("reason IS NULL").select(*landing.COVID_TEXT_FIELDS)
    cleaned = covid.clean(valid, on_bad="drop")
    return publish(spark, cleaned, f"{path}/clean")


def validate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, blank lines and lines valid for the file's kind."""
    return landing.validate_files(_lines(spark, tables_dir))


def ingest_new_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """List the landing files that still need conversion after a stopped run, and why, then convert them.

    The manifest is kept in ``<out_dir>/manifest``, begun as a copy of the given
    one, and later runs with the same ``out_dir`` continue from it. The listed
    files are routed into typed tables in a folder of this run, and ``done`` entries are
    appended only after those tables are written, so a second run lists nothing.
    Returns the listing made before the conversion.
    """
    path = run_dir(spark, "ingest", out_dir)
    run = f"{path}/runs/{uuid.uuid4().hex}"
    lines = _lines(spark, tables_dir)
    read_table(spark, tables_dir, "ingest_manifest").write.mode("ignore").parquet(f"{path}/manifest")
    manifest = spark.read.schema(ingest.MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    pending = publish(spark, ingest.files_to_convert(lines, manifest), f"{run}/pending")
    ingest.convert_pending(spark, lines, f"{path}/manifest", f"{run}/converted")
    return pending


def read_keyed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined games read back from the combine stage's ``key<TAB>json`` output."""
    return landing.keyed_games(_lines(spark, tables_dir))


def read_keyed_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread rows read back from the spread stage's ``key<TAB>json`` output."""
    return landing.keyed_spread(_lines(spark, tables_dir))


def steam_combine_from_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The combine job on landing lines: every spy- and store-shaped line, whatever its file.

    Writes the routed lines, the one-sided ids and the games keyed by id as text.
    """
    path = run_dir(spark, "steam_combine_landing", out_dir)
    routed = publish(spark, landing.routed(_lines(spark, tables_dir)), f"{path}/routed")
    spy = landing.typed_table(routed, "spy").select(*SPY_FIELDS)
    store = landing.typed_table(routed, "store").select(*STORE_COLUMNS)
    publish(spark, steam.unmatched(spy, store), f"{path}/unmatched")
    games = publish(spark, steam.combine(spy, store), f"{path}/games")
    write_keyed_lines(keyed_json(games, "game_id", steam.GAME_COLUMNS), f"{path}/keyed")
    return games


def unknown_record_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shape of landing record that no schema decodes, with its counts and first line: how changed sources get noticed."""
    return landing.unknown_shapes(landing.typed_table(landing.routed(_lines(spark, tables_dir)), landing.JUNK))
