"""Raw files, as they arrive, to numbered lines and JSON Lines."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.jobs._io import publish, run_dir
from trendlake.sinks.files import write_empty_files
from trendlake.sources import raw_files
from trendlake.sources.tables import read_table

CONVERTERS = {".csv": raw_files.convert_csv, ".json": raw_files.convert_json}  # in the order a night runs them
PUBLISHED = "file string, published_on date, converted boolean, n_lines bigint, content binary"
RUN_LOG = "run_on date, source_file string, outcome string, n_rows bigint, output string, lines_path string, error string"


def output_name(source_file: str = "source_file") -> Column:
    """A converted file's name: the same with the ending ``.jsonl``."""
    return F.regexp_replace(source_file, r"\.[^.]*\z", ".jsonl")


def landing_numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered lines of all raw files in the landing folder."""
    return raw_files.file_lines(read_table(spark, tables_dir, "raw_files").where(F.col("source_file").startswith("landing/")))


def _write_lines(records: DataFrame, path: str) -> None:
    """One JSON Lines file per converted file, in a folder ``file=<output name>``; it is empty if there are no records."""
    named = records.where("error IS NULL").withColumn("file", output_name())
    lines = named.where("record IS NOT NULL").repartition("file").sortWithinPartitions("file", "row_no")
    lines.select("file", "record").write.partitionBy("file").text(path)
    write_empty_files(named.where("record IS NULL").select("file"), path)


def line_count(text: Column) -> Column:
    """The number of lines in ``text``; a last line needs no line feed."""
    ends = F.length(text) - F.length(F.translate(text, "\n", ""))
    return (ends + F.when((text == "") | text.endswith("\n"), 0).otherwise(1)).cast("bigint")


def csv_tree_to_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the CSV files that have no output yet; write one JSON Lines file for each and report the failing ones."""
    path = run_dir(spark, "csv_tree", out_dir)
    files = read_table(spark, tables_dir, "raw_files")
    pending = files.where(F.col("source_file").endswith(".csv")).withColumn("output", output_name())
    pending = pending.join(files.select(F.col("source_file").alias("output")), "output", "left_anti")
    records = publish(spark, raw_files.convert_csv(pending), f"{path}/records")
    publish(spark, records.where("error IS NOT NULL").select("source_file", "error"), f"{path}/failed")
    _write_lines(records, f"{path}/lines")
    return records.where("record IS NOT NULL").select("source_file", "row_no", "record")


def _first_night(nights: list[dt.date], since: str) -> Column:
    """The first of ``nights`` that isn't before the date ``since``, or NULL."""
    return F.array_min(F.filter(F.array(*map(F.lit, nights)), lambda night: night >= F.col(since)))


def run_night(spark: SparkSession, files: DataFrame, run_on: dt.date, dst: str) -> None:
    """Convert the CSV and JSON files that have no output yet; ``files`` are all raw files that have arrived."""
    run_nights(spark, files.withColumn("arrived_on", F.lit(run_on)), [run_on], dst)


def run_nights(spark: SparkSession, files: DataFrame, nights: list[dt.date], dst: str) -> None:
    """Catch up on ``nights`` in one pass, with the log and the outputs of one run per night in the order of their dates.

    A run takes the CSV and JSON files that have arrived by then and have no output yet. ``<dst>/log`` remembers each file
    taken, and names it as converted only after its lines are written. A file that failed is taken again by the next run.
    Files don't change between the nights of one call, so each is converted once here, and a failure holds for all of them.
    """
    spark.createDataFrame([], RUN_LOG).write.mode("ignore").parquet(f"{dst}/log")
    run = f"{dst}/runs/{uuid.uuid4().hex}"
    converted = spark.read.schema(RUN_LOG).parquet(f"{dst}/log").where("outcome = 'converted'").select("output")
    names = files.select("source_file", _first_night(nights, "arrived_on").alias("seen_on")).where("seen_on IS NOT NULL")
    present = names.select(F.col("source_file").alias("output"), F.col("seen_on").alias("present_on"))
    turn = F.coalesce(*(F.when(F.col("source_file").endswith(ending), turn) for turn, ending in enumerate(CONVERTERS)))
    names = names.select("source_file", "seen_on", turn.alias("turn"), output_name().alias("output")).where("turn IS NOT NULL")
    names = names.join(converted, "output", "left_anti").join(present, "output", "left")
    names = publish(spark, names.where("present_on IS NULL OR seen_on < present_on"), f"{run}/taken")
    if names.isEmpty():
        return
    # Dealt out anew, as a table of large files may have few parts.
    taken = files.select("source_file", "content").join(names, "source_file", "left_semi").repartition("source_file")
    records = [convert(taken.where(F.col("source_file").endswith(ending))) for ending, convert in CONVERTERS.items()]
    records = publish(spark, reduce(DataFrame.unionByName, records), f"{run}/records")
    outcomes = records.groupBy("source_file").agg(F.max("row_no").alias("n_rows"), F.max("error").alias("error"))
    # The first file that converts gives the output; within a night that is the one whose turn comes first.
    first = F.min(F.when(F.col("error").isNull(), F.struct("seen_on", "turn"))).over(Window.partitionBy("output"))
    outcomes = names.join(outcomes, "source_file").withColumn("first", first)
    outcomes = outcomes.withColumn("converted", F.coalesce(F.struct("seen_on", "turn") == F.col("first"), F.lit(False)))
    outcomes = publish(spark, outcomes, f"{run}/outcomes")
    _write_lines(records.join(outcomes.where("converted"), "source_file", "left_semi"), f"{run}/lines")

    def is_taken(night: Column) -> Column:
        output_on, by = F.col("first.seen_on"), F.col("first.turn")
        no_output = output_on.isNull() | (night < output_on) | ((night == output_on) & (F.col("turn") <= by))
        return (night >= F.col("seen_on")) & (F.col("present_on").isNull() | (night < F.col("present_on"))) & no_output

    outcomes.select(
        F.explode(F.filter(F.array(*map(F.lit, nights)), is_taken)).alias("run_on"),
        "source_file",
        F.when(F.col("converted"), "converted").otherwise("failed").alias("outcome"),
        F.when(F.col("converted"), F.col("n_rows")).alias("n_rows"),
        "output",
        F.lit(f"{run}/lines").alias("lines_path"),
        "error",
    ).write.mode("append").parquet(f"{dst}/log")


def publish_night(spark: SparkSession, files: DataFrame, run_on: dt.date, dst: str) -> None:
    """Publish after :func:`run_night`; ``files`` are all raw files that have arrived."""
    publish_nights(spark, files.withColumn("arrived_on", F.lit(run_on)), [run_on], dst)


def publish_nights(spark: SparkSession, files: DataFrame, nights: list[dt.date], dst: str) -> None:
    """Add what later jobs read to the table ``<dst>/published``: arrived files but raw JSON, and all converted ones.

    Run it after :func:`run_nights`. A file's content is published as it arrived, that of a converted one has one record
    per line. A name that is there already stays as it is, so a run that was stopped can be repeated.
    """
    copies = f"{dst}/published"
    spark.createDataFrame([], PUBLISHED).write.mode("ignore").parquet(copies)
    known = spark.read.schema(PUBLISHED).parquet(copies).select("file")
    text = raw_files.file_text()
    arrived = files.where(~F.col("source_file").endswith(".json")).select(
        F.col("source_file").alias("file"),
        _first_night(nights, "arrived_on").alias("published_on"),
        F.lit(False).alias("converted"),
        line_count(text).alias("n_lines"),
        "content",
    )
    log = spark.read.schema(RUN_LOG).parquet(f"{dst}/log").where("outcome = 'converted'")
    published_on = F.greatest("run_on", F.lit(nights[0])).alias("published_on")
    new = log.select("source_file", F.col("output").alias("file"), "lines_path", published_on).join(known, "file", "left_anti")
    new = publish(spark, new, f"{dst}/runs/{uuid.uuid4().hex}/to_publish")
    runs = [row.lines_path.removesuffix("/lines") for row in new.select("lines_path").distinct().collect()]
    shown = arrived.where("published_on IS NOT NULL").join(known, "file", "left_anti")
    if runs:
        records = spark.read.parquet(*(f"{run}/records" for run in runs)).where("error IS NULL").join(new, "source_file")
        lines = F.array_sort(F.collect_list(F.when(F.col("record").isNotNull(), F.struct("row_no", "record"))))
        outputs = records.groupBy("file", "published_on").agg(lines["record"].alias("lines")).select(
            "file",
            "published_on",
            F.lit(True).alias("converted"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.array_join(F.transform("lines", lambda line: F.concat(line, F.lit("\n"))), "").cast("binary").alias("content"),
        )
        shown = outputs.unionByName(shown.join(new.select("file"), "file", "left_anti"))
    shown.write.mode("append").parquet(copies)


def _run_all(spark: SparkSession, files: DataFrame, dst: str) -> None:
    """A run for every date on which files arrived: earlier nights are caught up together, the last one runs by itself."""
    dates = files.select("arrived_on").where("arrived_on IS NOT NULL").distinct().orderBy("arrived_on").collect()
    nights = [night for (night,) in dates]
    for due in filter(None, (nights[:-1], nights[-1:])):
        arrived = files.where(F.col("arrived_on") <= F.lit(due[-1]))
        run_nights(spark, arrived, due, dst)
        publish_nights(spark, arrived, due, dst)


def publish_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert and publish the raw files of all nights; returns the published files."""
    path = run_dir(spark, "published", out_dir)
    _run_all(spark, read_table(spark, tables_dir, "raw_files"), path)
    return spark.read.schema(PUBLISHED).parquet(f"{path}/published").drop("content")


def acquisition_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One run per night on which files arrived, over all files that had arrived by then; returns the files taken."""
    path = run_dir(spark, "acquisition", out_dir)
    _run_all(spark, read_table(spark, tables_dir, "raw_files"), path)
    log = spark.read.schema(RUN_LOG).parquet(f"{path}/log")
    return log.select("run_on", "source_file", "outcome", "n_rows").distinct()
