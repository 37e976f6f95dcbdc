"""File conversion jobs: folders of CSV exports or JSON documents to JSON Lines.

Files may be of any size. Each call converts what ``dst`` doesn't hold yet, so a job can run again after new files arrived or
a run was stopped. Failing files are reported and tried again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.jobs._io import publish
from trendlake.sources import files, split_files

CONVERSIONS = "source_file string, n_rows bigint, output_path string, error string"


def csv_to_jsonl(spark: SparkSession, src: str, dst: str, glob: str = "*.csv") -> DataFrame:
    """Convert CSV files, each with its own header, to JSON objects of text; see :func:`split_files.csv_records`."""
    return _convert(spark, src, dst, glob, split_files.csv_records)


def json_to_jsonl(spark: SparkSession, src: str, dst: str, glob: str = "*.json") -> DataFrame:
    """Convert JSON documents to one ``key`` and ``value`` per member or element; see :func:`split_files.json_records`."""
    return _convert(spark, src, dst, glob, split_files.json_records)


def _convert(spark: SparkSession, src: str, dst: str, glob: str, read: Callable[..., DataFrame]) -> DataFrame:
    """Convert the files of ``src`` that aren't in the log of ``dst``; returns this run's entries of it.

    The lines of a file are in ``<output_path>/file=<its name>``, in order over one or more parts. It counts as
    converted once all lines are written.
    """
    log = f"{dst}/conversions"
    spark.createDataFrame([], CONVERSIONS).write.mode("ignore").parquet(log)
    done = spark.read.schema(CONVERSIONS).parquet(log).where("error IS NULL").select("source_file")
    names = files.file_list(spark, src, glob).select("source_file").join(done, "source_file", "left_anti")
    paths = [row.source_file for row in names.toLocalIterator()]
    if not paths:
        return spark.createDataFrame([], CONVERSIONS)
    run = f"{dst}/runs/{uuid.uuid4().hex}"
    records = publish(spark, read(spark, paths, glob, out_dir=f"{run}/work"), f"{run}/records")
    lines = records.where("record IS NOT NULL").repartitionByRange("source_file", "row_no")
    lines = lines.sortWithinPartitions("source_file", "row_no").withColumnRenamed("source_file", "file")
    lines.select("file", "record").write.partitionBy("file").text(f"{run}/lines")
    outcomes = records.groupBy("source_file").agg(F.max("row_no").alias("n_rows"), F.max("error").alias("error"))
    n_rows = F.when(F.col("error").isNull(), F.col("n_rows")).alias("n_rows")
    entries = publish(spark, outcomes.select("source_file", n_rows, F.lit(f"{run}/lines").alias("output_path"), "error"), f"{run}/conversions")
    entries.write.mode("append").parquet(log)
    return entries
