"""Raw files in a folder tree: JSON Lines, whole JSON documents and CSV exports.

These readers give the tables the plans start from:

* :func:`json_documents` -> ``source_file, document`` (the category documents table);
* :func:`csv_as_text` -> every CSV column as text, as the converters saw it;
* :func:`file_list` -> names, sizes and times, without reading the contents.

A document stays in one task here. :mod:`trendlake.sources.split_files` reads lines, CSV records and JSON members of
files that are too large for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system spells it in ``_metadata.file_path`` (scheme included)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def file_name(spark: SparkSession, path: Column, relative_to: str | None) -> Column:
    """``path`` without the folder ``relative_to``, if it lies in it."""
    if not relative_to:
        return path
    prefix = _qualified(spark, relative_to).rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def lines_of(files: DataFrame) -> DataFrame:
    """``source_file, line_no, line`` for whole texts (``source_file, value``); only a line feed ends a line."""
    text = F.regexp_replace("value", r"\n\z", "")
    lines = files.where("value != ''").select("source_file", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def json_documents(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """``source_file, document``: each matching file's whole text."""
    texts = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root, wholetext=True)
    return texts.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("document"))


def csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV exports with the same header as column names and every value as text.

    Quoted fields may span lines and quotes are doubled inside them. An empty
    or missing field becomes ``''`` and NUL characters are removed, so the rows
    convert to JSON Lines with every value as text. A row with more fields than
    the header is reported in ``_corrupt_record`` instead of being cut silently.
    """
    header = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header) + ", _corrupt_record string"
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .schema(schema)
        .csv(path)
    )
    # Spark reports rows with too few fields as well; those are complete once the missing ones are empty.
    unquoted = F.regexp_replace("_corrupt_record", r'"[^"]*"', "")
    too_long = F.size(F.split(unquoted, ",")) > len(header)
    return df.select(
        *[F.regexp_replace(F.coalesce(F.col(f"`{c}`"), F.lit("")), r"\x00", "").alias(c) for c in header],
        F.when(too_long, F.col("_corrupt_record")).alias("_corrupt_record"),
    )


def file_list(spark: SparkSession, root: str, glob: str = "*", relative_to: str | None = None) -> DataFrame:
    """``source_file, size, modified`` for every matching file under ``root``; contents are not read."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    )
    return listing.select(file_name(spark, F.col("path"), relative_to).alias("source_file"), "size", "modified")
