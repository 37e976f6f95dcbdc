"""Whole files kept as rows (``source_file``, ``content`` as bytes), and the lines and records in them.

A file's text is UTF-8; bytes that aren't become U+FFFD. A file is one value, so
one task reads it; many files spread over many tasks.

Converters return ``source_file, row_no, record, error``: a file's records as JSON
text, numbered from 1. A file without records has one row with number 0, and its
``error`` if it could not be converted.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json_shapes import complete_json
from trendlake.sources.files import lines_of

RECORDS = "source_file string, row_no bigint, record string, error string"
NO_HEADER, TOO_LONG, NOT_SPLIT = "no header", "a record is longer than the header", "not one JSON object or array"
_BATCH_ROWS = 5_000


def file_text(content: str = "content"):
    return F.make_valid_utf8(F.col(content).cast("string"))


def file_lines(files: DataFrame) -> DataFrame:
    """``source_file, line_no, line``: the lines of every file, as all line readers take them."""
    return lines_of(files.select("source_file", file_text().alias("value")))


def text_record(header: list[str], fields: list[str]) -> str:
    """A CSV record as a JSON object of text; missing fields are empty."""
    return json.dumps(dict(zip(header, fields + [""] * (len(header) - len(fields)), strict=True)), ensure_ascii=False)


def json_record(key: Column | str = "key", value: Column | str = "value") -> Column:
    """A member as a JSON object with its ``key`` and ``value``."""
    key, value = (F.col(own) if isinstance(own, str) else own for own in (key, value))
    return F.to_json(F.struct(key.alias("key"), value.alias("value")), {"ignoreNullFields": "false"})


def csv_records(content: bytes) -> Iterator[str]:
    """The records of a CSV file as JSON objects of text; raises ValueError before the first if one is too long."""
    text = content.decode("utf-8", "replace").replace("\0", "").replace("\r\n", "\n").replace("\r", "\n")
    csv.field_size_limit(sys.maxsize)
    header = next(csv.reader(io.StringIO(text)), [])
    if not header:
        raise ValueError(NO_HEADER)
    if any(len(record) > len(header) for record in csv.reader(io.StringIO(text))):
        raise ValueError(TOO_LONG)
    records = csv.reader(io.StringIO(text))
    next(records)
    for record in records:
        yield text_record(header, record)


def _csv_rows(name: str, content: bytes | None) -> Iterator[tuple]:
    number = 0
    try:
        for number, record in enumerate(csv_records(content or b""), 1):
            yield name, number, record, None
    except (ValueError, csv.Error) as error:
        yield name, 0, None, str(error)
    else:
        if not number:
            yield name, 0, None, None


def convert_csv(files: DataFrame) -> DataFrame:
    """The records of CSV files, each with its own header; equal column names keep the last value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"source_file": pa.string(), "row_no": pa.int64(), "record": pa.string(), "error": pa.string()}
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                for rows in batched(_csv_rows(name.as_py(), content.as_py()), _BATCH_ROWS):
                    yield pa.RecordBatch.from_pylist([dict(zip(types, row, strict=True)) for row in rows], pa.schema(types))

    return files.select("source_file", "content").mapInArrow(run, RECORDS)


def convert_json(files: DataFrame) -> DataFrame:
    """The members of a file's top-level object, or elements of its array, as JSON objects with ``key`` and ``value``."""
    texts = files.select("source_file", file_text().alias("text"))
    # Each value is parsed on its own: one taken from a parsed document would carry the names of the whole document.
    members, elements = F.from_json("text", "map<string, variant>"), F.from_json("text", "array<variant>")
    named = F.array_sort(F.transform(F.map_entries(members), _named_record))["record"]
    listed = F.transform(elements, lambda value: json_record(F.lit(None).cast("string"), value))
    records = F.when(complete_json("text").isNotNull(), F.coalesce(named, listed))
    # One NULL stands for a failed document, so that no row needs more of the document than its own record.
    records = F.coalesce(records, F.array(F.lit(None).cast("string")))
    split = texts.select("source_file", records.alias("records")).select("source_file", F.posexplode_outer("records").alias("pos", "record"))
    return split.select(
        "source_file",
        F.when(F.col("record").isNotNull(), F.col("pos") + 1).otherwise(0).cast("bigint").alias("row_no"),
        "record",
        F.when(F.col("pos").isNotNull() & F.col("record").isNull(), F.lit(NOT_SPLIT)).alias("error"),
    )


def _named_record(member: Column) -> Column:
    """A member's record behind its name, by which members are put in order (as UTF-16, like those of a VARIANT)."""
    return F.struct(F.encode(member["key"], "UTF-16BE").alias("name"), json_record(member["key"], member["value"]).alias("record"))
