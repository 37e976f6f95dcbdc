"""Text files of any size, each read by many tasks: numbered lines, CSV records and the members of JSON documents.

Spark cuts a large file into blocks. What a piece of text means depends on all text before it: how many
lines there were, whether a quoted field or a string is open, and how deep the brackets are nested. So each
task reads its blocks both ways in one pass, as if they started outside and inside quotes. One short row
per block then tells how the next one really starts, and which of the two readings counts.

Spark's readers pass over empty files, so those have no rows here.

The pieces are written once, below ``spark.checkpoint.dir`` or ``out_dir``: a second scan could cut the files elsewhere.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.json_shapes import complete_json
from trendlake.session import new_run_dir
from trendlake.sinks.files import write_table
from trendlake.sources.files import file_name
from trendlake.sources.raw_files import NO_HEADER, NOT_SPLIT, RECORDS, TOO_LONG, json_record, text_record

BYTE_ORDER_MARK = "﻿"
_BLOCK = ["source_file", "block"]
_OUTSIDE, _INSIDE = 0, 1  # the two ways to start a block


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _pieces(spark: SparkSession, root: str | list[str], glob: str, separator: str) -> DataFrame:
    """The text between separators, in file order within each ``block``, with the bytes it took in the file."""
    texts = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", separator).text(root)
    return texts.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        (F.octet_length("value") + 1).cast("bigint").alias("n_bytes"),
        F.make_valid_utf8("value").alias("value"),
    )


def _files_with_mark(pieces: DataFrame) -> DataFrame:
    """The files that start with a byte-order mark. Spark's reader drops it, so its three bytes are missing from the sum.

    The last piece may have no separator after it, which makes two.
    """
    missing = F.max("file_size") - F.sum("n_bytes")
    sizes = pieces.groupBy("source_file").agg(missing.alias("missing"))
    return sizes.where(F.col("missing").isin(2, 3)).select("source_file", F.lit(BYTE_ORDER_MARK).alias("mark"))


def numbered_lines(
    spark: SparkSession, root: str | list[str], glob: str = "*", relative_to: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """``source_file, line_no, line`` for every line of every matching file under ``root``.

    Only a line feed ends a line; a carriage return before it and a byte-order mark stay. A final line feed starts no
    further line, and bytes that aren't UTF-8 become U+FFFD. A file of nothing but a byte-order mark counts as empty.
    ``relative_to`` is a folder to leave out of ``source_file``.
    """
    folder = out_dir or new_run_dir(spark, "numbered-lines")
    lines = _pieces(spark, root, glob, "\n").withColumn("row", F.monotonically_increasing_id())
    lines = _written(lines, f"{folder}/lines")
    blocks = lines.groupBy(_BLOCK).agg(
        F.min("row").alias("first_row"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("file_size").alias("file_size"),
    )
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))
    marks = _files_with_mark(blocks)
    blocks = blocks.withColumn("shift", before - F.col("first_row") + 1).join(marks, "source_file", "left")
    blocks = blocks.select(*_BLOCK, "shift", "mark")
    line_no = F.col("row") + F.col("shift")
    mark = F.when((line_no == 1) & F.col("mark").isNotNull(), F.col("mark")).otherwise("")
    numbered = lines.join(_written(blocks, f"{folder}/blocks"), _BLOCK)
    return numbered.select(file_name(spark, F.col("source_file"), relative_to).alias("source_file"), line_no.alias("line_no"), F.concat(mark, "value").alias("line"))


def quote_open(line: str, is_open: bool) -> bool:
    """Whether a quoted CSV field is open after ``line``, given whether one was before it.

    Only a quote at the start of a field opens it; inside, two quotes stand for one.
    """
    if '"' not in line:
        return is_open
    at = 0
    if not is_open and line[0] == '"':
        is_open, at = True, 1
    while at >= 0:
        if not is_open:
            at = line.find(',"', at)
            if at < 0:
                return False
            is_open, at = True, at + 2
        at = line.find('"', at)
        if at >= 0:
            is_open = line.startswith('"', at + 1)
            at += 2 if is_open else 1
    return True


def csv_lines(pieces: Iterator[tuple[tuple, str]]) -> Iterator[tuple]:
    """The lines of a task's pieces, each given with its file and block.

    Returns block, text, and for both ways to start the block: is a quoted field open after the line, how many records
    have started by then, and did one start here.
    """
    here, ways = None, []
    for block, text in pieces:
        if block != here:
            here, ways = block, [(False, 0, True), (True, 0, False)]
        # A carriage return ends a line too, but together with the line feed after it only one.
        for line in text.replace("\0", "").removesuffix("\r").split("\r"):
            ways = [(quote_open(line, is_open), n + (not is_open), not is_open) for is_open, n, _ in ways]
            yield block, line, ways


_STRING = re.compile(r'"(?:[^"\\]|\\.)*+("?)', re.DOTALL)


def nesting(piece: str, is_open: bool) -> tuple[bool, int]:
    """Whether a JSON string is open after ``piece``, and by how much the depth of brackets has changed."""
    text = '"' + piece if is_open else piece
    if '"' in text:
        is_open = not [match[1] for match in _STRING.finditer(text)][-1]
        text = _STRING.sub("", text)
    return is_open, text.count("{") + text.count("[") - text.count("}") - text.count("]")


def json_pieces(pieces: Iterator[tuple[tuple, str]]) -> Iterator[tuple]:
    """The text between the commas of a task's pieces, each given with its file and block.

    Returns block, text, and for both ways to start the block: is a string open after the piece, the depth after it,
    the lowest depth at which earlier pieces of the block ended, and how many did. Within a document the depth is one or
    more, so where the lowest depth is one, those pieces ended the members before this piece.
    """
    here, ways = None, []
    for block, text in pieces:
        if block != here:
            here, ways = block, [(False, 0, None, 0), (True, 0, None, 0)]
        after = []
        for is_open, depth, low, n in ways:
            is_open, change = nesting(text, is_open)
            depth += change
            if not is_open and (low is None or depth <= low):
                low, n = depth, n + 1 if depth == low else 1
            after.append((is_open, depth, low, n))
        yield block, text, [(a[0], a[1], b[2], b[3], a[2], a[3]) for a, b in zip(after, ways, strict=True)]
        ways = after


CSV_WAY = "open boolean, n bigint, starts boolean"
JSON_WAY = "open boolean, depth bigint, low bigint, n bigint, next_low bigint, next_n bigint"


def _both_ways(pieces: DataFrame, read: Callable[[Iterator], Iterator], way: str) -> DataFrame:
    """The pieces as ``read`` returns them, numbered by ``row`` in their block."""
    schema = T.StructType.fromDDL(f"source_file string, block bigint, row bigint, value string, ways array<struct<{way}>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        names = types.field("ways").type.value_type.names

        def texts() -> Iterator[tuple[tuple, str]]:
            for batch in batches:
                files, blocks, values = (column.to_pylist() for column in batch.columns)
                yield from zip(zip(files, blocks, strict=True), values, strict=True)

        rows, held = [], 0
        for row, ((name, block), text, ways) in enumerate(read(texts())):
            rows.append((name, block, row, text, [dict(zip(names, own, strict=True)) for own in ways]))
            held += len(text) + 100
            if held > 4_000_000:
                yield _batch(rows, types)
                rows, held = [], 0
        yield _batch(rows, types)

    return pieces.select("source_file", "block", "value").mapInArrow(run, schema)


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types.types, strict=True)], schema=types)


def _starts(pieces: DataFrame, follow: Callable[[tuple, dict], tuple]) -> DataFrame:
    """How each block starts: ``way``, ``depth`` and the ``n`` of records or members before it.

    ``follow`` takes these three and the last piece of a block, and returns them for the next one. A file has
    one short entry per block here, so a task can go through them in order.
    """
    ends = pieces.groupBy(_BLOCK).agg(F.max_by("ways", "row").alias("ways"))
    files = ends.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, blocks in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                state = (_OUTSIDE, 0, 0)
                for block in blocks:
                    rows.append(dict(zip(names, (name, block["block"], *state), strict=True)))
                    state = follow(state, block["ways"][state[0]])
            types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types, strict=True))))

    names = ["source_file", "block", "way", "depth", "n_before"]
    return files.mapInArrow(run, "source_file string, block bigint, way int, depth bigint, n_before bigint")


def _after_csv(state: tuple, end: dict) -> tuple:
    return int(end["open"]), 0, state[2] + end["n"]


def _after_json(state: tuple, end: dict) -> tuple:
    _, depth, n = state
    met = end["next_low"] is not None and depth + end["next_low"] == 1
    return int(end["open"]), depth + end["depth"], n + (end["next_n"] if met else 0)


def _whole_files(records: DataFrame) -> DataFrame:
    """``records`` of the files without an error, and one row for each other file."""
    failed = records.where("error IS NOT NULL").groupBy("source_file").agg(F.min("error").alias("error"))
    errors = failed.selectExpr("source_file", "0L AS row_no", "CAST(NULL AS string) AS record", "error")
    return records.join(failed.select("source_file"), "source_file", "left_anti").unionByName(errors)


def csv_records(spark: SparkSession, root: str | list[str], glob: str = "*.csv", out_dir: str | None = None) -> DataFrame:
    """The records of all matching CSV files under ``root``, as :func:`trendlake.sources.raw_files.convert_csv` returns them.

    Row 0 of a file stands for its header. A file fails as a whole if it has no header or a record that is longer.
    """
    folder = out_dir or new_run_dir(spark, "csv-records")
    pieces = _pieces(spark, root, glob, "\n")
    lines = _written(_both_ways(pieces, csv_lines, CSV_WAY), f"{folder}/lines")
    starts = _written(_starts(lines, _after_csv), f"{folder}/blocks")
    way = F.col("ways")[F.col("way")]
    lines = lines.join(starts, _BLOCK).select(
        "source_file", (F.col("n_before") + way["n"]).alias("number"), "block", "row", "value", (way["starts"] & ~way["open"]).alias("whole")
    )
    parts = F.array_sort(F.collect_list(F.struct("block", "row", "value")))
    joined = lines.where("NOT whole").groupBy("source_file", "number").agg(F.array_join(parts["value"], "\n").alias("value"))
    records = lines.where("whole").select("source_file", "number", "value").unionByName(joined)
    headers = records.where("number = 1").join(_files_with_mark(pieces), "source_file", "left")
    headers = _written(headers.select("source_file", "mark", F.col("value").alias("header")), f"{folder}/headers")
    parsed = records.join(headers, "source_file").select("source_file", "number", "value", "mark", "header").mapInArrow(_parse_csv, RECORDS)
    return _whole_files(_written(parsed, f"{folder}/records"))


def _parse_csv(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    known: dict[tuple, list[str]] = {}
    for batch in batches:
        records, errors = [], []
        for number, text, *head in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
            head = tuple(head)
            if head not in known:
                mark, header = head
                names = next(csv.reader([header]), [])
                known = {head: [(mark or "") + names[0], *names[1:]] if names else []}
            header, fields = known[head], next(csv.reader([text]), []) if number > 1 else []
            errors.append(NO_HEADER if not header else TOO_LONG if len(fields) > len(header) else None)
            records.append(text_record(header, fields) if number > 1 and not errors[-1] else None)
        numbers = pa.array([number - 1 for number in batch.column("number").to_pylist()], pa.int64())
        columns = [batch.column("source_file"), numbers, pa.array(records, pa.string()), pa.array(errors, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["source_file", "row_no", "record", "error"])


def json_records(spark: SparkSession, root: str | list[str], glob: str = "*.json", out_dir: str | None = None) -> DataFrame:
    """The members of all matching JSON documents under ``root``, as :func:`trendlake.sources.raw_files.convert_json` returns them.

    Members are numbered as they stand in the file. Only a single member has to fit in a task. A document fails as a whole if
    it isn't one object or array, if a member isn't valid, or if two members have the same name.
    """
    folder = out_dir or new_run_dir(spark, "json-records")
    source = _pieces(spark, root, glob, ",")
    pieces = _written(_both_ways(source, json_pieces, JSON_WAY), f"{folder}/pieces")
    starts = _written(_starts(pieces, _after_json), f"{folder}/blocks")
    way = F.col("ways")[F.col("way")]
    ended = F.when(F.col("depth") + way["low"] == 1, way["n"]).otherwise(0)
    parts = F.array_sort(F.collect_list(F.struct("block", "row", "value")))
    members = (
        pieces.join(starts, _BLOCK)
        .groupBy("source_file", (F.col("n_before") + ended + 1).alias("row_no"))
        .agg(F.array_join(parts["value"], ",").alias("text"))
    )
    members = _written(members, f"{folder}/members")
    # The brackets around the document stand in its first and last member.
    space = r"[ \t\r\n]*"
    ends = members.groupBy("source_file").agg(
        F.max("row_no").alias("n"),
        F.regexp_extract(F.min_by("text", "row_no"), rf"\A{space}([\[{{])", 1).alias("opening"),
        F.regexp_extract(F.max_by("text", "row_no"), rf"([\]}}]){space}\z", 1).alias("closing"),
    )
    pairs = F.concat("opening", "closing").isin("{}", "[]")
    ends = ends.join(_files_with_mark(source), "source_file", "left")
    ends = ends.select("source_file", "n", "opening", "closing", (pairs & F.col("mark").isNull()).alias("framed"))
    own = members.join(_written(ends, f"{folder}/documents"), "source_file")
    inner = F.when(F.col("row_no") == 1, F.regexp_replace("text", rf"\A{space}[\[{{]", "")).otherwise(F.col("text"))
    inner = F.when(F.col("row_no") == F.col("n"), F.regexp_replace(inner, rf"[\]}}]{space}\z", "")).otherwise(inner)
    document = F.when(F.col("framed"), F.concat("opening", inner, "closing"))
    own = own.select("source_file", "row_no", "n", inner.rlike(rf"\A{space}\z").alias("blank"), complete_json(document).alias("document"))
    split = own.lateralJoin(spark.tvf.variant_explode_outer(F.col("document").outer()))
    nothing = F.col("blank") & (F.col("n") == 1) & F.col("document").isNotNull()
    valid = nothing | (F.col("pos").isNotNull() & ~F.col("blank"))
    records = split.select(
        "source_file",
        F.when(nothing, 0).otherwise(F.col("row_no")).cast("bigint").alias("row_no"),
        "key",
        F.when(valid & ~nothing, json_record()).alias("record"),
        F.when(~valid, NOT_SPLIT).alias("error"),
    )
    records = _written(records, f"{folder}/records")
    twice = records.where("key IS NOT NULL").groupBy("source_file", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    twice = twice.selectExpr("source_file", "0L AS row_no", "CAST(NULL AS string) AS record", f"'{NOT_SPLIT}' AS error")
    return _whole_files(records.drop("key").unionByName(twice))
