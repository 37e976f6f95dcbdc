"""Raw files to lines and JSON Lines. All files here are made up for the tests, damaged ones included."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import re

from trendlake.jobs import acquisition
from trendlake.sources import raw_files

FILES = "source_file string, arrived_on date, content binary"
CSV = {
    "a/quoted.csv": b'\xef\xbb\xbfid,name,name\r\n1,"x, ""y""\r\nz",last\r\n\r\n2, b\0 \n',
    "a/long.csv": b"id\n1\n2,3\n",
    "a/empty.csv": b"",
    "a/header.csv": b"id,name\n",
    "a/done.csv": b"id\n1\n",
    "a/done.jsonl": b'{"id": "1"}\n',
}


def written(spark, folder, rows):
    spark.createDataFrame(rows, FILES).write.parquet(f"{folder}/raw_files.parquet")


def test_lines_end_at_line_feeds_only(spark):
    files = {"one": "\ufeffa\r\n\nb\u0085c\u2028d\re\n".encode(), "none": b"", "blank": b"\n", "bad": b"\xffx"}
    lines = raw_files.file_lines(spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "source_file string, content binary"))
    got = {(r.source_file, r.line_no): r.line for r in lines.collect()}
    assert got == {
        ("one", 1): "\ufeffa\r",
        ("one", 2): "",
        ("one", 3): "b\u0085c\u2028d\re",
        ("blank", 1): "",
        ("bad", 1): "\ufffdx",
    }


def test_csv_files_convert_with_their_own_headers(spark, out_dir):
    written(spark, out_dir, [(n, dt.date(2023, 1, 1), bytearray(c)) for n, c in CSV.items()])
    rows = acquisition.csv_tree_to_jsonl(spark, out_dir, f"{out_dir}/out").collect()
    assert {(r.source_file, r.row_no): json.loads(r.record) for r in rows} == {
        ("a/quoted.csv", 1): {"\ufeffid": "1", "name": "last"},
        ("a/quoted.csv", 2): {"\ufeffid": "", "name": ""},
        ("a/quoted.csv", 3): {"\ufeffid": "2", "name": ""},
    }
    assert {r.source_file for r in spark.read.parquet(f"{out_dir}/out/failed").collect()} == {"a/long.csv", "a/empty.csv"}
    lines = spark.read.text(f"{out_dir}/out/lines")
    assert {r.file for r in lines.collect()} == {"a/quoted.jsonl"} and len(lines.inputFiles()) == 2  # and an empty one


def test_quoted_fields_keep_commas_quotes_and_line_breaks():
    (record,) = raw_files.csv_records(b'a,b\r\n"x, ""y""\r\nz", c ')
    assert json.loads(record) == {"a": 'x, "y"\nz', "b": " c "}


def test_nights_convert_each_file_once(spark, out_dir):
    first, second = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    rows = [
        ("x.csv", first, b"id\n1\n2\n"),
        ("x.json", first, b"[1]"),  # x.jsonl exists once the CSV file is converted
        ("y.csv", first, b"id\n1,2\n"),  # fails, so y.json is taken
        ("y.json", second, b'{"k": 1, "l": [2]}'),
        ("z.json", first, b'{"k": '),
        ("scalar.json", second, b"7"),
        ("none.json", second, b"{}"),
    ]
    written(spark, out_dir, [(n, d, bytearray(c)) for n, d, c in rows])
    taken = acquisition.acquisition_job(spark, out_dir, f"{out_dir}/out")
    expected = {
        (first, "x.csv", "converted", 2),
        (first, "y.csv", "failed", None),
        (first, "z.json", "failed", None),
        (second, "y.csv", "failed", None),
        (second, "y.json", "converted", 2),
        (second, "z.json", "failed", None),
        (second, "scalar.json", "failed", None),
        (second, "none.json", "converted", 0),
    }
    assert sorted(map(tuple, taken.collect()), key=repr) == sorted(expected, key=repr)
    files = spark.read.parquet(f"{out_dir}/raw_files.parquet")
    acquisition.run_night(spark, files, second, f"{out_dir}/out")
    log = spark.read.parquet(f"{out_dir}/out/log")
    assert log.where("outcome = 'converted'").count() == 3
    acquisition.publish_night(spark, files, second, f"{out_dir}/out")
    published = spark.read.parquet(f"{out_dir}/out/published").collect()
    assert sorted((r.file, r.published_on, r.converted, r.n_lines, bytes(r.content)) for r in published) == [
        ("none.jsonl", second, True, 0, b""),
        ("x.csv", first, False, 3, b"id\n1\n2\n"),
        ("x.jsonl", first, True, 2, b'{"id": "1"}\n{"id": "2"}\n'),
        ("y.csv", first, False, 2, b"id\n1,2\n"),
        ("y.jsonl", second, True, 2, b'{"key":"k","value":1}\n{"key":"l","value":[2]}\n'),
    ]


def test_line_counts_match_the_numbered_lines(spark):
    texts = ["", "\n", "a", "a\n", "a\n\nb", "\r", "\n\n"]
    files = spark.createDataFrame([(text, bytearray(text.encode())) for text in texts], "source_file string, content binary")
    numbered = {row.source_file: row["count"] for row in raw_files.file_lines(files).groupBy("source_file").count().collect()}
    counted = files.select("source_file", acquisition.line_count(raw_files.file_text()).alias("n")).collect()
    assert {row.source_file: row.n for row in counted} == {text: numbered.get(text, 0) for text in texts}


def test_json_members_take_only_their_own_part_of_a_document(spark):
    document = '{"b": null, "\U0001f600": 1.50, "a": {"y": [1], "x": "\\u00e9"}, "￮": [null]}'
    texts = {"object.json": document, "array.json": "[null, {}]", "none.json": "{}", "twice.json": '{"a": 1, "a": 2}', "open.json": "[1"}
    files = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in texts.items()], "source_file string, content binary")
    split = raw_files.convert_json(files)
    assert sorted(map(tuple, split.collect())) == [
        ("array.json", 1, '{"key":null,"value":null}', None),
        ("array.json", 2, '{"key":null,"value":{}}', None),
        ("none.json", 0, None, None),
        ("object.json", 1, '{"key":"a","value":{"x":"é","y":[1]}}', None),
        ("object.json", 2, '{"key":"b","value":null}', None),
        ("object.json", 3, '{"key":"\U0001f600","value":1.5}', None),
        ("object.json", 4, '{"key":"￮","value":[null]}', None),
        ("open.json", 0, None, raw_files.NOT_SPLIT),
        ("twice.json", 0, None, raw_files.NOT_SPLIT),
    ]
    plan = split._jdf.queryExecution().executedPlan().toString()
    (generate,) = [line for line in plan.splitlines() if "Generate" in line]
    assert re.search(r", \[source_file#\d+\], true", generate)  # the document isn't copied to every member


def test_nights_caught_up_together_give_what_single_runs_give(spark, out_dir):
    nights = [dt.date(2023, 1, day) for day in (1, 2, 4)]
    good, bad = {"csv": b"id\n1\n", "json": b"[1]"}, {"csv": b"id\n1,2\n", "json": b"[1"}
    arrivals = [None, *nights]
    choices = [(None, None), *((night, ok) for night in nights for ok in (True, False))]
    files = {}
    for number, (csv, document, output) in enumerate(itertools.product(choices, choices, arrivals)):
        for ending, (night, ok) in (("csv", csv), ("json", document)):
            if night:
                files[f"{number}.{ending}"] = night, (good if ok else bad)[ending]
        if output:
            files[f"{number}.jsonl"] = output, b""
    taken, published = set(), {}
    for night in nights:
        present = {name for name, (arrived, _) in files.items() if arrived <= night}
        for ending in ("csv", "json"):
            for name in sorted(present):
                stem, own = name.split(".")
                if own == ending and f"{stem}.jsonl" not in present | published.keys():
                    converts = files[name][1] == good[ending]
                    taken.add((night, name, "converted" if converts else "failed", 1 if converts else None))
                    if converts:
                        published[f"{stem}.jsonl"] = night, True
        for name in present:
            if not name.endswith(".json"):
                published.setdefault(name, (night, False))
    raw = spark.createDataFrame([(name, night, bytearray(content)) for name, (night, content) in files.items()], FILES)
    acquisition.run_nights(spark, raw, nights, out_dir)
    acquisition.publish_nights(spark, raw, nights, out_dir)
    log = spark.read.parquet(f"{out_dir}/log").select("run_on", "source_file", "outcome", "n_rows").collect()
    assert len(log) == len(taken) and set(map(tuple, log)) == taken
    copies = spark.read.parquet(f"{out_dir}/published").select("file", "published_on", "converted").collect()
    assert len(copies) == len(published) and {row.file: (row.published_on, row.converted) for row in copies} == published
    lines = spark.read.text(f"{out_dir}/runs/*/lines")
    assert lines.count() == sum(outcome == "converted" for _, _, outcome, _ in taken)


def test_more_nights_take_no_more_passes(spark, out_dir):
    passes = []
    for n in (3, 9):
        folder = f"{out_dir}/{n}"
        written(spark, folder, [(f"{day}.csv", dt.date(2023, 1, day), bytearray(b"id\n1\n")) for day in range(1, n + 1)])
        assert acquisition.acquisition_job(spark, folder, f"{folder}/out").count() == n
        passes.append(len(os.listdir(f"{folder}/out/runs")))
    assert passes[0] == passes[1]
