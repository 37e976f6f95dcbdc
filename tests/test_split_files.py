"""Files cut into blocks of a few bytes, read as whole files are. All files here are made up for the tests."""

from __future__ import annotations

import json
import os
import random

import pytest

from trendlake.sources import raw_files, split_files

FILES = "source_file string, content binary"


def saved(folder, files):
    os.makedirs(folder)
    for name, content in files.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    return folder


@pytest.fixture(params=[2, 11, 1 << 20])
def block_size(spark, request, monkeypatch):
    """Cuts the files after this many bytes, but not the tables written from them."""
    write, settings = split_files.write_table, ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")

    def cut(df, path):
        before = {name: spark.conf.get(name) for name in settings}
        if path.endswith(("/lines", "/pieces")):
            for name in settings:
                spark.conf.set(name, str(request.param))
        write(df.coalesce(4), path)
        for name, value in before.items():
            spark.conf.set(name, value)

    monkeypatch.setattr(split_files, "write_table", cut)
    return request.param


def rows(df, *columns):
    return sorted((row.source_file.rsplit("/", 1)[-1], *(row[name] for name in columns)) for row in df.collect())


def whole(spark, files):
    return spark.createDataFrame([(name, bytearray(content)) for name, content in files.items()], FILES)


def test_lines_are_numbered_across_blocks(spark, out_dir, block_size):
    files = {
        "mark": "﻿a\r\n\nb\u0085c d\re\n".encode(),
        "mark_open": "﻿ab\ncd".encode(),
        "none": b"",
        "blank": b"\n\n",
        "bad": b"x\n\xffx",
    }
    folder = saved(f"{out_dir}/in", files)
    found = split_files.numbered_lines(spark, folder, out_dir=f"{out_dir}/out")
    assert rows(found, "line_no", "line") == rows(raw_files.file_lines(whole(spark, files)), "line_no", "line")


def records(df):
    got = {}
    for row in df.collect():
        own = got.setdefault(row.source_file.rsplit("/", 1)[-1], [])
        if row.error or row.record is not None:
            own.append("failed" if row.error else json.dumps(json.loads(row.record), sort_keys=True))
    return {name: sorted(own) for name, own in got.items()}


def test_csv_records_across_blocks(spark, out_dir, block_size):
    r = random.Random(block_size)
    files = {
        "quoted": b'id,"na\nme",x\r\n1,"x, ""y""\r\nz",last\r\n\r\n2, b\0 \n"",,"\n"\n',
        "mark": "﻿id,b\n1,2\n".encode(),
        "long": b"id\n1\n2,3\n",
        "header": b"id,name",
        "blank": b"\nid\n",
    }
    parts = ["a", '""', ",", "\n", "é", "\r\n"]  # of a quoted field
    for i in range(6):
        fields = ['"' + "".join(r.choices(parts, k=r.randrange(4))) + '"' if r.random() < 0.5 else r.choice("ab ") for _ in range(12)]
        records_of_three = [",".join(fields[at : at + 3]) for at in range(0, 12, 3)]
        files[f"random{i}"] = r.choice(["\n", "\r\n"]).join(["x,y,z", *records_of_three]).encode()
    folder = saved(f"{out_dir}/in", {f"{name}.csv": content for name, content in files.items()})
    found = records(split_files.csv_records(spark, folder, out_dir=f"{out_dir}/out"))
    assert found == records(raw_files.convert_csv(whole(spark, {f"{name}.csv": content for name, content in files.items()})))


def test_json_members_across_blocks(spark, out_dir, block_size):
    value = {"a,]": [1, {"b": "}, \\ \" {"}], "é": "\\", "": None, "n": [[], {}, [[1, 2], 3]]}
    files = {
        "object": json.dumps(value).encode(),
        "pretty": json.dumps(value, indent=1, ensure_ascii=False).encode() + b"\n",
        "array": json.dumps([value, 1, "x,y", None, []]).encode(),
        "none": b" { } ",
        "no_elements": b"[]",
        "scalar": b"7",
        "cut": json.dumps(value).encode()[:-3],
        "two": b'{"a":1}{"b":2}',
        "two_with_comma": b'{"a":1},{"b":2}',
        "last_comma": b'{"a":1,}',
        "no_member": b"[1,,2]",
        "mixed": b'{"a":1]',
        "twice": b'{"a":1,"b":2,"a":3}',
        "mark": '﻿{"a":1}'.encode(),
        "open": b'{"a":"x, y',
        "after": b'{"a":1} x',
    }
    folder = saved(f"{out_dir}/in", {f"{name}.json": content for name, content in files.items()})
    found = records(split_files.json_records(spark, folder, out_dir=f"{out_dir}/out"))
    assert found == records(raw_files.convert_json(whole(spark, {f"{name}.json": content for name, content in files.items()})))
