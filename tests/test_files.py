"""File readers over small files written by the test itself."""

from __future__ import annotations

import json
import os

from trendlake.sources import documents, files, landing, split_files


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_numbered_lines_feed_the_landing_readers(spark, out_dir):
    root = f"{out_dir}/tree"
    spy = {"key": "1", "value": {"appid": 1, "name": "n", "developer": "d", "publisher": "p", "score_rank": "",
                                 "positive": 1, "negative": 0, "userscore": 0, "owners": "0 .. 1",
                                 "average_forever": 0, "average_2weeks": 0, "median_forever": 0,
                                 "median_2weeks": 0, "ccu": 1}}
    # Made-up landing file; the last line is deliberately truncated.
    _write(f"{root}/landing/d1/spy-a.jsonl", (json.dumps(spy) + "\r\n\n" + json.dumps(spy)[:30]).encode())
    lines = split_files.numbered_lines(spark, root, relative_to=root)
    got = sorted((r.line_no, r.line.endswith("\r")) for r in lines.where("source_file = 'landing/d1/spy-a.jsonl'").collect())
    assert got == [(1, True), (2, False), (3, False)]
    assert [r.line_no for r in landing.spy_lines(lines).collect()] == [1]


def test_json_documents_split(spark, out_dir):
    root = f"{out_dir}/docs"
    _write(f"{root}/a.json", json.dumps({"kind": "k", "items": [{"id": "1", "snippet": {"title": "T"}}]}, indent=2).encode())
    _write(f"{root}/b.json", b"[1, 2]")
    docs = files.json_documents(spark, root)
    assert sorted(r.key or "" for r in documents.documents_to_rows(docs).collect()) == ["", "", "items", "kind"]


def test_csv_as_text(spark, out_dir):
    path = f"{out_dir}/videos.csv"
    # Made-up export with a quoted line break, doubled quotes, a NUL, a short row and a long row.
    rows = b'video_id,title,views\na1,"two\nlines",10\na2,"say ""hi""",\na3,nul\x00here,5\na4,short\na5,long,1,extra\n'
    _write(path, rows)
    got = {r.video_id: r for r in files.csv_as_text(spark, path).collect()}
    assert got["a1"].title == "two\nlines"
    assert got["a2"].title == 'say "hi"' and got["a2"].views == ""
    assert got["a3"].title == "nulhere"
    assert got["a4"].views == ""
    assert got["a5"]._corrupt_record is not None


def test_file_list_drives_the_ingest_listing(spark, out_dir):
    import datetime as dt

    from trendlake.sources import ingest

    root = f"{out_dir}/tree"
    for name in ("landing/d1/spy-a.jsonl", "landing/d1/store-b.jsonl", "stage/x/part-r-00000"):
        _write(f"{root}/{name}", b"{}\n")
    listing = files.file_list(spark, root, relative_to=root)
    assert sorted(r.source_file for r in listing.collect()) == [
        "landing/d1/spy-a.jsonl", "landing/d1/store-b.jsonl", "stage/x/part-r-00000"
    ]
    manifest = spark.createDataFrame(
        [("landing/d1/spy-a.jsonl", "done", dt.datetime(2023, 1, 1), "o", 1, None)], ingest.MANIFEST_SCHEMA
    )
    assert [tuple(r) for r in ingest.files_to_convert(listing, manifest).collect()] == [
        ("landing/d1/store-b.jsonl", "new")
    ]


def test_conversions_go_on_where_the_last_run_stopped(spark, out_dir):
    from trendlake.jobs import convert

    def lines(entries):
        found = {}
        for path in {row.output_path for row in entries}:
            for row in spark.read.text(path).collect():
                found.setdefault(row.file.rsplit("/", 1)[-1], []).append(json.loads(row.value))
        return found

    src, dst = f"{out_dir}/in", f"{out_dir}/out"
    # Made-up exports; the last one has a row that is too long.
    _write(f"{src}/videos.csv", b'video_id,title\nv1,"a, ""quoted"" title"\nv2,\xc3\xbcml\xc3\xa4ut\nv4\n')
    _write(f"{src}/more/games.csv", b"id,name,owners\n7,g,1\n")
    _write(f"{src}/more/long.csv", b"a\n1,2\n")
    first = convert.csv_to_jsonl(spark, src, dst).collect()
    assert lines(first) == {
        "videos.csv": [{"video_id": "v1", "title": 'a, "quoted" title'}, {"video_id": "v2", "title": "ümläut"}, {"video_id": "v4", "title": ""}],
        "games.csv": [{"id": "7", "name": "g", "owners": "1"}],
    }
    assert sorted((r.source_file.rsplit("/", 1)[-1], r.n_rows, r.error is None) for r in first) == [
        ("games.csv", 1, True), ("long.csv", None, False), ("videos.csv", 3, True)
    ]
    _write(f"{src}/late.csv", b"id\n8\n")
    again = convert.csv_to_jsonl(spark, src, dst).collect()
    assert {r.source_file.rsplit("/", 1)[-1] for r in again} == {"late.csv", "long.csv"}

    docs = f"{out_dir}/docs"
    _write(f"{docs}/ok.json", b'{"kind": "k", "items": [1, 2]}')
    # Made-up truncated document.
    _write(f"{docs}/broken.json", b'{"kind": ')
    found = convert.json_to_jsonl(spark, docs, f"{out_dir}/json_out").collect()
    assert lines(found) == {"ok.json": [{"key": "kind", "value": "k"}, {"key": "items", "value": [1, 2]}]}
    assert {r.source_file.rsplit("/", 1)[-1] for r in found if r.error} == {"broken.json"}
    (docs_again,) = convert.json_to_jsonl(spark, docs, f"{out_dir}/json_out").collect()
    assert docs_again.error
