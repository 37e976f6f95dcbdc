"""The dataset manifest against a direct recursion over sorted documents."""

from __future__ import annotations

from hashlib import sha256

import pytest

from trendlake.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received_text string, leaf string, size int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if value is None else str(value) for value in row[:5]]
    return digest(*("-" if value is None else f"{len(value.encode())}:{value}" for value in values))


def tree(digests):
    """The root of a list of digests, and each leaf's runs on the way up as (place, run)."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, place in zip(paths, places, strict=True):
            start = place // 16 * 16
            path.append((place - start, digests[start : start + 16]))
        places = [place // 16 for place in places]
        digests = [digest(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return (digests or [None])[0], paths


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf(row) for row in sources[name]]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    result = []
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for row, path in zip(sources[name], paths, strict=True):
            path = path + top
            node = leaf((*row[:4], row[5]))
            for place, run in path:
                node = digest(*run[:place], node, *run[place + 1 :])
            others = digest(*(d for place, run in path for i, d in enumerate(run) if i != place))
            result.append((row[0], leaf(row), subroot, root, others, node, node == root))
    return result


def rows_of(sizes):
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = [f"Text {i}", None, "", "é:" * i][i % 4]
            rows.append((i * 7 % 1009, source, "en" if i % 3 else None, None if i % 5 == 0 else i, text, text if i % 6 else "x", "", 0))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{}, {"a": 1}, {None: 1, "": 1}, {"a": 16, "b": 17, "é": 256, None: 3}, {"hot": 4099, **{f"s{i}": i for i in range(1, 20)}}],
)
def test_manifest_matches_direct_recursion(spark, sizes):
    rows = rows_of(sizes)
    rows += [row for row in rows if row[0] == 7]  # repeated rows
    found = manifest.audit(spark.createDataFrame(rows, SCHEMA).repartition(5))
    key = repr
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)


def test_documents_without_an_id_come_first(spark):
    rows = [(None, "a", None, None, None, None, "", 0), (None, None, None, None, "x", "x", "", 0), (3, "a", "en", 1, "y", None, "", 0)]
    found = manifest.audit(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_every_node_lies_where_its_position_says(spark):
    for n in (1, 2, 16, 17, 33, 255, 256):
        leaves = spark.range(n).selectExpr("'' tree", "id place", f"{n}L size", "cast(id as string) digest")
        log = manifest.block_logs(leaves)
        steps = leaves.join(log.drop("size", "tree")).withColumn("proof", manifest.siblings())
        for row in steps.collect():
            path = tree([str(i) for i in range(n)])[1][row.place]
            assert [(s.before, s.siblings) for s in row.proof] == [(p, run[:p] + run[p + 1 :]) for p, run in path]
