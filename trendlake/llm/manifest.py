"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

Every document is a leaf. The leaves of a source, in order of their id, form a
tree in which 16 consecutive nodes share a parent; the roots of all sources form
the tree above them. A builder takes an aligned block of 256 leaves and appends
each node to the block's log once it is complete, so children always precede
their parent. Where a node lies in its log follows from the sizes of the subtrees
before it, so a proof picks its siblings without searching or rebuilding anything.
No task holds more than one block, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.jobs._io import publish
from trendlake.session import new_run_dir

RUN_BITS = 4
RUN = 1 << RUN_BITS  # children of a node
BLOCK_BITS = 2 * RUN_BITS
BLOCK = 1 << BLOCK_BITS  # leaves of a builder, two levels of the tree
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*fields: Column) -> Column:
    """Digest of a record. Each field counts with its length in bytes, so no two records give the same input."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def parent(children: Column) -> Column:
    """Digest of a node, given the array of its children's digests."""
    return F.sha2(F.array_join(children, ""), 256)


def placed(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree``, from 0, and the ``size`` of that tree.

    Leaves are ordered by ``order``, missing values first. They are written in that order over all tasks, so
    counting the leaves of each task is enough to number them.
    """
    spark = leaves.sparkSession
    keys = [F.col(name).asc_nulls_first() for name in ["tree", *order]]
    # Equal leaves of a hot key go to several tasks too.
    spread = leaves.withColumn("read_no", F.monotonically_increasing_id())
    keys.append(F.col("read_no").asc())
    written = spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("read_no")
    written = written.withColumn("row_no", F.monotonically_increasing_id())
    written = publish(spark, written.withColumn("part", F.shiftright("row_no", 33)), f"{folder}/leaves")
    parts = written.groupBy("tree", "part").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("n"))
    sums = "sum(n) OVER (PARTITION BY tree{})"
    before = F.expr(sums.format(" ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"))
    parts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.expr(sums.format("")).alias("size")
    )
    parts = publish(spark, parts, f"{folder}/parts")
    joined = written.join(parts, ["tree", "part"])
    return joined.withColumn("place", F.col("row_no") + F.col("shift")).drop("row_no", "part", "shift")


def block_logs(leaves: DataFrame) -> DataFrame:
    """The log of each block: its ``nodes`` in the order in which they are complete, the block's root last.

    ``leaves`` has ``tree``, ``place``, ``size`` and ``digest``. A tree of one leaf has no further node, and one of up to
    16 leaves only a root; larger trees have a node for every 16 leaves and one for every 256.
    """
    block = F.shiftright("place", BLOCK_BITS).alias("block")
    entries = F.array_sort(F.collect_list(F.struct("place", "digest")))
    blocks = leaves.groupBy("tree", "size", block).agg(entries["digest"].alias("leaves"))
    last_run = F.shiftright(F.size("leaves") - 1, RUN_BITS)
    runs = F.transform(F.sequence(F.lit(0), last_run), lambda i: F.slice("leaves", i * RUN + 1, F.lit(RUN)))
    closed = blocks.withColumn("runs", F.transform(runs, lambda run: F.concat(run, F.array(parent(run)))))
    tops = F.transform("runs", lambda run: F.element_at(run, -1))
    nodes = (
        F.when(F.col("size") == 1, F.col("leaves"))
        .when(F.col("size") <= RUN, F.col("runs")[0])
        .otherwise(F.concat(F.flatten("runs"), F.array(parent(tops))))
    )
    return closed.select("tree", "size", "block", F.size("leaves").alias("n_leaves"), nodes.alias("nodes"))


def siblings() -> Column:
    """The steps from a leaf to the root of its block: how many siblings stand before the node, and all siblings.

    Reads ``place`` and the block's ``size``, ``n_leaves`` and ``nodes``. Before leaf i the log holds i leaves and the
    nodes of i / 16 whole runs; before the node of run i, all leaves up to the run's end and i nodes.
    """
    at = F.col("place").bitwiseAND(BLOCK - 1).cast("int")

    def step(index: Column, count: Column, position) -> Column:
        first = index - index.bitwiseAND(RUN - 1)
        run = F.sequence(first, F.least(first + RUN, count) - 1)
        others = F.transform(F.filter(run, lambda i: i != index), lambda i: F.element_at("nodes", position(i) + 1))
        return F.struct(index.bitwiseAND(RUN - 1).alias("before"), others.alias("siblings"))

    n = F.col("n_leaves")
    low = step(at, n, lambda i: i + F.shiftright(i, RUN_BITS))
    high = step(F.shiftright(at, RUN_BITS), F.shiftright(n + RUN - 1, RUN_BITS), lambda i: F.least((i + 1) * RUN, n) + i)
    return F.when(F.col("size") > RUN, F.array(low, high)).when(F.col("size") > 1, F.array(low)).otherwise(F.array().cast(PROOF))


PROOF = "array<struct<before:int,siblings:array<string>>>"


def build(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The written logs of all trees: those over ``leaves`` first, then those over the roots of the blocks below."""
    layers = []
    while not layers or not leaves.isEmpty():
        layers.append(publish(leaves.sparkSession, block_logs(leaves), f"{folder}/log-{len(layers)}"))
        size = F.shiftright(F.col("size") + BLOCK - 1, BLOCK_BITS)
        wide = layers[-1].where(F.col("size") > BLOCK)
        leaves = wide.select("tree", F.col("block").alias("place"), size.alias("size"), F.element_at("nodes", -1).alias("digest"))
    return layers


def roots(layers: list[DataFrame]) -> DataFrame:
    """The root of each tree, as ``tree`` and ``digest``."""
    found = [log.where(F.col("size") <= BLOCK).select("tree", F.element_at("nodes", -1).alias("digest")) for log in layers]
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def with_proofs(leaves: DataFrame, layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the columns of their tree in ``tops``, and the ``proof`` there continued down to the leaf."""
    above = None
    for number in reversed(range(len(layers))):
        log = layers[number]
        logs = log.where(F.col("size") <= BLOCK).join(tops, "tree")
        if above is not None:
            logs = logs.unionByName(log.where(F.col("size") > BLOCK).join(above, ["tree", "block"]))
        if number:
            first = F.shiftleft("block", BLOCK_BITS)
            own = logs.withColumn("place", F.explode(F.sequence(first, first + F.col("n_leaves") - 1)))
            own = own.withColumn("proof", F.concat(siblings(), "proof"))
            above = own.drop("block", "size", "n_leaves", "nodes").withColumnRenamed("place", "block")
    block = F.shiftright("place", BLOCK_BITS)
    joined = leaves.withColumn("block", block).join(logs.drop("size"), ["tree", "block"])
    return joined.withColumn("proof", F.concat(siblings(), "proof")).drop("block", "n_leaves", "nodes")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``proof``."""

    def up(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["before"])
        after = F.slice(step["siblings"], step["before"] + 1, F.lit(RUN))
        return parent(F.concat(before, F.array(node), after))

    return F.aggregate(proof, digest, up)


def proofs(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The manifest of ``documents``: per document its ``leaf``, ``subroot`` (of its source), ``root`` and ``proof``.

    ``documents`` has ``doc_id``, ``source`` and ``leaf``, and the columns ``keep`` that are passed on. Every row is a
    leaf, also where rows repeat; rows of equal id are ordered by digest. Documents without a source form a tree of
    their own, the first one. An empty table gives no rows.
    """
    folder = new_run_dir(documents.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # keeps the order of sources, and a missing one first
    rows = documents.select("doc_id", *keep, tree.alias("tree"), F.col("leaf").alias("digest"))
    leaves = placed(rows, ["doc_id", "digest"], f"{folder}/documents")
    layers = build(leaves, f"{folder}/documents")
    sources = roots(layers).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = placed(sources, ["source_tree"], f"{folder}/sources")
    upper = build(sources, f"{folder}/sources")
    root = roots(upper).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = with_proofs(sources, upper, root)
    tops = tops.select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    tops = publish(documents.sparkSession, tops, f"{folder}/subroots")
    proven = with_proofs(leaves, layers, tops)
    return proven.select("doc_id", *keep, F.col("digest").alias("leaf"), "subroot", "root", "proof")


def audit(documents: DataFrame, received_text: str = "received_text") -> DataFrame:
    """Check copies of ``documents`` against the manifest of the originals.

    ``received_text`` is the text of each document's copy; its other fields are taken as unchanged. A copy is
    ``verified`` when its own leaf and the original's proof give the original's root.
    """
    own = {name: F.col(name) for name in FIELDS}
    copy = own | {"text": F.col(received_text)}
    leaves = documents.select("doc_id", "source", leaf(*own.values()).alias("leaf"), leaf(*copy.values()).alias("received_leaf"))
    proven = proofs(leaves, ["received_leaf"])
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        parent(F.flatten("proof.siblings")).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
