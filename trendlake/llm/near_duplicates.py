"""Groups of documents whose texts are equal or nearly so.

A text is a weighted set: its runs of five words, each with the number of times
it occurs. DartMinHash sketches such sets: darts are thrown, by hashing, at the
region of every element, which is as wide as the element's weight, and each
coordinate of the signature keeps the dart that came earliest. Two sets agree in
a coordinate with a probability equal to their similarity, the sum of the
smaller weights over the sum of the larger ones.

Signatures are cut into bands. Texts that agree in a band are compared with the
text that agrees with most others there, which joins most groups with one
comparison for each text. Texts that agree in a band and are still in different
classes may only share a common passage. Two similar texts also share one of the
rarest elements of each, so only such pairs are compared. The comparison itself is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns, utf8_values, words_of
from trendlake.session import new_run_dir

RUN_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_SIZE = 25, 5  # texts of similarity 0.8 agree in a band with a probability over 0.9999

_COORDINATES = BANDS * BAND_SIZE
_DARTS = 8 * _COORDINATES  # expected for a text; enough for a dart in every coordinate, mostly
_KEPT_WORDS = 200_000
_COUNTERS = 1 << 18  # that estimate how many texts have an element
_WORTHWHILE = 0.02  # share of comparisons that must find links for another round with hubs
# Cumulative probabilities of 0, 1, 2, ... darts in a region of area 1: the Poisson distribution.
_DART_COUNTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def run_hashes(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the runs of words of a text, repeated ones included; a shorter text is one run."""
    words = words_of(text)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(RUN_WORDS, len(own))
    total = np.zeros(max(0, len(own) - size + 1) if size else 0, np.uint64)
    for i in range(size):
        total = mixed(total + own[i : len(own) - size + 1 + i])
    return np.sort(total)


def signature(runs: np.ndarray) -> np.ndarray:
    """DartMinHash of a sorted array of elements, each as often as its weight; not empty."""
    firsts = np.searchsorted(runs, runs)
    cells = mixed(runs + np.arange(len(runs), dtype=np.uint64) - firsts.astype(np.uint64))  # unit widths of each element
    levels = -(-_DARTS // len(cells))  # unit heights, by time of arrival
    while True:
        regions = mixed(np.add.outer(np.arange(levels, dtype=np.uint64) << np.uint64(40), cells)).ravel()
        counts = np.searchsorted(_DART_COUNTS, (regions >> np.uint64(11)) * 2.0**-53)
        region = np.repeat(np.arange(len(regions)), counts)
        nth = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
        darts = mixed(regions[region] + nth.astype(np.uint64) + np.uint64(1))
        times = region // len(cells) + (mixed(darts) >> np.uint64(11)) * 2.0**-53
        latest_first = np.argsort(-times)
        earliest = np.zeros(_COORDINATES, np.uint64)
        hit = np.zeros(_COORDINATES, bool)
        coordinates = (darts % np.uint64(_COORDINATES)).astype(np.intp)[latest_first]
        earliest[coordinates] = darts[latest_first]
        hit[coordinates] = True
        if hit.all():
            return earliest
        levels *= 2


def band_hashes(signed: np.ndarray) -> np.ndarray:
    """One hash per band of a signature."""
    parts, total = signed.reshape(BANDS, BAND_SIZE), np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_SIZE):
        total = mixed(total + parts[:, i])
    return total.view(np.int64)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays of elements, each as often as its weight."""
    (a, n), (b, m) = np.unique(one, return_counts=True), np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (len(one) + len(other) - shared)) if len(one) + len(other) else 1.0


def elements_of(runs: np.ndarray) -> np.ndarray:
    """The sorted runs of a text as a set: each repetition of a run is an element of its own."""
    nth = np.arange(len(runs)) - np.searchsorted(runs, runs)
    return mixed(runs.astype(np.uint64) + (nth.astype(np.uint64) << np.uint64(32)))


def rarest(elements: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """The elements of a text of which any similar one shares some, rarest first.

    A text of a similarity of ``least`` or more lacks so few of them that, with all elements in one order, the first shared one comes
    early. Any order is right. With common elements last, few other texts share the first ones.
    """
    order = np.lexsort((elements, counts[(elements % np.uint64(_COUNTERS)).astype(np.intp)]))
    return elements[order[: len(elements) - int(np.ceil(least * len(elements) - 1e-6)) + 1]]


def _sketcher():
    hashes = WordHashes()

    def batch(texts):
        runs = [run_hashes(value, hashes) for value in utf8_values(texts)]
        bands = [band_hashes(signature(own)) if len(own) else np.empty(0, np.int64) for own in runs]
        return [bands, [(own >> np.uint64(32)).astype(np.uint32).tobytes() for own in runs]]

    return batch


def _comparer():
    def batch(ones, others):
        pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return [[similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) for a, b in pairs]]

    return batch


def text_key(text: str = "text"):
    """What equal texts have in common; a missing text is like an empty one."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def _writer(spark: SparkSession) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a DataFrame as a named table of this run and reads it back."""
    folder = new_run_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return written


def document_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per document: its ``doc_id``, ``text_key``, ``class_id``, and whether it is the ``first`` of its class.

    Documents are in one class if their texts are equal, or linked by texts of a similarity of ``least`` or more.
    Words are compared without case and punctuation; texts without words are only like equal ones.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _classified(rows, least, _writer(documents.sparkSession)).select("doc_id", "text_key", "class_id", "first")


def _classified(rows: DataFrame, least: float, written) -> DataFrame:
    """``rows`` (``row_id``, ``text`` and others) with ``text_key``, ``class_id`` and ``first`` in place of ``text``."""
    fields = [T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("runs", T.BinaryType())]
    keyed = rows.withColumn("text_key", text_key())
    sketched = written(append_columns(keyed, ["text"], fields, _sketcher).drop("text"), "sketches")
    texts = sketched.groupBy("text_key").agg(F.min(F.struct("row_id", "bands")).alias("one"))
    texts = written(texts.select("text_key", F.col("one.row_id").alias("node"), "one.bands"), "texts")
    links = _links(texts, sketched.select(F.col("row_id").alias("node"), "runs"), least, written)
    labels = connected(links, written)
    classes = texts.select("text_key", "node").join(labels, "node", "left")
    classes = classes.select("text_key", F.coalesce("label", "node").alias("class_id"))
    return sketched.drop("bands", "runs").join(classes, "text_key").withColumn("first", F.col("row_id") == F.col("class_id"))


def _links(texts: DataFrame, runs: DataFrame, least: float, written) -> DataFrame:
    """Pairs (``node``, ``hub``) of similar texts.

    In every band that texts agree in, each is compared with the one that agrees with most others over all bands. Texts
    without a link are then compared with another one of their bands, chosen at random but more likely if it agrees with
    many, and so on while that finds links. At last come all pairs that no links connect yet and that can be similar.
    """
    banded = texts.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    together = written(banded.join(shared, "band"), "together")
    support = written(together.groupBy("node").agg(F.sum("n").alias("support")), "support")
    members = written(together.select("band", "node").join(support, "node"), "members")
    runs = written(runs.join(support.select("node"), "node", "left_semi"), "runs")
    hub_runs = runs.select(F.col("node").alias("hub"), F.col("runs").alias("hub_runs"))

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(runs, "node").join(hub_runs, "hub")
        compared = append_columns(both, ["runs", "hub_runs"], [T.StructField("similarity", T.DoubleType())], _comparer)
        return compared.where(F.col("similarity") >= least).select("node", "hub")

    open_members, found, tested = members, None, None
    for number in range(1, 1_000_000):
        chance = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(1_000)) if number > 1 else F.lit(1)
        best = members.groupBy("band").agg(F.max(F.struct(F.col("support") * chance, "node")).alias("best"))
        hubs = best.select("band", F.col("best.node").alias("hub"))
        pairs = written(open_members.join(hubs, "band").where("node != hub").select("node", "hub").distinct(), f"pairs-{number}")
        links = written(similar(pairs), f"links-{number}")
        found = links if found is None else found.union(links)
        tested = pairs if tested is None else tested.union(pairs)
        if links.count() <= _WORTHWHILE * pairs.count():
            break
        linked = links.select("node").union(links.select("hub")).distinct()
        open_members = written(open_members.join(linked, "node", "left_anti"), f"open-{number}")
    labels = connected(found, lambda df, name: written(df, f"hub-{name}"))
    labelled = members.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    mixed_bands = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    undecided = written(labelled.join(mixed_bands, "band", "left_semi").select("node", "label").distinct(), "undecided")
    rest = written(_unconnected(runs.join(undecided, "node"), tested, least), "pairs-rest")
    return found.union(written(similar(rest), "links-rest"))


def element_counts(texts: DataFrame) -> np.ndarray:
    """How many elements of all ``texts`` (``runs``) fall to each of a fixed number of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for value in batch.column("runs"):
                elements = elements_of(np.frombuffer(value.as_buffer(), np.uint32))
                np.add.at(total, (elements % np.uint64(_COUNTERS)).astype(np.intp), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    table = texts.select("runs").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


def _unconnected(texts: DataFrame, tested: DataFrame, least: float) -> DataFrame:
    """The pairs (``node``, ``hub``) of ``texts`` (``node``, ``label``, ``runs``) with different labels that can be similar.

    Pairs in ``tested`` are left out. From the first element that two similar texts share on, both must have as many as texts of
    their sizes share. Labels are paired first, by what their members could share at best, so pairs within a large class
    are never made.
    """
    counts = element_counts(texts)

    def finder():
        def batch(runs):
            sets = [elements_of(np.frombuffer(value, np.uint32)) for value in runs.to_pylist()]
            return [[rarest(own, counts, least).view(np.int64) for own in sets], [len(own) for own in sets]]

        return batch

    fields = [T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("size", T.LongType())]
    rare = append_columns(texts, ["runs"], fields, finder).select("node", "label", "size", F.posexplode("rare").alias("at", "element"))
    half = F.col("size") * (least / (1 + least))  # what a text of this size adds to the elements that two similar ones share
    rare = rare.select("element", "label", "node", half.alias("half"), (F.col("size") - F.col("at") - half + 1e-6).alias("room"))
    shared = rare.groupBy("element").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rare = rare.join(shared.select("element"), "element")
    kinds = rare.groupBy("element", "label").agg(F.min("half").alias("least_half"), F.max("room").alias("most_room"))
    others = kinds.toDF("element", "other", "other_half", "other_room")
    pairs = kinds.join(others, "element").where("label < other AND most_room >= other_half AND other_room >= least_half")
    pairs = pairs.join(rare, ["element", "label"]).where("room >= other_half AND other_room >= half")
    pairs = pairs.select("element", "other", "node", "half", "room")
    others = rare.toDF("element", "other", "hub", "hub_half", "hub_room")
    pairs = pairs.join(others, ["element", "other"]).where("room >= hub_half AND hub_room >= half")
    ends = [F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")]
    known = tested.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub"))
    return pairs.select(*ends).distinct().join(known, ["node", "hub"], "left_anti")


def connected(links: DataFrame, written) -> DataFrame:
    """For each ``node`` of the links (``node``, ``hub``), a ``label``: the smallest node it is connected with.

    Every node takes the smallest label of its neighbours, and then that label's own label, until nothing changes.
    """
    edges = written(links.union(links.select("hub", "node")).distinct(), "edges").toDF("node", "next")
    labels = written(edges.groupBy("node").agg(F.least("node", F.min("next")).alias("label")), "labels-0")
    for number in range(1, 1_000_000):
        near = edges.join(labels.toDF("next", "near"), "next").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jumped = lower.join(labels.toDF("via", "further"), "via").select("node", "old", F.least("via", "further").alias("label"))
        changed = written(jumped, f"labels-{number}")
        labels = changed.select("node", "label")
        if changed.where("label != old").isEmpty():
            return labels
    return labels


def one_per_class(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one row of each class of equal and nearly equal texts, with its own columns."""
    written = _writer(documents.sparkSession)
    rows = written(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")), "rows")
    classified = _classified(rows.select("row_id", F.col("document")[text].alias("text")), LEAST_SIMILARITY, written)
    others = written(classified.where("NOT first").select("row_id"), "others")
    return rows.join(others, "row_id", "left_anti").select("document.*")
