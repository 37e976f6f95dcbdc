"""Scoring texts with a masked language model: how well each word is foretold by the words on both sides.

A small network sees the two words before and the two after a masked word. It
predicts the word by walking down a binary tree: at every node the surroundings
decide how likely each side is. A hash of a word names its leaf, and the tree grows with
the vocabulary. The few words that share a leaf are told apart by their own counts
in the corpus. One more word per leaf is kept for words never seen, so the
probabilities of all words sum to 1. A text's pseudo-likelihood is the product of these over its words.

Every task trains the network, in numpy, on the texts it holds. The weights are
averaged by Spark, so training covers all texts and only one network reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns, words_by_slices, words_in_a_row
from trendlake.session import new_run_dir

LISTED_WORDS = 50_000  # frequent words whose counts every task holds; those of all others are joined in
SIDES = (-2, -1, 1, 2)
WIDTH = 16

_TOP_LEVELS = 7  # levels of the tree whose nodes are few enough to compute for every word
_STEP_WORDS = 2_048
_PIECE_ROWS = 64
_GROUP_WORDS = 65_536
_COUNTED_BYTES = 2**26  # words a task holds before it counts them


@dataclass(frozen=True)
class Vocabulary:
    """The listed words with the logarithms of their counts, and for each leaf that of its words' total count plus 1."""

    words: list[bytes]
    log_counts: np.ndarray
    log_totals: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.log_totals)


@dataclass(frozen=True)
class Network:
    """Vectors of the tree's inner nodes, then of each leaf and of a text's edge as surroundings, then of the sides."""

    vectors: np.ndarray
    leaves: int  # a power of two

    @staticmethod
    def initial(leaves: int) -> Network:
        vectors = np.random.default_rng(1).normal(0, 0.3, (2 * leaves + 1 + len(SIDES), WIDTH + 1))
        vectors[:leaves] = 0
        vectors[-len(SIDES) :] *= 3
        return Network(vectors.astype(np.float32), leaves)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """What the network makes of the leaves around each word, with a constant 1."""
        return _hidden(self.vectors.take(self.leaves + around, 0), self.vectors[-len(SIDES) :])

    def log_probabilities(self, leaves: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each leaf in its surroundings."""
        nodes, turns = paths(leaves, self.leaves)
        low_vectors = self.vectors.take(nodes[_TOP_LEVELS:], 0)
        odds = _node_odds(self.vectors[: 2**_TOP_LEVELS], _top_cells(nodes), low_vectors, self.hidden(around)) * turns
        return -np.log((1 + np.exp(-np.clip(odds, -30, 30))).prod(0, dtype=float))


def paths(leaves: np.ndarray, all_leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """For each level of the tree, the node there on the way to each leaf, and the turn taken at it: 1 or -1."""
    up = np.arange(all_leaves.bit_length() - 1, 0, -1, dtype=np.int32)[:, None]
    places = (leaves + all_leaves).astype(np.int32)
    return places >> up, ((places >> (up - 1) & 1) * 2 - 1).astype(np.float32)


def _hidden(around: np.ndarray, sides: np.ndarray) -> np.ndarray:
    hidden = np.tanh(np.einsum("snk,sk->nk", around, sides))
    hidden[:, WIDTH] = 1
    return hidden


def _node_odds(top_vectors: np.ndarray, top_cells: np.ndarray, low_vectors: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """For each level of the tree, the log odds of a turn of 1 at that node of each word's path."""
    top = _product(hidden, top_vectors.T).ravel().take(top_cells)
    return np.concatenate([top, np.einsum("dnk,nk->dn", low_vectors, hidden)])


def _product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix`` in pieces too small for numpy to start threads, which would only compete with other tasks."""
    if len(rows) % _PIECE_ROWS:
        return rows @ matrix
    return (rows.reshape(-1, _PIECE_ROWS, rows.shape[1]) @ matrix).reshape(len(rows), -1)


def _top_cells(nodes: np.ndarray) -> np.ndarray:
    """Where each path's top nodes stand in a flat table of a row per word and a column per top node."""
    return nodes[:_TOP_LEVELS] + np.arange(0, nodes.shape[1] * 2**_TOP_LEVELS, 2**_TOP_LEVELS)


def in_a_row(leaves: np.ndarray, sizes: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of the words of texts of these ``sizes``, with ``edge`` between and around texts, and the words' places."""
    gap = max(SIDES)
    places = np.arange(len(leaves)) + np.repeat(np.arange(1, len(sizes) + 1) * gap, sizes)
    row = np.full(len(leaves) + (len(sizes) + 1) * gap, edge, np.int32)
    row[places] = leaves
    return row, places


def surroundings(row: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each side of the words at ``places``, what stands there."""
    return np.stack([row.take(places + side) for side in SIDES])


class Trainer:
    """Trains a network step by step, each weight at a pace set by its past changes."""

    def __init__(self, leaves: int) -> None:
        self.network = Network.initial(leaves)
        self.past = np.full_like(self.network.vectors, 1e-6)
        self.foretold = np.zeros(leaves, np.int64)  # how many words of each leaf were foretold
        self.seen = np.zeros(leaves + 1, np.int64)  # how often each leaf, or an edge, stood beside one

    def uses(self) -> np.ndarray:
        """How many words each vector has learnt from."""
        levels = [self.foretold]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).sum(1))
        return np.concatenate([[0], *levels[:0:-1], self.seen, np.repeat(levels[-1], len(SIDES))])

    def learn(self, row: np.ndarray, places: np.ndarray) -> None:
        """Learn from the words at ``places`` of texts laid out by ``in_a_row``."""
        self.foretold += np.bincount(row.take(places), minlength=len(self.foretold))
        self.seen += np.bincount(surroundings(row, places).ravel(), minlength=len(self.seen))
        for start in range(0, len(places), _STEP_WORDS):
            own = places[start : start + _STEP_WORDS]
            first = own[0] + min(SIDES)
            self._step(row[first : own[-1] + max(SIDES) + 1], own - first)

    def _step(self, row: np.ndarray, places: np.ndarray) -> None:
        network, n, edge = self.network, len(places), len(row)
        nodes, turns = paths(row.take(places), network.leaves)
        used, at = _different(np.concatenate([network.leaves + row, nodes[_TOP_LEVELS:].ravel()]), len(self.past))
        top_vectors, vectors, sides = network.vectors[: 2**_TOP_LEVELS], network.vectors.take(used, 0), network.vectors[-len(SIDES) :]
        around, low_vectors = vectors.take(surroundings(at, places), 0), vectors.take(at[edge:].reshape(-1, n), 0)
        hidden, top_cells = _hidden(around, sides), _top_cells(nodes)
        error = -turns / (1 + np.exp(np.clip(_node_odds(top_vectors, top_cells, low_vectors, hidden) * turns, -30, 30)))
        top = np.zeros((n, 2**_TOP_LEVELS), np.float32)
        top.ravel()[top_cells] = error[:_TOP_LEVELS]
        back = _product(top, top_vectors) + np.einsum("dn,dnk->nk", error[_TOP_LEVELS:], low_vectors)
        back *= 1 - hidden**2  # 0 for the constant

        # A leaf in the row learns from the words on its sides, a low node from the words whose paths cross it.
        beside = np.zeros((WIDTH + 1, edge))
        beside[:, places] = back.T
        reach = np.zeros((WIDTH + 1, 2 * max(SIDES) + 1))
        reach[:, np.add(SIDES, max(SIDES))] = sides.T
        low_error, changes, sums = error[_TOP_LEVELS:].astype(float), np.empty(len(at)), np.empty((WIDTH + 1, len(used)), np.float32)
        for cell, of_word in enumerate(hidden.T.astype(float, order="C")):
            changes[:edge] = np.convolve(beside[cell], reach[cell], "same")
            np.multiply(low_error, of_word, out=changes[edge:].reshape(-1, n))
            sums[cell] = np.bincount(at, changes, len(used))
        side_changes = np.einsum("nk,snk->sk", back, around)
        self._move(slice(2**_TOP_LEVELS), top_vectors, _summed_products(top, hidden) / n)
        self._move(slice(len(self.past) - len(SIDES), None), sides, side_changes / n)
        self._move(used, vectors, sums.T.copy() / n)

    def _move(self, places: np.ndarray | slice, vectors: np.ndarray, change: np.ndarray) -> None:
        past = (self.past[places] if isinstance(places, slice) else self.past.take(places, 0)) + change * change
        self.past[places] = past
        self.network.vectors[places] = vectors - 0.1 * change / np.sqrt(past)


def _different(places: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The different places, all before ``end``, and the position of each place among them."""
    there = np.zeros(end, bool)
    there[places] = True
    used = np.flatnonzero(there)
    position = np.empty(end, np.int64)
    position[used] = np.arange(len(used))
    return used, position.take(places)


def _summed_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``one.T @ other``, in the same small pieces."""
    if len(one) % _PIECE_ROWS:
        return one.T @ other
    pieces = (part.reshape(-1, _PIECE_ROWS, part.shape[1]) for part in (one, other))
    return np.matmul(next(pieces).transpose(0, 2, 1), next(pieces)).sum(0)


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every ``word`` of the whole corpus with its count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []
        for batch in batches:
            for words, _ in words_by_slices(batch.column(0)):
                held.append(words)
                if sum(own.nbytes for own in held) > _COUNTED_BYTES:
                    yield _counted(held)
                    held = []
        yield _counted(held)

    return documents.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(words: list[pa.Array]) -> pa.RecordBatch:
    values, counts = pc.value_counts(pa.chunked_array(words, pa.large_binary())).flatten()
    return pa.RecordBatch.from_arrays([values.cast(pa.binary()), counts], names=["word", "n"])


def leaves_for(different_words: int) -> int:
    """How many leaves the tree has: about 8 times the square root of the number of different words.

    Most different words of a corpus are rare, so frequent ones seldom share a leaf, while the
    network stays small enough for every task: 40 MB for a billion different words.
    """
    return 2 ** max(_TOP_LEVELS, round(log2(max(different_words, 1)) / 2) + 3)


def vocabulary(counts: DataFrame, listed_words: int = LISTED_WORDS) -> Vocabulary:
    """What the tasks know of the corpus's words: the most frequent ones, ties in order of the word, and all leaves.

    ``counts`` is read three times: write it first.
    """
    leaves = leaves_for(counts.count())
    listed = counts.orderBy(F.desc("n"), "word").limit(listed_words).collect()
    totals = np.ones(leaves)
    for row in counts.groupBy((F.crc32("word") % leaves).alias("leaf")).agg(F.sum("n").alias("n")).collect():
        totals[row.leaf] += row.n
    return Vocabulary([bytes(row.word) for row in listed], np.log([float(row.n) for row in listed]), np.log(totals))


class _Listed:
    """Finds the positions of listed words, and the leaves of all words."""

    def __init__(self, known: Vocabulary) -> None:
        self.words = pa.array(known.words, pa.large_binary())
        self.leaves = known.leaves
        self.own_leaves = np.array([crc32(word) % known.leaves for word in known.words] or [0], np.int32)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The position of each word, -1 for one that isn't listed, and its leaf."""
        positions = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        leaves, rare = self.own_leaves.take(positions), np.flatnonzero(positions < 0)
        leaves[rare] = np.fromiter(map(crc32, words.take(pa.array(rare)).to_pylist()), np.int64, len(rare)) % self.leaves
        return positions, leaves


def _groups(texts: pa.Array, index: _Listed) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The leaves of the texts' words and how many each text has, in groups of whole texts that end at ``_GROUP_WORDS`` words."""
    leaves, sizes = np.empty(0, np.int32), np.empty(0, np.int64)
    for words, own_sizes in words_by_slices(texts):
        leaves, sizes = np.append(leaves, index.look_up(words)[1]), np.append(sizes, own_sizes)
        while len(leaves) >= _GROUP_WORDS:
            ends = np.cumsum(sizes)
            last = np.searchsorted(ends, _GROUP_WORDS)
            yield leaves[: ends[last]], sizes[: last + 1]
            leaves, sizes = leaves[ends[last] :], sizes[last + 1 :]
    yield leaves, sizes


def train(documents: DataFrame, known: Vocabulary, text: str = "text") -> Network:
    """Train the network on the whole corpus: once in every task, then averaged.

    A vector counts as often as the task's words have used it, and a task returns only those it has used.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, trainer = _Listed(known), Trainer(known.leaves)
        for batch in batches:
            for leaves, sizes in _groups(batch.column(0), index):
                trainer.learn(*in_a_row(leaves, sizes, known.leaves))
        uses = trainer.uses()
        used = np.flatnonzero(uses)
        columns = [pa.array(used), pa.array(uses[used]), *map(pa.array, trainer.network.vectors[used].T.copy())]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "uses", *cells])

    cells = [f"w{i}" for i in range(WIDTH + 1)]
    schema = ", ".join(["place bigint", "uses bigint", *(f"{cell} float" for cell in cells)])
    means = [(F.sum(F.col(cell) * F.col("uses")) / F.sum("uses")).cast("float").alias(cell) for cell in cells]
    averages = documents.select(text).mapInArrow(learn, schema).groupBy("place").agg(*means).toArrow()
    network = Network.initial(known.leaves)
    network.vectors[averages["place"].to_numpy()] = np.stack([averages[cell].to_numpy() for cell in cells], 1)
    return network


def with_likelihood(
    documents: DataFrame, counts: DataFrame, known: Vocabulary, network: Network, text: str = "text"
) -> DataFrame:
    """The other columns of ``documents`` with ``n_words``, ``log_likelihood`` (the sum over all words of the logarithm
    of each one's probability, given its surroundings) and ``score``, its mean. A text without words has 0 and no score.

    Words that aren't listed are joined with ``counts`` by word. None of them is frequent, so no key of that join is hot.
    The texts are scored when this is called, into a table below the checkpoint folder.
    """
    spark = documents.sparkSession
    made = ("n_words", "log_likelihood", "score")
    others = [F.col(f"`{name}`") for name in documents.columns if name.lower() not in (text.lower(), *made)]
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("listed", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.BinaryType())),
    ]
    whole = documents.select(F.struct(*others).alias("document"), F.col(text).alias("text"))
    scored = append_columns(whole, ["text"], fields, partial(_scorer, known, network)).drop("text")
    folder = f"{new_run_dir(spark, 'word-scores')}/texts"
    scored.withColumn("row_no", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    repeated = counts.where("n > 1")  # the logarithm of 1 is 0
    rare = scored.select("row_no", F.explode("rare").alias("word")).join(repeated, "word")
    rest = rare.groupBy("row_no").agg(F.sum(F.log("n")).alias("rest"))
    total = F.col("listed") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row_no", "left").select(
        "document.*", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("score")
    )


def _scorer(known: Vocabulary, network: Network):
    index = _Listed(known)
    log_counts = np.append(known.log_counts, 0.0)

    def batch(texts):
        words, sizes = words_in_a_row(texts)
        positions, leaves = index.look_up(words)
        row, places = in_a_row(leaves, sizes, known.leaves)
        logs = log_counts.take(positions) - known.log_totals.take(leaves)
        for start in range(0, len(leaves), _STEP_WORDS):
            part = slice(start, start + _STEP_WORDS)
            logs[part] += network.log_probabilities(leaves[part], surroundings(row, places[part]))
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        rare = np.flatnonzero(positions < 0)
        ends = np.cumsum(np.bincount(text_of.take(rare), minlength=len(sizes)))
        rare_words = pa.LargeListArray.from_arrays(np.append(0, ends), words.take(pa.array(rare)))
        return [pa.array(sizes), pa.array(np.bincount(text_of, logs, len(sizes))), rare_words]

    return batch
