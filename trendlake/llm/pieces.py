"""SentencePiece encoding and decoding, also of texts too long for one task.

Short texts go through the ``sentencepiece`` library. A long text is cut into
chunks at fixed places, wherever they fall. Which pieces may follow each other
is known for every two pieces, so each chunk yields, on its own, a matrix from
the states at its start to the states at its end: 0 where a valid sequence
of pieces leads from one to the other, minus infinity elsewhere. The matrices of
a text are combined in the max-plus algebra, which leaves one state at each
boundary, and every chunk is then traced back on its own. The result is the same
as the library's for the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns
from trendlake.session import new_run_dir

CHUNK_CHARS = 65_536
SPACE = "▁"  # stands for a space inside pieces

_WORD = re.compile(" *[^ ]+| +")
_KEPT_WORDS, _KEPT_CHARS = 500_000, 64  # what a task remembers of words it has encoded

State = tuple[int, int]  # start and end of the piece that holds the last character before a boundary, relative to it


class ChunkEncoder:
    """Encodes parts of a text with a byte-pair model whose pieces hold the space mark only at their start."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        own = (i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)))
        self.ids = {self.library.id_to_piece(i): i for i in own}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self._follows: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours are merged first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            pairs = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            known = [pair for pair in pairs if pair[0] is not None]
            if not known:
                return parts
            i = -max(known)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, piece: str, following: str) -> bool:
        """True if the two pieces may stand next to each other."""
        key = piece, following
        if key not in self._follows:
            if len(self._follows) > 1_000_000:
                self._follows.clear()
            self._follows[key] = self.merge(piece + following) == [piece, following]
        return self._follows[key]

    def pieces_at(self, text: str, start: int) -> Iterator[int]:
        """Ends of the pieces that may start at a place; a character without a piece is one of its own."""
        yield start + 1
        for end in range(start + 2, min(len(text), start + self.longest) + 1):
            if text[start:end] in self.ids:
                yield end

    def reach(self, text: str, start: int, end: int, stop: int) -> dict[int, int]:
        """Valid sequences that go on from the piece ``text[start:end]``: for each place where a piece ends, its start.

        Only pieces that start before ``stop`` are followed. ``start`` equal to ``end`` means that nothing precedes.
        """
        starts = {end: start}
        for at in range(end, stop):
            if at in starts:
                last = text[starts[at] : at]
                for to in self.pieces_at(text, at):
                    if to not in starts and (not last or self.follows(last, text[at:to])):
                        starts[to] = at
        return starts

    def states(self, text: str, boundary: int) -> list[State]:
        """All pieces that might hold the last character before a boundary."""
        spans = ((start, end) for start in range(max(0, boundary - self.longest), boundary) for end in self.pieces_at(text, start))
        return [(start - boundary, end - boundary) for start, end in spans if end >= boundary]

    def cuts(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """First and last place from ``start`` to ``stop`` where a space follows another character: no piece spans it."""
        first = next((i for i in range(max(1, start), stop + 1) if text[i : i + 1] == SPACE != text[i - 1]), None)
        if first is None:
            return None
        return first, next(i for i in range(stop, first - 1, -1) if text[i : i + 1] == SPACE != text[i - 1])

    def transfers(self, text: str, start: int, stop: int) -> list[tuple[State, State]]:
        """The finite entries of a chunk's matrix: states at ``start`` from which each state at ``stop`` can be reached.

        ``text`` holds the chunk from ``start`` to ``stop`` and the characters around it.
        """
        entries = self.states(text, start) if start else [(0, 0)]
        inside = self.cuts(text, start + self.longest, stop - 1)
        if inside:
            into = [entry for entry in entries if inside[0] in self.reach(text, start + entry[0], start + entry[1], inside[0])]
            tail = self.reach(text, inside[1], inside[1], stop)
            return [(entry, exit_) for entry in into for exit_ in self._exits(tail, stop)]
        return [
            (entry, exit_)
            for entry in entries
            for exit_ in self._exits(self.reach(text, start + entry[0], start + entry[1], stop), stop)
        ]

    @staticmethod
    def _exits(starts: dict[int, int], stop: int) -> list[State]:
        return [(start - stop, end - stop) for end, start in starts.items() if end >= stop and (start < stop)]

    def trace(self, text: str, start: int, stop: int, entry: State, exit_: State) -> list[int]:
        """Ids of the pieces after the one of ``entry`` up to and with the one of ``exit_``."""
        inside = self.cuts(text, start + self.longest, stop - 1)
        begin, end = start + entry[1], stop + exit_[1]
        if not inside:
            return self._back(text, self.reach(text, start + entry[0], begin, stop), begin, end)
        first, last = inside
        head = self._back(text, self.reach(text, start + entry[0], begin, first), begin, first)
        middle = self.library.encode(text[first + 1 : last].replace(SPACE, " ")) if last > first else []
        return head + middle + self._back(text, self.reach(text, last, last, stop), last, end)

    def _back(self, text: str, starts: dict[int, int], begin: int, end: int) -> list[int]:
        spans = []
        while end > begin:
            spans.append(text[starts[end] : end])
            end = starts[end]
        return [i for piece in reversed(spans) for i in self.piece_ids(piece)]

    def piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]


def boundary_states(matrices: list[list[tuple[State, State]]]) -> list[State]:
    """The state at each boundary of a text, its start and end included, given its chunks' matrices in order."""
    reached = [{(0, 0)}]
    for matrix in matrices:
        reached.append({exit_ for entry, exit_ in matrix if entry in reached[-1]})
    state = next(state for state in reached[-1] if state[1] == 0)
    path = [state]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        state = next(entry for entry, exit_ in matrix if exit_ == state and entry in before)
        path.append(state)
    return path[::-1]


_IDS = T.ArrayType(T.IntegerType())
_STATES = T.ArrayType(T.ArrayType(T.IntegerType()))


def encode(
    documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """One row per document with its ``doc_id`` and the ``ids`` of its pieces, the same as the library gives.

    ``model`` is the content of a SentencePiece byte-pair model file. Texts of up to ``chunk_chars`` characters
    are encoded where they are read; longer ones are spread over the tasks in chunks. A missing or empty text
    has no pieces. Characters that the model doesn't know become the pieces of their UTF-8 bytes.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = append_columns(rows.where(~is_long), ["text"], [T.StructField("ids", _IDS)], partial(_whole_encoder, model))
    return short.select("doc_id", "ids").unionByName(_encode_long(rows.where(is_long), model, chunk_chars))


class _Words(dict):
    """Piece ids of words with the spaces before them, as 32-bit integers; no piece spans two words."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> bytes:
        # The library puts one space before a text, but not before an empty one.
        found = self.library.encode(word[1:]) if word != " " else [self.library.piece_to_id(SPACE)]
        ids = array("i", found).tobytes()
        if len(self) >= _KEPT_WORDS:
            self.clear()
        if len(word) <= _KEPT_CHARS:
            self[word] = ids
        return ids


def _whole_encoder(model: bytes):
    words = _Words(model)

    def encoded(text: str | None) -> bytes:
        return b"".join(map(words.__getitem__, _WORD.findall(" " + text.replace(SPACE, " ")))) if text else b""

    def batch(texts):
        ids = [encoded(text) for text in texts.to_pylist()]
        ends = np.cumsum([0, *(len(own) // 4 for own in ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return batch


def _encode_long(rows: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    chunks = rows.mapInArrow(
        partial(_chunks, model, chunk_chars), "row_id bigint, doc_id string, chunk_no int, text string, start int, stop int"
    )
    folder = f"{new_run_dir(rows.sparkSession, 'text-chunks')}/chunks"
    chunks.repartition("row_id", "chunk_no").write.parquet(folder)
    chunks = rows.sparkSession.read.parquet(folder)
    matrices = append_columns(chunks, ["text", "start", "stop"], [T.StructField("matrix", _STATES)], partial(_matrices, model))
    texts = matrices.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("chunk_no", "matrix"))).alias("chunks"))
    texts = texts.select("row_id", F.col("chunks.matrix").alias("matrices"))
    paths = append_columns(texts, ["matrices"], [T.StructField("path", _STATES)], _paths)
    states = paths.select("row_id", F.posexplode("path").alias("chunk_no", "states"))
    traced = append_columns(
        chunks.join(states, ["row_id", "chunk_no"]),
        ["text", "start", "stop", "states"],
        [T.StructField("ids", _IDS)],
        partial(_tracer, model),
    )
    joined = traced.groupBy("row_id", "doc_id").agg(F.array_sort(F.collect_list(F.struct("chunk_no", "ids"))).alias("parts"))
    return joined.select(F.col("doc_id").cast(rows.schema["doc_id"].dataType).alias("doc_id"), F.flatten("parts.ids").alias("ids"))


def _chunks(model: bytes, chunk_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of long texts, each with as many characters around it as the longest piece has."""
    margin = ChunkEncoder(model).longest
    names = ["row_id", "doc_id", "chunk_no", "text", "start", "stop"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
    for batch in batches:
        doc_ids = batch.column("doc_id").cast(pa.string())
        for i in range(batch.num_rows):
            text = SPACE + batch.column("text")[i].as_py().replace(" ", SPACE)
            for number, start in enumerate(range(0, len(text), chunk_chars)):
                low, stop = max(0, start - margin), min(len(text), start + chunk_chars)
                row = (batch.column("row_id")[i].as_py(), doc_ids[i].as_py(), number, text[low : stop + margin], start - low, stop - low)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)


def _matrices(model: bytes):
    encoder = ChunkEncoder(model)

    def batch(*columns):
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return [[[[*entry, *exit_] for entry, exit_ in encoder.transfers(*row)] for row in rows]]

    return batch


def _paths():
    def path(matrices):
        states = boundary_states([[((a, b), (c, d)) for a, b, c, d in matrix] for matrix in matrices])
        return [[*entry, *exit_] for entry, exit_ in zip(states, states[1:], strict=False)]

    return lambda texts: [[path(matrices) for matrices in texts.to_pylist()]]


def _tracer(model: bytes):
    encoder = ChunkEncoder(model)

    def batch(*columns):
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return [[encoder.trace(text, start, stop, (a, b), (c, d)) for text, start, stop, (a, b, c, d) in rows]]

    return batch


def with_decoded(encoded: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its piece ids stand for; no ids give an empty text.

    Decoding restores an encoded text exactly, but for the character U+2581, which becomes a space.
    """
    return append_columns(encoded, [ids], [T.StructField(decoded, T.StringType())], partial(_decoder, model))


def _decoder(model: bytes):
    encoder = ChunkEncoder(model)
    pieces = [b""] * encoder.library.get_piece_size()  # control pieces have no text
    pieces[encoder.library.unk_id()] = encoder.library.decode([encoder.library.unk_id()]).encode()
    for piece, i in encoder.ids.items():
        pieces[i] = piece.replace(SPACE, " ").encode()
    for byte, i in enumerate(encoder.bytes):
        pieces[i] = bytes([byte])

    def batch(column):
        values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        spans = zip(ends, ends[1:], strict=False)
        texts = (b"".join(map(pieces.__getitem__, values[start:end].tolist())) for start, end in spans)
        return [[text.decode(errors="replace").removeprefix(" ") for text in texts]]

    return batch
