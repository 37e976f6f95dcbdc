"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words. All windows are
searched at once, in the way of Wu and Manber: a table tells from the last two
words of a position how many words can be skipped without missing a window;
where nothing can be skipped, the same two words select a bucket of windows,
narrowed by their first two words, and a direct comparison confirms them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns, utf8_values, words_of

WINDOW_WORDS = 10
BLOCK_CHARS = 4_000_000

_HITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ITEMS = T.ArrayType(T.StringType())


class WindowSearch:
    """Shift and bucket tables over windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), length - end)
            bucket = self.buckets.setdefault(window[-self.block :], {})
            bucket.setdefault(window[: self.block], []).append((window, items))

    def find(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Start position and items of every window that occurs in ``words``."""
        shifts, skip, block, length = self.shifts, self.skip, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            last = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            shift = shifts.get(last, skip)
            if shift:
                end += shift
                continue
            start = end - length
            for window, items in self.buckets[last].get(tuple(words[start : start + block]), ()):
                if window == tuple(words[start:end]):
                    yield start, items
            end += 1


def window_searches(items: Iterable[tuple[str, bytes]], length: int) -> list[WindowSearch]:
    """One search per window length: ``length``, and the lengths of shorter items, each a window of its own."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(length, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, {}).setdefault(tuple(words[start : start + size]), set()).add(item)
    return [WindowSearch(size, windows) for size, windows in by_length.items()]


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open ranges as their disjoint union, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` with what they share with the ``benchmark`` table (``item_id``, ``text``).

    Adds ``n_words``; ``hits``, the disjoint word ranges (``start``, ``end`` exclusive)
    covered by windows; and ``items``, the ids of items with a window in the document,
    sorted as text. Documents aren't shuffled. The benchmark is sent to the tasks in
    blocks of about ``block_chars`` characters, one pass over the documents for each.

    A missing or empty text has no words and no hits; an item without words is never
    found; items of equal id count as one; an item without an id counts as ``''``.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text"))
    items = items.where(F.length("text") > 0)
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    found = documents.withColumns({"hits": F.lit(None).cast(_HITS), "items": F.lit(None).cast(_ITEMS)})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = [(row.item, row.text.encode()) for row in part.collect()]
        found = _search_block(found, rows, text, window_words)
    return found


def _search_block(documents: DataFrame, items: list[tuple[str, bytes]], text: str, window_words: int) -> DataFrame:
    def search():
        searches = window_searches(items, window_words)

        def batch(texts, hits, found):
            n_words, ranges, names = [], [], []
            for value, old_hits, old_names in zip(utf8_values(texts), hits.to_pylist(), found.to_pylist(), strict=True):
                words = words_of(value)
                spans = [(hit["start"], hit["end"]) for hit in old_hits or ()]
                ids = set(old_names or ())
                for one in searches:
                    for start, owners in one.find(words):
                        spans.append((start, start + one.length))
                        ids |= owners
                n_words.append(len(words))
                ranges.append([{"start": start, "end": end} for start, end in merged(spans)])
                names.append(sorted(ids))
            return [n_words, ranges, names]

        return batch

    fields = [T.StructField("n_words", T.LongType()), T.StructField("hits", _HITS), T.StructField("items", _ITEMS)]
    return append_columns(documents, [text, "hits", "items"], fields, search)


def hit_words(hits: str = "hits") -> Column:
    """Number of words inside the ranges of ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    whole = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"), text)
    return with_benchmark_hits(whole, benchmark, text).where(F.size("hits") == 0).select("document.*")
