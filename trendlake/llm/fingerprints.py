"""Fingerprints of documents from closed syncmers.

A text's words are hashed. Of every run of ``RUN_WORDS`` words, the smallest of
the hashes of its inner pairs of words is sought; the run is an anchor if that
is its first or its last pair. Whether a run is an anchor depends on the run
alone, so texts that share a passage share its anchors, wherever it stands.
Two texts are alike as far as their anchors match in the same order. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 4
LONGEST_WORD = 24

_PIECE = rf"(?<!\S)\S{{1,{LONGEST_WORD}}}+(?!\S)|\S"


def word_hashes(text: Column) -> Column:
    """Hashes of the pieces between white space, in order; of longer pieces, those of their characters.

    So an edit stays local also in text without white space, such as Chinese or encoded data.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))
    return F.transform(pieces, lambda piece: F.xxhash64(piece))


def pair_hashes(words: Column) -> Column:
    """Hashes of all two words that follow each other; the last word is paired with nothing."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def anchors(pairs: Column, words: Column) -> Column:
    """For each word, the hash of the run that starts there if that run is an anchor, else null."""

    def anchor(pair: Column, i: Column) -> Column:
        last = F.get(pairs, i + 2)
        at_edge = F.least(pair, last) <= F.get(pairs, i + 1)
        return F.when(F.get(words, i + RUN_WORDS - 1).isNotNull() & at_edge, F.xxhash64(pair, last))

    return F.transform(pairs, anchor)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column) -> Column:
    """32-bit hashes of all anchors of a text, in the order in which they stand there.

    A text without anchors, such as one of fewer than ``RUN_WORDS`` words, has the hash of all its
    words instead; a missing text is like an empty one. So equal texts have equal sketches.
    """

    def found(words: Column) -> Column:
        kept = F.array_compact(_let(pair_hashes(words), lambda pairs: anchors(pairs, words)))
        return _let(kept, lambda a: F.when(F.size(a) > 0, a).otherwise(F.array(F.xxhash64(words))))

    return F.transform(_let(word_hashes(text), found), lambda h: F.shiftright(h, 32).cast("int"))


def fingerprint(sketched: Column) -> Column:
    """A digest of a sketch: 64 hexadecimal digits."""
    return F.sha2(F.array_join(sketched.cast("array<string>"), ","), 256)


def _packed(high: Column, low: Column) -> Column:
    """Two 32-bit numbers as one of 64 bits that sorts like the pair; ``low`` isn't negative."""
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low.cast("bigint"))


def _high(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def _low(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def _run_lengths(values: Column, joined) -> Column:
    """Cut an array into runs in which ``joined(before, value)`` holds: the start and length of each."""
    first = F.transform(values, lambda v, i: F.when((i == 0) | ~joined(F.get(values, i - 1), v), i))
    return _let(
        F.array_compact(first),
        lambda starts: F.transform(
            starts, lambda at, k: F.struct(at.alias("at"), (F.coalesce(F.get(starts, k + 1), F.size(values)) - at).alias("n"))
        ),
    )


def _numbered(sketched: Column, side: int) -> Column:
    """Sorted anchors with the number of each among equal ones, the text they are from, and their place there."""

    def number(ordered: Column) -> Column:
        runs = _run_lengths(ordered, lambda before, value: _high(before) == _high(value))
        numbers = F.flatten(F.transform(runs, lambda run: F.sequence(F.lit(0), run["n"] - 1)))
        return _let(
            numbers,
            lambda nth: F.transform(
                ordered,
                lambda v, i: F.struct(_packed(_high(v), F.get(nth, i)).alias("key"), F.lit(side).alias("side"), _low(v).alias("place")),
            ),
        )

    return _let(F.sort_array(F.transform(sketched, _packed)), number)


def _in_order(places: Column) -> Column:
    """The most elements of a permutation that stand in rising order.

    Neighbours that follow each other are taken together, so the work depends on the number of moved passages.
    """
    start = F.array().cast("array<struct<last:int,total:int>>")

    def add(done: Column, run: Column) -> Column:
        place = F.get(places, run["at"])
        before = F.array_max(F.transform(F.filter(done, lambda d: d["last"] < place), lambda d: d["total"]))
        total = F.coalesce(before, F.lit(0)) + run["n"]
        return _let(
            F.struct(place.alias("last"), total.cast("int").alias("total")),
            lambda new: F.concat(F.filter(done, lambda d: (d["last"] < new["last"]) | (d["total"] > new["total"])), F.array(new)),
        )

    runs = _run_lengths(places, lambda before, place: place == before + 1)
    return F.coalesce(F.array_max(F.transform(F.aggregate(runs, start, add), lambda d: d["total"])), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The share of anchors that two texts have in common in the same order, from their sketches: 0 to 1.

    The nth of several equal anchors is only matched with the nth in the other text.
    """

    def pairs(both: Column) -> Column:
        matched = F.transform(
            both, lambda a, i: F.when(F.get(both, i + 1)["key"] == a["key"], _packed(a["place"], F.get(both, i + 1)["place"]))
        )
        return F.sort_array(F.array_compact(matched))

    def ranks(matched: Column) -> Column:  # of the places in the other text, in the order of the first
        by_other = F.sort_array(F.transform(matched, lambda pair, i: _packed(_low(pair), i)))
        return _let(by_other, lambda r: F.transform(F.sort_array(F.transform(r, lambda v, k: _packed(_low(v), k))), _low))

    matched = _let(F.sort_array(F.concat(_numbered(one, 0), _numbered(other, 1))), pairs)
    shared = _let(_let(matched, ranks), _in_order)
    return _let(shared, lambda n: n / (F.size(one) + F.size(other) - n))
