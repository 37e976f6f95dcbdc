"""Finding license phrases and short license notices in documents.

Phrases are found as consecutive words. Notices are also found with small
errors: a notice is cut into one piece more than the errors it may have, so
one piece must occur exactly; the pieces select places, and bounded-error
matching by the ``regex`` library verifies them and reports the span.
"""

from __future__ import annotations

from functools import partial

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trendlake.llm.text import append_columns, utf8_values, words_of

# License names as phrases of consecutive words, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short notices in common use, with the SPDX identifier of the license each one names.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "Licensed under the MIT License": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
    "Redistribution and use in source and binary forms, with or without modification": "BSD",
    "licensed under the GNU General Public License, version 2": "GPL-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "licensed under the GNU Lesser General Public License": "LGPL",
    "subject to the terms of the Mozilla Public License": "MPL",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "released under the Creative Commons Attribution License": "CC-BY",
    "dedicated to the public domain under CC0": "CC0-1.0",
}

CHARS_PER_ERROR = 14
# Short words that tell one license from another. Like version numbers, they allow no errors.
EXACT_WORDS = {b"mit", b"by", b"sa", b"nc", b"nd", b"lesser"}

_PLACE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("likeness", T.DoubleType()),
    ]
)


def exact_words(words: bytes) -> list[bytes]:
    """The words that name a license's version or variant."""
    return [word for word in words.split() if word in EXACT_WORDS or any(48 <= byte <= 57 for byte in word)]


class Notice:
    """A notice as words joined by single spaces, with its exact pieces and its matcher."""

    def __init__(self, text: str, label: str, chars_per_error: int) -> None:
        self.words = b" ".join(words_of(text.encode()))
        self.label = label
        self.exact = exact_words(self.words)
        self.errors = len(self.words) // chars_per_error
        cuts = [len(self.words) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(start, self.words[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]
        self.match = regex.compile(rb"(?b)(?:%b){e<=%d}" % (regex.escape(self.words), self.errors))

    def find(self, joined: bytes) -> list[tuple[int, int, int]]:
        """Start, end and errors of the places in ``joined``, leftmost first, without overlaps."""
        starts = set()
        for offset, piece in self.pieces:
            at = joined.find(piece)
            while at >= 0:
                starts.add(max(0, at - offset - self.errors))
                at = joined.find(piece, at + 1)
        found, done = [], 0
        for start in sorted(starts):
            if start + 2 * self.errors < done:
                continue
            near = self.match.search(joined, max(start, done), start + len(self.words) + 3 * self.errors)
            if near and exact_words(whole_words(joined, near.start(), near.end())) == self.exact:
                found.append((near.start(), near.end(), sum(near.fuzzy_counts)))
                done = near.end()
        return found


def whole_words(joined: bytes, start: int, end: int) -> bytes:
    """The words between single spaces that ``start`` to ``end`` touches."""
    return joined[joined.rfind(b" ", 0, start + 1) + 1 : joined.find(b" ", end - 1)]


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which the words of ``phrase`` stand consecutively in ``joined``, words between spaces."""
    places, at, words, counted = [], joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        words, counted = words + joined.count(b" ", counted, at), at
        places.append(words)
        at = joined.find(b" " + phrase + b" ", at + 1)
    return places


def with_licenses(
    documents: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    chars_per_error: int = CHARS_PER_ERROR,
) -> DataFrame:
    """``documents`` with the license phrases and notices of their whole texts.

    Adds ``n_words``; ``phrases`` and ``notices``, the places found, each with its label,
    first and last word (from 0), errors and likeness (1 for an exact match). A notice may
    have one error (a letter changed, missing or added) per ``chars_per_error`` letters, but none in a version number or in
    the short words that tell licenses apart.
    A missing or empty text has no words and no places.
    """
    return append_columns(
        documents,
        [text],
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("phrases", T.ArrayType(_PLACE)),
            T.StructField("notices", T.ArrayType(_PLACE)),
        ],
        partial(_scanner, phrases, notices, chars_per_error),
    )


def _scanner(phrases: dict[str, str], notices: dict[str, str], chars_per_error: int):
    exact = [(b" ".join(words_of(phrase.encode())), label) for phrase, label in phrases.items()]
    fuzzy = [Notice(notice, label, chars_per_error) for notice, label in notices.items()]

    def place(label: str, first: int, last: int, errors: int, size: int) -> dict:
        likeness = 1 - errors / size
        return {"label": label, "first_word": first, "last_word": last, "errors": errors, "likeness": likeness}

    def scan(texts):
        n_words, named, noticed = [], [], []
        for value in utf8_values(texts):
            words = words_of(value)
            joined = b" " + b" ".join(words) + b" "
            n_words.append(len(words))
            named.append(
                [
                    place(label, at, at + phrase.count(b" "), 0, len(phrase))
                    for phrase, label in exact
                    for at in phrase_places(joined, phrase)
                ]
            )
            noticed.append(
                [
                    place(
                        notice.label,
                        max(0, joined.count(b" ", 0, start + 1) - 1),
                        max(0, joined.count(b" ", 0, end) - 1),
                        errors,
                        len(notice.words),
                    )
                    for notice in fuzzy
                    for start, end, errors in notice.find(joined)
                ]
            )
        return [n_words, named, noticed]

    return scan
