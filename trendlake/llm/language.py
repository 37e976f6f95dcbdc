"""The language of a text, told by how well texts of each language help to compress it.

Each language has a dictionary of passages taken from documents marked with it.
A text is compressed with every dictionary; it is in the language whose
dictionary gives the fewest bytes. Where the next best is almost as short, the
answer isn't reliable.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns

PASSAGES = 100  # most passages in a language's dictionary
PASSAGE_CHARS = 700
NARROW_MARGIN = 0.01
UNKNOWN = "und"

_LEVEL = 9
_PART_BYTES = 2_000  # parts of a text are compressed alone, so that a long text doesn't become its own dictionary
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries of the known languages, the one with the most documents first."""

    dictionaries: dict[str, bytes]


def letters_of(text: str | None) -> bytes:
    """The words of a text in lower case, without digits and signs, which no language owns."""
    return _NOT_LETTERS.sub(" ", (text or "").lower()).strip().encode()


def train(
    documents: DataFrame, text: str = "text", lang: str = "lang", passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS
) -> LanguageModel:
    """Collect the dictionaries from ``documents`` marked with a language.

    A dictionary holds at most ``passages`` passages of ``passage_chars`` characters, from documents chosen by a hash of
    ``doc_id`` and text, which also tells where in its text a passage stands. Texts without a letter or a language teach
    nothing. There are as many dictionaries as languages, so ``lang`` should hold language codes, not free text.
    """
    marked = documents.select("doc_id", F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col(lang).isNotNull())
    known = marked.withColumn("choice", F.xxhash64("doc_id", "text"))
    order = Window.partitionBy("lang").orderBy("choice")
    chosen = known.where(F.col("text").rlike(r"\p{L}")).select("lang", "choice").withColumn("number", F.row_number().over(order))
    chosen = chosen.where(F.col("number") <= passages).select("lang", "choice").distinct()
    start = F.pmod("choice", F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1).cast("int") + 1
    passage = F.substr("text", start, F.lit(passage_chars)).alias("passage")
    picked = known.join(F.broadcast(chosen), ["lang", "choice"]).select("lang", "choice", passage).distinct()
    found: dict[str, list[bytes]] = {}
    for row in picked.orderBy("lang", "choice", "passage").collect():
        found.setdefault(row.lang, []).append(letters_of(row.passage))
    sizes = {row.lang: row["count"] for row in marked.groupBy("lang").count().collect()}
    return LanguageModel({name: b" ".join(found[name]) for name in sorted(found, key=lambda name: (-sizes[name], name))})


def compressors(model: LanguageModel) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for name, passages in model.dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(_LEVEL)
        made[name] = zstandard.ZstdCompressor(
            level=_LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
        )
    return made


def identify(text: str | None, known: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language of ``text`` and the share of bytes that it saves against the next best one.

    Of equally good languages the one with more documents wins. A text without a letter is ``und``, and so is every text
    if no language is known.
    """
    if not known or not any(map(str.isalpha, text or "")):
        return UNKNOWN, 0.0
    words = letters_of(text)
    parts = [words[at : at + _PART_BYTES] for at in range(0, len(words), _PART_BYTES)]
    sizes = {name: sum(len(tool.compress(part)) for part in parts) for name, tool in known.items()}
    best = min(sizes, key=sizes.get)
    others = [size for name, size in sizes.items() if name != best]
    return best, 1 - sizes[best] / min(others) if others else 1.0


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, its ``score`` from 0 to 1 and whether the answer is ``reliable``.

    Only the whole text decides. A missing text, or one without a letter, is ``und`` with a score of 0.
    """
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("reliable", T.BooleanType()),
    ]
    return append_columns(documents, [text], fields, partial(_identifier, model))


def _identifier(model: LanguageModel):
    known = compressors(model)

    def batch(texts):
        found = [identify(value, known) for value in texts.to_pylist()]
        return [[name for name, _ in found], [score for _, score in found], [score >= NARROW_MARGIN for _, score in found]]

    return batch
