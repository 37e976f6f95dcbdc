"""Helpers shared by the text operators: words of a text, and columns computed from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BATCH_ROWS = 500  # rows whose texts and results a task holds in Python at once

# A word is a run of ASCII digits, ASCII letters and characters beyond ASCII. Every byte of a UTF-8
# sequence beyond ASCII is 0x80 or more, so words can be found on bytes without decoding them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case; a missing text has none."""
    return text.translate(_WORD_BYTES).split() if text else []


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def words_in_a_row(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What ``words_of`` finds in each text of a string column, all in one Arrow array, and how many words each text has."""
    plain = [text.translate(_WORD_BYTES).strip() or None if text else None for text in utf8_values(texts)]
    split = pc.ascii_split_whitespace(pa.array(plain, pa.large_binary()).view(pa.large_string()))
    sizes = pc.list_value_length(split).fill_null(0).to_numpy().astype(np.int64)
    return split.flatten().view(pa.large_binary()), sizes


def words_by_slices(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``words_in_a_row`` for ``BATCH_ROWS`` texts at a time."""
    return (words_in_a_row(texts.slice(at, BATCH_ROWS)) for at in range(0, len(texts), BATCH_ROWS))


def append_columns(
    df: DataFrame,
    inputs: list[str],
    fields: list[T.StructField],
    compute: Callable[[], Callable[..., list]],
) -> DataFrame:
    """``df`` with columns computed batch by batch from its ``inputs`` columns, without a shuffle.

    ``compute`` is called once per task and returns the function that maps the
    input columns of a batch (Arrow arrays) to one list of values or Arrow array per field.
    Columns of ``df`` that have a new field's name are replaced.
    """
    new = T.StructType(fields)
    taken = {name.lower() for name in new.names}
    kept = df.select([df[f"`{name}`"] for name in df.columns if name.lower() not in taken or name in inputs])
    out_names = [name for name in kept.columns if name.lower() not in taken]
    schema = T.StructType([kept.schema[name] for name in out_names] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new)
        function = compute()
        for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS)):
            made = function(*(batch.column(name) for name in inputs))
            arrays = [batch.column(name) for name in out_names]
            arrays += [
                values.cast(field.type) if isinstance(values, pa.Array) else pa.array(values, field.type)
                for values, field in zip(made, types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return kept.mapInArrow(run, schema)
