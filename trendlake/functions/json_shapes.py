"""Strict JSON line checks on top of Spark's VARIANT type.

Landing files are JSON Lines written by several producers. A strict reader
accepts a line only when it is one complete JSON object whose members have the
declared JSON types; ``from_json`` is too lenient for that (it turns numbers into
text and objects into strings), so the line is parsed to a VARIANT and each
member's type is checked with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def is_blank_line(line: Column | str) -> Column:
    """True when the line is empty once one trailing carriage return is dropped."""
    return strip_one_cr(line) == F.lit("")


def complete_json(text: Column | str) -> Column:
    """``text`` parsed as exactly one JSON value (VARIANT), or NULL.

    The parser stops after the first value, so the text is parsed as the first element
    of an array with one more element after it: text that goes on fails or moves that element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"end"]')))
    second, third = F.try_variant_get(wrapped, "$[1]", "string"), F.try_variant_get(wrapped, "$[2]", "variant")
    return F.when((second == "end") & third.isNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_object(text: Column | str) -> Column:
    """``text`` parsed as one JSON object (VARIANT), or NULL.

    A byte-order mark, truncation, a top-level value that is not an object, a
    duplicated member and text after the closing brace all give NULL.
    """
    t = _col(text)
    shaped = ~t.startswith(BYTE_ORDER_MARK) & t.rlike(r"^\s*\{") & t.rlike(r"\}\s*\z")
    return F.when(shaped, complete_json(t))


def json_line_object(line: Column | str) -> Column:
    """A landing line (one trailing carriage return ignored) parsed as one JSON object, or NULL."""
    return json_object(strip_one_cr(line))


def member(v: Column, path: str) -> Column:
    """The member at a ``$.a.b`` path as a VARIANT (SQL NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """The JSON type name of a member: ``'BIGINT'``, ``'STRING'``, ``'VOID'`` (JSON null), ...; NULL when absent."""
    return F.schema_of_variant(member(v, path))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).isin(*_INTEGER_TYPES), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_boolean(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("BOOLEAN"), F.lit(False))


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).startswith("ARRAY"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(
        t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False)
    )


def is_null_or_absent(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return t.isNull() | (t == F.lit("VOID"))


def get_bigint(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")


def get_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def get_string(v: Column, path: str) -> Column:
    """A member as text; an integer member gives its decimal digits."""
    return F.try_variant_get(v, path, "string")


def get_boolean(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "boolean")


INTEGER = _INTEGER_TYPES
STRING = ("STRING",)
OBJECT = ("OBJECT",)
BOOLEAN = ("BOOLEAN",)
NUMBER = (*_INTEGER_TYPES, "DOUBLE", "FLOAT", "DECIMAL")
NULL = ("VOID",)
ABSENT = ("ABSENT",)


def type_token(v: Column, path: str) -> Column:
    """The leading word of a member's JSON type (``'OBJECT'``, ``'BIGINT'``, ...), ``'ABSENT'`` when missing."""
    return F.coalesce(F.regexp_extract(json_type(v, path), r"^[A-Z]+", 0), F.lit("ABSENT"))


def has_types(v: Column, spec: list[tuple[str, tuple[str, ...]]]) -> Column:
    """True when every ``(path, allowed type tokens)`` of ``spec`` holds for the object ``v``.

    The member types are joined into one signature string and matched with a
    single anchored pattern, which keeps the generated code flat however many
    members are checked.
    """
    signature = F.concat_ws(",", *[type_token(v, path) for path, _ in spec])
    pattern = "^" + ",".join("(?:" + "|".join(allowed) + ")" for _, allowed in spec) + r"\z"
    return v.isNotNull() & F.coalesce(signature.rlike(pattern), F.lit(False))
