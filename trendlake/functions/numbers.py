"""Tolerant number parsing for text columns.

Raw tables carry numbers as text with dirt such as ``''``, ``'n/a'``, ``'NaN'``,
exponents and surrounding white space. These helpers turn such text into typed
values with a fixed default instead of failing the job (ANSI mode is on, so
every cast here is a ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_zero(text: Column | str) -> Column:
    """Text read as a finite decimal number (white space and exponents allowed), else 0.0."""
    value = F.when(_col(text).rlike(_DECIMAL_TEXT), _col(text).try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(_INFINITY))
    return F.when(finite, value).otherwise(F.lit(0.0))


def truncated_or_zero(text: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero, else 0 (bigint); exact for all 64-bit counts."""
    exact = F.when(_col(text).rlike(_DECIMAL_TEXT), F.trim(_col(text)).try_cast("decimal(38,18)").try_cast("bigint"))
    return F.coalesce(exact, decimal_or_zero(text).try_cast("bigint"), F.lit(0).cast("bigint"))


def integer_or_default(text: Column | str, default: int = 0) -> Column:
    """Text that is an optional minus sign and ASCII digits only, read as bigint, else ``default``.

    ``'12.0'``, ``' 87'``, ``'1e6'``, ``''`` and NULL all give the default, as does
    a number too large for 64 bits.
    """
    t = _col(text)
    parsed = F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(default).cast("bigint"))


def owners_lower_bound(owners: Column | str) -> Column:
    """Lower bound of an owners range such as ``'10,000,000 .. 20,000,000'``, or NULL.

    Commas are removed, the text is cut before its first ``.``, trimmed of white
    space and read as an integer.
    """
    head = F.substring_index(F.regexp_replace(_col(owners), ",", ""), ".", 1)
    trimmed = F.regexp_replace(head, r"^\s+|\s+\z", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))
