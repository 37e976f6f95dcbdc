"""Date parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real day as a date, else NULL (``'2020-02-30'`` is NULL)."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def month_day_year(text: Column | str) -> Column:
    """Store release text such as ``'Aug 21, 2012'`` as a date, else NULL.

    The whole text must be a three-letter English month abbreviation (any case),
    one space, a one- or two-digit day, a comma, one space and a four-digit year,
    and must name a real day: ``'August 21, 2012'``, ``'Aug 21, 2012 (EA)'`` and
    ``'Feb 30, 2019'`` are NULL.
    """
    t = _col(text)
    shaped = t.rlike(r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}\z")
    return F.when(shaped, F.try_to_date(t, "MMM d, yyyy"))


def utc_day_of_millis(millis: Column | str) -> Column:
    """The UTC calendar day of an epoch-millisecond count, in exact integer arithmetic; NULL if it has no such day."""
    m = _col(millis)
    whole_days = (m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)
    return F.date_from_unix_date(whole_days.try_cast("int"))


def written_day(timestamp_text: Column | str) -> Column:
    """The day written in the first ten characters of an ISO date-time text, no zone conversion.

    ``'2020-08-12T23:00:00-05:00'`` is 12 August; the old ``'20.12.08'`` form is NULL.
    """
    return iso_day(F.substring(_col(timestamp_text), 1, 10))
