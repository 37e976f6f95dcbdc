"""Column expressions shared by the plans. Everything here stays JVM-side."""

from trendlake.functions.dates import iso_day, month_day_year, utc_day_of_millis, written_day
from trendlake.functions.numbers import (
    decimal_or_zero,
    integer_or_default,
    owners_lower_bound,
    truncated_or_zero,
)

__all__ = [
    "decimal_or_zero",
    "integer_or_default",
    "iso_day",
    "month_day_year",
    "owners_lower_bound",
    "truncated_or_zero",
    "utc_day_of_millis",
    "written_day",
]
