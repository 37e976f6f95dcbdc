"""Generic table operators used by the domain plans."""

from trendlake.operators.calendar import in_calendar
from trendlake.operators.dedupe import first_per_key

__all__ = ["first_per_key", "in_calendar"]
