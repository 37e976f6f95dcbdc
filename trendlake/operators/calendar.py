"""Filter rows to the days of a calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = "__calendar_day"


def in_calendar(df: DataFrame, day: Column | str, calendar: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``day`` occurs in ``calendar`` (a one-column ``date`` table).

    The calendar may repeat dates; it is reduced to distinct days first, so
    repeats never multiply rows, and the semi join keeps ``df``'s columns and
    repeats unchanged. Give a written calendar: Spark then knows its size and
    broadcasts it while it is small, so ``df`` isn't shuffled.
    """
    days = calendar.select(F.col("date").alias(_DAY)).where(F.col(_DAY).isNotNull()).distinct()
    day_col = F.col(day) if isinstance(day, str) else day
    return df.join(days, day_col == F.col(_DAY), "left_semi")
