"""Epidemic statistics: cleaning, the global mean, the calendar and the seven-day spread ratio.

The raw table holds one text row per location and day (``covid_daily``). The
pipeline parses it, attaches one global mean of new cases per million, reduces
it to one row per country and day, and compares each day's new cases with the
mean of the previous seven calendar days. The dates of the cleaned rows are the
calendar that the game and video pipelines filter on.

Shuffles: the global mean is a scalar subquery (partial then final aggregate,
no join); the per-country-day reduction shuffles on ``(country, date)`` after a
map-side limit, so repeated rows never pile up on one reducer; the trailing
window shuffles on ``country`` only after that reduction, when each country
holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.steady_sum import steady_sum
from trendlake.functions.dates import iso_day
from trendlake.functions.numbers import decimal_or_zero, truncated_or_zero
from trendlake.operators.dedupe import first_per_key

# Text fields a raw epidemic row must carry.
RAW_FIELDS = (
    "date",
    "location",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "new_cases_per_million",
)
COUNT_FIELDS = ("total_cases", "new_cases", "total_deaths", "new_deaths")
NORMALIZED_COLUMNS = ("date", "country", *COUNT_FIELDS, "new_cases_per_million")
GLOBAL_MEAN = "average_global_new_cases_per_million"
CLEAN_COLUMNS = ("date", "country", *COUNT_FIELDS, GLOBAL_MEAN)
SPEED = "covid_spread_speed"
SPREAD_COLUMNS = ("date", "country", *COUNT_FIELDS, SPEED, GLOBAL_MEAN)
TRAILING_DAYS = 7
# The raw epidemic table: every value is text.
RAW_TABLE_SCHEMA = (
    "iso_code string, continent string, location string, date string, total_cases string, new_cases string, "
    "new_cases_per_million string, total_deaths string, new_deaths string, population string"
)


def _malformed(raw: DataFrame) -> Column:
    missing = [F.col(c).isNull() for c in RAW_FIELDS]
    bad = missing[0]
    for m in missing[1:]:
        bad = bad | m
    return bad | iso_day(F.col("date")).isNull()


def normalize(raw: DataFrame, on_bad: str = "drop", compat: bool = False) -> DataFrame:
    """Typed epidemic rows: ``date, country, four counts, new_cases_per_million``.

    ``location`` becomes ``country`` unchanged (``'X'`` and ``'X '`` differ). The
    counts are the text read as a decimal number and truncated toward zero;
    text that is not a finite number gives 0, not NULL. ``new_cases_per_million``
    is read the same way without truncation.

    ``on_bad`` decides what happens to a row with a missing field or a date that
    is not a real ``yyyy-MM-dd`` day: ``'drop'`` removes it, ``'fail'`` fails the
    job. ``compat=True`` reads ``total_deaths`` from ``total_cases``, for
    comparison with tables produced that way.
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    day = iso_day(F.col("date"))
    if on_bad == "fail":
        day = F.when(~_malformed(raw), day).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed epidemic row: location="),
                    F.coalesce(F.col("location"), F.lit("NULL")),
                    F.lit(" date="),
                    F.coalesce(F.col("date"), F.lit("NULL")),
                )
            ).cast("date")
        )
    deaths_source = "total_cases" if compat else "total_deaths"
    out = raw.select(
        day.alias("date"),
        F.col("location").alias("country"),
        truncated_or_zero("total_cases").alias("total_cases"),
        truncated_or_zero("new_cases").alias("new_cases"),
        truncated_or_zero(deaths_source).alias("total_deaths"),
        truncated_or_zero("new_deaths").alias("new_deaths"),
        decimal_or_zero("new_cases_per_million").alias("new_cases_per_million"),
    )
    if on_bad == "drop":
        out = out.where(F.col("date").isNotNull() & F.col("country").isNotNull())
    return out


def global_mean(normalized: DataFrame) -> Column:
    """The unweighted mean of ``new_cases_per_million`` over all rows, as a scalar subquery column."""
    return global_average(normalized).select(GLOBAL_MEAN).scalar()


def global_average(normalized: DataFrame) -> DataFrame:
    """One row: the global mean, the same bits for every partitioning, and the number of rows averaged."""
    summed = steady_sum(normalized, "new_cases_per_million")
    return summed.select(F.try_divide("total", "n").alias(GLOBAL_MEAN), F.col("n").alias("n_rows"))


def clean(raw: DataFrame, on_bad: str = "fail", compat: bool = False) -> DataFrame:
    """Every raw row parsed, with the global mean attached and the per-million column dropped."""
    normalized = normalize(raw, on_bad=on_bad, compat=compat)
    return normalized.select(
        *[c for c in NORMALIZED_COLUMNS if c != "new_cases_per_million"],
        global_mean(normalized).alias(GLOBAL_MEAN),
    )


def calendar(raw: DataFrame, on_bad: str = "fail") -> DataFrame:
    """The date of every cleaned row, repeats kept (a bag of days)."""
    return normalize(raw, on_bad=on_bad).select("date")


def dedupe_country_day(normalized: DataFrame) -> DataFrame:
    """Exactly one row per ``(country, date)``: the smallest by new cases, then the other measures."""
    order = [
        F.col(c).asc_nulls_first()
        for c in ("new_cases", "total_cases", "new_deaths", "total_deaths", "new_cases_per_million")
    ]
    return first_per_key(normalized, ["country", "date"], order).select(*NORMALIZED_COLUMNS)


def _speed(mean: Column, today: Column, compat: bool) -> Column:
    if not compat:
        return F.try_divide(mean, today.cast("double"))
    nan, inf = F.lit(float("nan")), F.lit(float("inf"))
    return (
        F.when(mean.isNull(), nan)
        .when((today == 0) & (mean > 0), inf)
        .when((today == 0) & (mean < 0), -inf)
        .when(today == 0, nan)
        .otherwise(mean / today.cast("double"))
    )


def spread(raw: DataFrame, on_bad: str = "fail", compat: bool = False) -> DataFrame:
    """Per country and day, the mean new cases of the previous seven calendar days over today's.

    For country ``c`` and day ``d`` the frame is the rows dated ``d-7`` to ``d-1``;
    missing days are absent, not zeros. The ratio is past over present, so it
    *falls* when cases rise. It is NULL when the frame is empty or today's new
    cases are 0; ``compat=True`` gives NaN and signed infinities there instead
    and reads ``total_deaths`` from ``total_cases``.
    """
    normalized = normalize(raw, on_bad=on_bad, compat=compat)
    return with_speed(dedupe_country_day(normalized), compat).select(
        *SPREAD_COLUMNS[:-1], global_mean(normalized).alias(GLOBAL_MEAN)
    )


def with_speed(one_per_day: DataFrame, compat: bool = False) -> DataFrame:
    """``date, country``, the four counts and ``covid_spread_speed`` for rows unique per country and day.

    A range frame over the day number: ``[d-7, d-1]`` in calendar days. The
    window shuffles on ``country``; after the per-day reduction a country holds
    at most one row per calendar day, so no window partition outgrows the
    calendar however large the raw table is.
    """
    frame = (
        Window.partitionBy("country")
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-TRAILING_DAYS, -1)
    )
    trailing = F.avg("new_cases").over(frame)
    return one_per_day.select(
        "date",
        "country",
        *COUNT_FIELDS,
        _speed(trailing, F.col("new_cases"), compat).alias(SPEED),
    )


def spread_by_anchor(raw: DataFrame, on_bad: str = "fail", days: int = TRAILING_DAYS) -> DataFrame:
    """The spread job's exact row set, one row per country and anchor day.

    For each day ``K`` with at least one row of the country in ``[K-days, K]``,
    ``L`` is the latest such row and the history is the others; the row carries
    ``L``'s columns and the mean of the history's new cases over ``L``'s. After
    a gap or at the end of a series the same ``L`` repeats for up to ``days``
    anchors with a shrinking history. Where ``K`` equals ``date`` it equals
    :func:`spread`.

    Row ``L`` on day ``d`` is the latest row for the anchors ``d + j`` before
    the country's next row (``j = 0 .. days``), and the history of anchor
    ``d + j`` is the frame ``[d + j - days, d - 1]``. So one window pass over the
    country computes the ``days + 1`` frame means, and a narrow explode emits
    the anchors: no row is copied before a shuffle.
    """
    normalized = normalize(raw, on_bad=on_bad)
    one = dedupe_country_day(normalized)
    day = F.unix_date(F.col("date"))
    by_day = Window.partitionBy("country").orderBy(day)
    means = [F.avg("new_cases").over(by_day.rangeBetween(j - days, -1)) for j in range(days)]
    means.append(F.lit(None).cast("double"))  # anchor d + days: the history frame is empty
    anchors = F.array(*[F.struct(F.lit(j).alias("j"), m.alias("mean")) for j, m in enumerate(means)])
    framed = one.select(
        "date",
        "country",
        *COUNT_FIELDS,
        F.lead(day).over(by_day).alias("next_day"),
        anchors.alias("anchors"),
    )
    before_next = F.filter(
        "anchors", lambda a: F.col("next_day").isNull() | (F.unix_date(F.col("date")) + a["j"] < F.col("next_day"))
    )
    exploded = framed.select("date", "country", *COUNT_FIELDS, F.explode(before_next).alias("a"))
    return exploded.select(
        F.date_add("date", F.col("a.j")).alias("anchor_date"),
        "date",
        "country",
        *COUNT_FIELDS,
        F.try_divide(F.col("a.mean"), F.col("new_cases").cast("double")).alias(SPEED),
        global_mean(normalized).alias(GLOBAL_MEAN),
    )


def by_date(spread_rows: DataFrame) -> DataFrame:
    """Spread rows in date order, then country by code point (a range-partitioned global sort)."""
    return spread_rows.orderBy("date", "country")


def weekly_totals(raw: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Per country and week (Monday first): new cases, new deaths and the number of reporting days.

    Built on the one-row-per-day table, so repeated and revised rows count once.
    """
    one = dedupe_country_day(normalize(raw, on_bad=on_bad))
    return one.groupBy("country", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("n_days"),
    )
