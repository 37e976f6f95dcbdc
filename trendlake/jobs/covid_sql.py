"""DuckDB SQL stating what the epidemic queries return, used to test them.

Each constant is one SELECT over the raw tables registered as views under their
own names. The trail_mean ratio is written as a correlated subquery over the
previous seven days, a brute-force statement independent of Spark's window frame.
"""


def _decimal(c: str) -> str:
    return f"coalesce(CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END, 0.0)"


def _count(c: str) -> str:
    return f"CAST(trunc({_decimal(c)}) AS BIGINT)"


_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)

NORMALIZED_ROWS_SQL = f"""
SELECT {_DAY} AS date, location AS country,
       {_count('total_cases')} AS total_cases, {_count('new_cases')} AS new_cases,
       {_count('total_deaths')} AS total_deaths, {_count('new_deaths')} AS new_deaths,
       {_decimal('new_cases_per_million')} AS new_cases_per_million
FROM covid_daily
WHERE {_DAY} IS NOT NULL
"""

GLOBAL_AVERAGE_SQL = f"""
SELECT avg(new_cases_per_million) AS average_global_new_cases_per_million, count(*) AS n_rows
FROM ({NORMALIZED_ROWS_SQL})
"""

ONE_ROW_PER_COUNTRY_DAY_SQL = f"""
SELECT * FROM ({NORMALIZED_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY country, date
    ORDER BY new_cases, total_cases, new_deaths, total_deaths, new_cases_per_million) = 1
"""

CLEANED_ROWS_SQL = f"""
SELECT date, country, total_cases, new_cases, total_deaths, new_deaths,
       avg(new_cases_per_million) OVER () AS average_global_new_cases_per_million
FROM ({NORMALIZED_ROWS_SQL})
"""

CALENDAR_SQL = f"SELECT date FROM ({NORMALIZED_ROWS_SQL})"

_SPREAD_BASE = f"""
WITH one AS ({ONE_ROW_PER_COUNTRY_DAY_SQL}),
     g AS (SELECT avg(new_cases_per_million) AS m FROM ({NORMALIZED_ROWS_SQL})),
     r AS (
       SELECT o.*,
              (SELECT avg(h.new_cases) FROM one h
                WHERE h.country = o.country AND h.date BETWEEN o.date - 7 AND o.date - 1) AS trail_mean
       FROM one o)
"""

SPREAD_SQL = (
    _SPREAD_BASE
    + """
SELECT date, country, total_cases, new_cases, total_deaths, new_deaths,
       CASE WHEN new_cases <> 0 THEN trail_mean / new_cases END AS covid_spread_speed,
       g.m AS average_global_new_cases_per_million
FROM r, g
"""
)

SPREAD_COMPAT_SQL = (
    _SPREAD_BASE
    + """
SELECT date, country, total_cases, new_cases, total_cases AS total_deaths, new_deaths,
       CASE WHEN trail_mean IS NULL THEN 'NaN'::DOUBLE
            WHEN new_cases = 0 AND trail_mean > 0 THEN 'Infinity'::DOUBLE
            WHEN new_cases = 0 AND trail_mean < 0 THEN '-Infinity'::DOUBLE
            WHEN new_cases = 0 THEN 'NaN'::DOUBLE
            ELSE trail_mean / new_cases END AS covid_spread_speed,
       g.m AS average_global_new_cases_per_million
FROM r, g
"""
)

SPREAD_BY_ANCHOR_SQL = f"""
WITH one AS ({ONE_ROW_PER_COUNTRY_DAY_SQL}),
     g AS (SELECT avg(new_cases_per_million) AS m FROM ({NORMALIZED_ROWS_SQL})),
     anchors AS (
       SELECT DISTINCT country, CAST(unnest(generate_series(date, date + 7, INTERVAL 1 DAY)) AS DATE) AS anchor_date
       FROM one),
     latest AS (
       SELECT a.anchor_date, o.*
       FROM anchors a JOIN one o
         ON o.country = a.country AND o.date BETWEEN a.anchor_date - 7 AND a.anchor_date
       QUALIFY row_number() OVER (PARTITION BY a.country, a.anchor_date ORDER BY o.date DESC) = 1)
SELECT l.anchor_date, l.date, l.country, l.total_cases, l.new_cases, l.total_deaths, l.new_deaths,
       CASE WHEN l.new_cases <> 0 THEN
         (SELECT avg(h.new_cases) FROM one h
           WHERE h.country = l.country AND h.date BETWEEN l.anchor_date - 7 AND l.date - 1) / l.new_cases
       END AS covid_spread_speed,
       g.m AS average_global_new_cases_per_million
FROM latest l, g
"""

WEEKLY_COUNTRY_TOTALS_SQL = f"""
SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       count(*) AS n_days
FROM ({ONE_ROW_PER_COUNTRY_DAY_SQL})
GROUP BY 1, 2
"""
