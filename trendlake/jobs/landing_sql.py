"""DuckDB SQL stating what the landing-line queries return, used to test them.

Shapes are checked with DuckDB's ``json_type`` (integers are ``BIGINT`` or
``UBIGINT``, text is ``VARCHAR``), independent of the VARIANT checks on Spark.
"""

from trendlake.jobs.covid_sql import _count, _decimal
from trendlake.jobs.steam_sql import games_from
from trendlake.sources.envelopes import SPY_FIELDS, SPY_INTEGERS, SPY_OPTIONAL, SPY_STRINGS
from trendlake.sources.landing import COVID_TEXT_FIELDS

_BODY = "regexp_replace(line, '\\r$', '')"
_OBJ = (
    f"CASE WHEN NOT starts_with(line, chr(65279)) AND json_valid({_BODY}) "
    f"AND json_type({_BODY}) = 'OBJECT' THEN {_BODY} END"
)


def _t(path: str) -> str:
    return f"json_type(j, '{path}')"


def _int(path: str) -> str:
    return f"coalesce({_t(path)} IN ('BIGINT', 'UBIGINT'), false)"


def _str(path: str) -> str:
    return f"coalesce({_t(path)} = 'VARCHAR', false)"


_SPY = " AND ".join(
    [_str("$.key"), f"coalesce({_t('$.value')} = 'OBJECT', false)"]
    + [_int(f"$.value.{f}") for f in SPY_INTEGERS]
    + [_str(f"$.value.{f}") for f in SPY_STRINGS]
    + [f"({_str('$.value.score_rank')} OR {_int('$.value.score_rank')})"]
    + [f"coalesce({_t(f'$.value.{f}')} IN ('VARCHAR', 'NULL'), true)" for f in SPY_OPTIONAL]
)
_STORE = " AND ".join(
    [
        _str("$.key"),
        f"coalesce({_t('$.value')} = 'OBJECT', false)",
        _int("$.value.steam_appid"),
        f"coalesce({_t('$.value.release_date')} = 'OBJECT', false)",
        f"coalesce({_t('$.value.release_date.coming_soon')} = 'BOOLEAN', false)",
        _str("$.value.release_date.date"),
    ]
)
_COVID = " AND ".join(_str(f"$.{f}") for f in COVID_TEXT_FIELDS)
_REAL_DAY = (
    "(regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') IS NOT NULL)"
)
_LANDING = f"SELECT source_file, line_no, line, {_OBJ} AS j FROM landing_lines WHERE starts_with(source_file, 'landing/')"
_NAME = "split_part(source_file, '/', -1)"

SPY_LINES_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(
        f"CAST(json_extract(j, '$.value.{f}') AS BIGINT) AS {f}" if f in SPY_INTEGERS
        else (
            f"CASE WHEN {_t('$.value.score_rank')} = 'VARCHAR' THEN json_extract_string(j, '$.value.score_rank') "
            f"ELSE CAST(json_extract(j, '$.value.score_rank') AS VARCHAR) END AS score_rank"
            if f == "score_rank"
            else f"json_extract_string(j, '$.value.{f}') AS {f}"
        )
        for f in SPY_FIELDS
    )
    + f" FROM ({_LANDING}) WHERE starts_with({_NAME}, 'spy-') AND j IS NOT NULL AND {_SPY}"
)

SHAPE_ROWS_SQL = f"""
WITH l AS ({_LANDING}),
     s AS (SELECT source_file, line_no, 'spy' AS shape FROM l WHERE j IS NOT NULL AND {_SPY}
           UNION ALL SELECT source_file, line_no, 'store' FROM l WHERE j IS NOT NULL AND {_STORE}
           UNION ALL SELECT source_file, line_no, 'covid' FROM l WHERE j IS NOT NULL AND {_COVID})
SELECT * FROM s
UNION ALL
SELECT source_file, line_no, 'junk' FROM l
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.source_file = l.source_file AND s.line_no = l.line_no)
"""

QUARANTINED_COVID_LINES_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN j IS NULL THEN 'not_json' WHEN NOT ({_COVID}) THEN 'missing_field' ELSE 'bad_date' END AS reason
FROM ({_LANDING})
WHERE starts_with({_NAME}, 'covid-') AND (j IS NULL OR NOT ({_COVID}) OR NOT {_REAL_DAY})
"""

CLEANED_LANDING_COVID_SQL = f"""
WITH v AS (
  SELECT {", ".join(f"json_extract_string(j, '$.{f}') AS {f}" for f in COVID_TEXT_FIELDS)}
  FROM ({_LANDING})
  WHERE starts_with({_NAME}, 'covid-') AND j IS NOT NULL AND {_COVID} AND {_REAL_DAY})
SELECT CAST(date AS DATE) AS date, location AS country,
       {_count('total_cases')} AS total_cases, {_count('new_cases')} AS new_cases,
       {_count('total_deaths')} AS total_deaths, {_count('new_deaths')} AS new_deaths,
       avg({_decimal('new_cases_per_million')}) OVER () AS average_global_new_cases_per_million
FROM v
"""

FILE_VALIDATION_SQL = f"""
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_replace(line, '\\r$', '') = '') AS n_blank,
       count(*) FILTER (WHERE j IS NOT NULL AND CASE
           WHEN starts_with({_NAME}, 'spy-') THEN {_SPY}
           WHEN starts_with({_NAME}, 'store-') THEN {_STORE}
           WHEN starts_with({_NAME}, 'covid-') THEN {_COVID} AND {_REAL_DAY}
           WHEN starts_with({_NAME}, 'mixed-') THEN ({_SPY}) OR ({_STORE})
           ELSE false END) AS n_valid
FROM ({_LANDING}) GROUP BY source_file
"""

FILES_TO_CONVERT_SQL = """
WITH files AS (SELECT DISTINCT source_file FROM landing_lines WHERE starts_with(source_file, 'landing/')),
     latest AS (SELECT source_file, status FROM ingest_manifest
                QUALIFY row_number() OVER (PARTITION BY source_file
                    ORDER BY logged_at DESC, CASE WHEN status = 'done' THEN 0 ELSE 1 END, status) = 1)
SELECT f.source_file,
       CASE WHEN l.status IS NULL THEN 'new' WHEN l.status = 'failed' THEN 'retry' ELSE 'unfinished' END AS reason
FROM files f LEFT JOIN latest l USING (source_file)
WHERE l.status IS NULL OR l.status <> 'done'
"""


def _keyed(folder: str) -> str:
    payload = f"regexp_replace(substr(line, strpos(line, chr(9)) + 1), '\\r$', '')"
    return (
        f"SELECT source_file, line_no, CASE WHEN json_valid({payload}) AND json_type({payload}) = 'OBJECT' "
        f"THEN {payload} END AS j FROM landing_lines "
        f"WHERE starts_with(source_file, '{folder}') AND strpos(line, chr(9)) > 0"
    )


KEYED_GAMES_SQL = f"""
SELECT source_file, line_no, CAST(json_extract(j, '$.game_id') AS BIGINT) AS game_id,
       json_extract_string(j, '$.name') AS name, CAST(json_extract(j, '$.positive') AS BIGINT) AS positive,
       CAST(json_extract(j, '$.negative') AS BIGINT) AS negative, json_extract_string(j, '$.owners') AS owners,
       CAST(json_extract(j, '$.ccu') AS BIGINT) AS ccu,
       CAST(json_extract_string(j, '$.release_date') AS DATE) AS release_date
FROM ({_keyed('stage/steam_01/')})
WHERE j IS NOT NULL AND {' AND '.join(_int(f'$.{f}') for f in ('game_id', 'positive', 'negative', 'ccu'))}
  AND {' AND '.join(_str(f'$.{f}') for f in ('name', 'owners', 'release_date'))}
  AND regexp_full_match(json_extract_string(j, '$.release_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(json_extract_string(j, '$.release_date'), '%Y-%m-%d') IS NOT NULL
"""

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"

KEYED_SPREAD_SQL = f"""
SELECT source_file, line_no, CAST(json_extract_string(j, '$.date') AS DATE) AS date,
       json_extract_string(j, '$.country') AS country,
       CAST(json_extract(j, '$.total_cases') AS BIGINT) AS total_cases,
       CAST(json_extract(j, '$.new_cases') AS BIGINT) AS new_cases,
       CAST(json_extract(j, '$.total_deaths') AS BIGINT) AS total_deaths,
       CAST(json_extract(j, '$.new_deaths') AS BIGINT) AS new_deaths,
       CAST(json_extract(j, '$.covid_spread_speed') AS DOUBLE) AS covid_spread_speed,
       CAST(json_extract(j, '$.average_global_new_cases_per_million') AS DOUBLE)
         AS average_global_new_cases_per_million
FROM ({_keyed('stage/covid_03/')})
WHERE j IS NOT NULL AND {_str('$.date')} AND {_str('$.country')} AND {_REAL_DAY}
  AND {' AND '.join(_int(f'$.{f}') for f in ('total_cases', 'new_cases', 'total_deaths', 'new_deaths'))}
  AND coalesce({_t('$.average_global_new_cases_per_million')} IN {_NUM}, false)
  AND coalesce({_t('$.covid_spread_speed')} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
"""

LINES_SQL = "SELECT source_file, line_no, line FROM landing_lines"

_LANDING_SPY = SPY_LINES_SQL.replace(f"starts_with({_NAME}, 'spy-') AND ", "")
_LANDING_STORE = f"""
SELECT CAST(json_extract(j, '$.value.steam_appid') AS BIGINT) AS steam_appid,
       CAST(json_extract(j, '$.value.release_date.coming_soon') AS BOOLEAN) AS coming_soon,
       json_extract_string(j, '$.value.release_date.date') AS date
FROM ({_LANDING}) WHERE j IS NOT NULL AND {_STORE}
"""

GAMES_FROM_LANDING_SQL = games_from(
    f"SELECT {', '.join(SPY_FIELDS)} FROM ({_LANDING_SPY})", _LANDING_STORE
)
