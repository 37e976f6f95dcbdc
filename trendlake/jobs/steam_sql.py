"""DuckDB SQL stating what the game catalog queries return, used to test them."""

from trendlake.sources.envelopes import SPY_FIELDS, SPY_REQUIRED

# English month abbreviations, January first, for the release-date text form.
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _release_day(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') "
        f"AND list_position({_MONTHS}, lower(substr({c}, 1, 3))) IS NOT NULL THEN "
        f"CAST(try_strptime(right({c}, 4) || '-' || list_position({_MONTHS}, lower(substr({c}, 1, 3))) || '-' "
        f"|| regexp_extract({c}, ' ([0-9]{{1,2}}),', 1), '%Y-%m-%d') AS DATE) END"
    )


SPY_ROWS_SQL = (
    "SELECT "
    + ", ".join(f"value.{f} AS {f}" for f in SPY_FIELDS)
    + " FROM spy_catalog WHERE value IS NOT NULL AND "
    + " AND ".join(f"value.{f} IS NOT NULL" for f in SPY_REQUIRED)
)

STORE_ROWS_SQL = """
SELECT value.steam_appid AS steam_appid, value.release_date.coming_soon AS coming_soon,
       value.release_date.date AS date
FROM store_catalog
WHERE value IS NOT NULL AND value.steam_appid IS NOT NULL AND value.release_date IS NOT NULL
  AND value.release_date.coming_soon IS NOT NULL AND value.release_date.date IS NOT NULL
"""


def _one_spy_row_per_id(spy_rows: str) -> str:
    return (
        f"SELECT * FROM ({spy_rows}) QUALIFY row_number() OVER (PARTITION BY appid ORDER BY "
        + ", ".join(f"{f} ASC NULLS FIRST" for f in SPY_FIELDS[1:])
        + ") = 1"
    )


ONE_SPY_ROW_PER_ID_SQL = _one_spy_row_per_id(SPY_ROWS_SQL)

RELEASE_DATES_SQL = f"""
SELECT steam_appid, {_release_day('date')} AS release_date
FROM ({STORE_ROWS_SQL}) WHERE {_release_day('date')} IS NOT NULL
"""

KEPT_RELEASES_SQL = f"""
SELECT * FROM ({STORE_ROWS_SQL}) WHERE coming_soon OR {_release_day('date')} IS NOT NULL
"""


def games_from(spy_rows: str, store_rows: str) -> str:
    """One game per id found in both inputs, picked and parsed as the combine job does."""
    return f"""
WITH s AS ({_one_spy_row_per_id(spy_rows)}),
     r AS (SELECT * FROM ({store_rows})
           QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY coming_soon, date) = 1)
SELECT s.appid AS game_id, s.name, s.positive, s.negative, s.owners, s.ccu,
       {_release_day('r.date')} AS release_date
FROM s JOIN r ON s.appid = r.steam_appid
WHERE {_release_day('r.date')} IS NOT NULL
"""


GAMES_SQL = games_from(SPY_ROWS_SQL, STORE_ROWS_SQL)

UNMATCHED_IDS_SQL = f"""
WITH a AS (SELECT DISTINCT appid AS game_id FROM ({SPY_ROWS_SQL})),
     b AS (SELECT DISTINCT steam_appid AS game_id FROM ({STORE_ROWS_SQL}))
SELECT game_id, 'store' AS missing_side FROM a WHERE game_id NOT IN (SELECT game_id FROM b)
UNION ALL
SELECT game_id, 'spy' AS missing_side FROM b WHERE game_id NOT IN (SELECT game_id FROM a)
"""

_OWNERS_LOW = "TRY_CAST(trim(split_part(replace(owners, ',', ''), '.', 1)) AS BIGINT)"

RELEASED_BEFORE_2020_SQL = f"SELECT * FROM ({GAMES_SQL}) WHERE release_date < DATE '2020-01-01'"

WELL_REVIEWED_SQL = f"""
SELECT * FROM ({GAMES_SQL})
WHERE positive > 30000 AND positive + negative <> 0
  AND CAST(positive AS DOUBLE) / (positive + negative) > 0.8
"""

MANY_OWNERS_SQL = f"SELECT * FROM ({GAMES_SQL}) WHERE coalesce({_OWNERS_LOW} > 5000000, false)"

CHOSEN_GAMES_SQL = f"""
SELECT * FROM ({GAMES_SQL})
WHERE release_date < DATE '2020-01-01' AND positive > 30000 AND positive + negative <> 0
  AND CAST(positive AS DOUBLE) / (positive + negative) > 0.8
  AND ccu > 5000 AND coalesce({_OWNERS_LOW} > 5000000, false)
"""

FIRST_TWENTY_GAMES_SQL = f"""
SELECT game_id, name FROM ({CHOSEN_GAMES_SQL}) ORDER BY CAST(game_id AS VARCHAR) LIMIT 20
"""

TOP_TWENTY_BY_CCU_SQL = f"""
SELECT game_id, name, ccu, CAST(row_number() OVER (ORDER BY ccu DESC, game_id) AS INTEGER) AS rank
FROM ({CHOSEN_GAMES_SQL}) QUALIFY rank <= 20
"""

SPY_TEXT_ROWS_SQL = (
    "SELECT "
    + ", ".join(
        f"coalesce(CAST({f} AS VARCHAR), '') AS {f}" if f in ("price", "initialprice", "discount")
        else f"CAST({f} AS VARCHAR) AS {f}"
        for f in SPY_FIELDS
    )
    + f" FROM ({SPY_ROWS_SQL})"
)

STORE_TEXT_ROWS_SQL = f"""
SELECT CAST(steam_appid AS VARCHAR) AS steam_appid, date, CAST(coming_soon AS VARCHAR) AS coming_soon
FROM ({KEPT_RELEASES_SQL})
"""
