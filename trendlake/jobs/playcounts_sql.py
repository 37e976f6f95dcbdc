"""DuckDB SQL stating what the player-count queries return, used to test them.

The fill is written the direct way: a day spine per game joined to the last
sample of each month (and of each day), independent of the month-summary plan
used on Spark.
"""

from trendlake.jobs.covid_sql import CALENDAR_SQL
from trendlake.jobs.steam_sql import FIRST_TWENTY_GAMES_SQL, GAMES_SQL, MANY_OWNERS_SQL, ONE_SPY_ROW_PER_ID_SQL, RELEASED_BEFORE_2020_SQL
from trendlake.jobs.steam_sql import SPY_ROWS_SQL, STORE_ROWS_SQL, UNMATCHED_IDS_SQL, WELL_REVIEWED_SQL


def _latest(responses: str) -> str:
    return f"""
SELECT * FROM ({responses})
QUALIFY row_number() OVER (PARTITION BY game_id
    ORDER BY requested_at DESC, status ASC NULLS FIRST, body ASC NULLS FIRST, error ASC NULLS FIRST) = 1
"""


def _decoded(responses: str) -> str:
    return f"""
WITH r AS (
  SELECT game_id, requested_at,
         CASE WHEN regexp_full_match(body, '[\\[\\]0-9,\\s-]*')
              THEN try(json_transform_strict(body, '[["BIGINT"]]')) END AS a
  FROM ({responses}) WHERE error IS NULL)
SELECT game_id, requested_at,
       CASE WHEN a IS NOT NULL AND coalesce(list_bool_and(list_transform(a,
                 lambda p: p IS NOT NULL AND coalesce(list_bool_and(list_transform(p, lambda x: x IS NOT NULL)), true))), true)
            THEN list_transform(list_filter(a, lambda p: len(p) > 0), lambda p: {{'timestamp': p[1], 'count': p[-1]}})
            ELSE [] END AS playcounts
FROM r
"""


def _histories(responses: str) -> str:
    return f"SELECT game_id, playcounts FROM ({_decoded(_latest(responses))})"


def _samples(responses: str) -> str:
    return f"""
WITH h AS ({_histories(responses)}),
     u AS (SELECT game_id, generate_subscripts(playcounts, 1) AS pos, unnest(playcounts) AS s FROM h)
SELECT game_id, CAST(pos AS INTEGER) AS pos, s.timestamp AS timestamp,
       DATE '1970-01-01' + CAST(floor(s.timestamp / 86400000) AS INTEGER) AS date,
       s.count AS player_count
FROM u
"""


def _day_last(samples: str) -> str:
    return f"""
SELECT game_id, date, player_count FROM ({samples})
QUALIFY row_number() OVER (PARTITION BY game_id, date ORDER BY pos DESC) = 1
"""


def _month_last(samples: str) -> str:
    return f"""
SELECT game_id, CAST(date_trunc('month', date) AS DATE) AS month, player_count FROM ({samples})
QUALIFY row_number() OVER (PARTITION BY game_id, date_trunc('month', date) ORDER BY pos DESC) = 1
"""


def _spine(samples: str) -> str:
    return f"""
SELECT game_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
FROM (SELECT game_id, min(date) AS lo, max(date) AS hi FROM ({samples}) GROUP BY game_id)
"""


def _fill(samples: str, observed_first: bool) -> str:
    value = "coalesce(d.player_count, m.player_count)" if observed_first else "m.player_count"
    return f"""
SELECT s.game_id, s.date, {value} AS player_count
FROM ({_spine(samples)}) s
JOIN ({_month_last(samples)}) m ON m.game_id = s.game_id AND m.month = date_trunc('month', s.date)
LEFT JOIN ({_day_last(samples)}) d ON d.game_id = s.game_id AND d.date = s.date
"""


def _in_calendar(daily: str) -> str:
    return f"SELECT * FROM ({daily}) WHERE date IN (SELECT date FROM ({CALENDAR_SQL}))"


def _leaders(daily: str) -> str:
    return f"""
WITH d AS ({daily}),
     top AS (SELECT date, game_id FROM d
             QUALIFY row_number() OVER (PARTITION BY date ORDER BY player_count DESC, game_id) = 1),
     agg AS (SELECT date, CAST(sum(player_count) AS BIGINT) AS total, count(*) AS n FROM d GROUP BY date)
SELECT agg.date, top.game_id AS mostPopular, CAST(agg.total // agg.n AS BIGINT) AS averageGamersCount, agg.total
FROM agg JOIN top USING (date)
"""


_ALL = "SELECT * FROM chart_responses"
_CHOSEN = f"SELECT * FROM chart_responses WHERE game_id IN (SELECT game_id FROM ({FIRST_TWENTY_GAMES_SQL}))"

LATEST_RESPONSE_SQL = _latest(_ALL)
DECODED_RESPONSES_SQL = _decoded(_ALL)
TRANSPORT_ERRORS_SQL = f"SELECT game_id, requested_at, error FROM ({_latest(_ALL)}) WHERE error IS NOT NULL"
HISTORIES_SQL = _histories(_ALL)
SAMPLES_SQL = _samples(_ALL)
LAST_SAMPLE_PER_DAY_SQL = _day_last(SAMPLES_SQL)
LAST_SAMPLE_PER_MONTH_SQL = _month_last(SAMPLES_SQL)
DAILY_SPINE_SQL = _spine(SAMPLES_SQL)
FILL_MONTH_LAST_SQL = _fill(SAMPLES_SQL, observed_first=False)
FILL_OBSERVED_FIRST_SQL = _fill(SAMPLES_SQL, observed_first=True)
MONTH_LAST_ON_CALENDAR_SQL = _in_calendar(FILL_MONTH_LAST_SQL)
OBSERVED_FIRST_DAILY_STATS_SQL = _leaders(_in_calendar(FILL_OBSERVED_FIRST_SQL))
MONTH_LAST_DAILY_STATS_SQL = _leaders(MONTH_LAST_ON_CALENDAR_SQL)
CHOSEN_GAMES_DAILY_STATS_SQL = _leaders(_in_calendar(_fill(_samples(_CHOSEN), observed_first=False)))
SAMPLES_AS_TEXT_SQL = f"""
SELECT CAST(game_id AS VARCHAR) AS game_id, CAST(timestamp AS VARCHAR) AS timestamp,
       CAST(player_count AS VARCHAR) AS player_count
FROM ({SAMPLES_SQL})
"""

GAME_MONTHLY_PLAYERS_SQL = f"""
SELECT game_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_samples,
       min(player_count) AS min_players, avg(player_count) AS mean_players, max(player_count) AS peak_players,
       first(date ORDER BY player_count DESC, pos) AS peak_date, first(player_count ORDER BY pos DESC) AS last_players
FROM ({SAMPLES_SQL})
GROUP BY 1, 2
"""

GAME_DROPOUTS_SQL = f"""
WITH ids AS (SELECT appid AS game_id FROM ({SPY_ROWS_SQL}) UNION SELECT steam_appid FROM ({STORE_ROWS_SQL}))
SELECT game_id, n.name, CASE
  WHEN u.missing_side = 'spy' THEN 'no_statistics'
  WHEN u.missing_side = 'store' THEN 'no_store_record'
  WHEN game_id NOT IN (SELECT game_id FROM ({GAMES_SQL})) THEN 'no_release_date'
  WHEN game_id NOT IN (SELECT game_id FROM ({RELEASED_BEFORE_2020_SQL})) THEN 'too_recent'
  WHEN game_id NOT IN (SELECT game_id FROM ({WELL_REVIEWED_SQL})) THEN 'poorly_reviewed'
  WHEN game_id IN (SELECT game_id FROM ({GAMES_SQL}) WHERE ccu <= 5000) THEN 'few_players'
  WHEN game_id NOT IN (SELECT game_id FROM ({MANY_OWNERS_SQL})) THEN 'few_owners'
  WHEN game_id NOT IN (SELECT game_id FROM ({FIRST_TWENTY_GAMES_SQL})) THEN 'not_taken'
  WHEN game_id NOT IN (SELECT game_id FROM chart_responses) THEN 'not_requested'
  WHEN game_id IN (SELECT game_id FROM ({TRANSPORT_ERRORS_SQL})) THEN 'request_failed'
  WHEN game_id NOT IN (SELECT game_id FROM ({FILL_MONTH_LAST_SQL})) THEN 'no_history'
  WHEN game_id NOT IN (SELECT game_id FROM ({MONTH_LAST_ON_CALENDAR_SQL})) THEN 'outside_calendar'
  ELSE 'counted' END AS outcome
FROM ids LEFT JOIN ({UNMATCHED_IDS_SQL}) u USING (game_id)
LEFT JOIN (SELECT appid AS game_id, name FROM ({ONE_SPY_ROW_PER_ID_SQL})) n USING (game_id)
"""

_WITH_LATER_RUN = f"{_ALL} UNION ALL BY NAME SELECT game_id, requested_at, status, body, error FROM chart_request_log"
DAILY_STATS_AFTER_LATER_RUN_SQL = _leaders(_in_calendar(_fill(_samples(_WITH_LATER_RUN), observed_first=False)))
