"""DuckDB SQL stating what the trend queries return, used to test them."""

from trendlake.jobs.covid_sql import ONE_ROW_PER_COUNTRY_DAY_SQL
from trendlake.jobs.playcounts_sql import FILL_OBSERVED_FIRST_SQL
from trendlake.jobs.steam_sql import GAMES_SQL
from trendlake.jobs.youtube_sql import ONE_ROW_PER_VIDEO_DAY_SQL, WRITTEN_DAY, int_or
from trendlake.plans.youtube import VIDEO_RAW_COLUMNS

_ROWS = f"""
SELECT *, {WRITTEN_DAY} AS date, {int_or('view_count', 0)} AS views FROM video_trending WHERE {WRITTEN_DAY} IS NOT NULL
"""

VIDEO_TRENDING_RUNS_SQL = f"""
WITH d AS (SELECT video_id, date, max(views) AS views FROM ({_ROWS}) GROUP BY 1, 2),
     starts AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d e WHERE e.video_id = d.video_id AND e.date = d.date - 1)),
     ends AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d e WHERE e.video_id = d.video_id AND e.date = d.date + 1))
SELECT s.video_id, s.date AS first_day, e.date AS last_day, e.date - s.date + 1 AS n_days, e.views - s.views AS views_gained
FROM starts s JOIN ends e ON s.video_id = e.video_id AND e.date >= s.date
QUALIFY row_number() OVER (PARTITION BY s.video_id, s.date ORDER BY e.date) = 1
"""

TAG_EPIDEMIC_CORRELATION_SQL = f"""
WITH v AS ({_ROWS}),
     c AS (SELECT date, avg(new_cases_per_million) AS x FROM ({ONE_ROW_PER_COUNTRY_DAY_SQL}) GROUP BY 1),
     days AS (SELECT date, x, count(DISTINCT video_id) AS n FROM v JOIN c USING (date) GROUP BY 1, 2),
     t AS (SELECT DISTINCT date, video_id, unnest(string_split(lower(tags), '|')) AS tag
           FROM v SEMI JOIN days USING (date) WHERE lower(tags) != '[none]'),
     per_tag AS (SELECT tag, count(DISTINCT date) AS n_days, count(DISTINCT video_id) AS n_videos
                 FROM t WHERE tag != '' GROUP BY 1),
     per_day AS (SELECT tag, date, count(*) AS k FROM t GROUP BY 1, 2),
     xy AS (SELECT p.tag, d.x, coalesce(k, 0) / d.n AS y
            FROM per_tag p CROSS JOIN days d LEFT JOIN per_day q ON q.tag = p.tag AND q.date = d.date)
SELECT tag, any_value(n_days), any_value(n_videos),
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM xy JOIN per_tag USING (tag) GROUP BY tag
"""


def _padded(text: str) -> str:
    return f"' ' || array_to_string(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}]+'), ' ') || ' '"


GAME_VIDEO_MENTIONS_SQL = f"""
WITH g AS (SELECT game_id, {_padded('name')} AS name FROM ({GAMES_SQL})),
     t AS (SELECT date, video_id, {_padded('title')} AS title, max(views) AS views
           FROM ({_ROWS}) WHERE title IS NOT NULL GROUP BY 1, 2, 3),
     m AS (SELECT game_id, date, video_id, max(views) AS views
           FROM g JOIN t ON g.name != '  ' AND contains(t.title, g.name) GROUP BY 1, 2, 3),
     s AS (SELECT game_id, date, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS views FROM m GROUP BY 1, 2)
SELECT s.*, f.player_count FROM s LEFT JOIN ({FILL_OBSERVED_FIRST_SQL}) f USING (game_id, date)
"""

_DESCRIBED = [c for c in VIDEO_RAW_COLUMNS if c not in ("video_id", "trending_date", "view_count", "likes", "dislikes", "comment_count")]

VIDEO_VERSIONS_SQL = f"""
WITH d AS (SELECT *, {WRITTEN_DAY} AS date FROM ({ONE_ROW_PER_VIDEO_DAY_SQL}) WHERE {WRITTEN_DAY} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY video_id, {WRITTEN_DAY} ORDER BY trending_date) = 1),
     n AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY date)
                     - row_number() OVER (PARTITION BY video_id, {", ".join(_DESCRIBED)} ORDER BY date) AS version FROM d)
SELECT video_id, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days, {", ".join(_DESCRIBED)}
FROM n GROUP BY video_id, version, {", ".join(_DESCRIBED)}
"""

GAME_EPIDEMIC_LAGS_SQL = f"""
WITH c AS (SELECT date, avg(new_cases_per_million) AS x FROM ({ONE_ROW_PER_COUNTRY_DAY_SQL}) GROUP BY 1),
     l AS (SELECT CAST(range AS INTEGER) AS lag_days FROM range(29)),
     p AS (SELECT game_id, lag_days, x, CAST(player_count AS DOUBLE) AS y
           FROM ({FILL_OBSERVED_FIRST_SQL}) f CROSS JOIN l JOIN c ON c.date = f.date - lag_days)
SELECT game_id, lag_days, count(*) AS n_days, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM p GROUP BY 1, 2
"""
