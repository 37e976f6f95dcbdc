"""DuckDB SQL stating what the trending video queries return, used to test them.

The category documents are read with DuckDB's JSON functions: an ``items``
member that is an array, and elements whose ``id`` and ``snippet.title`` are
JSON strings.
"""

from trendlake.jobs.covid_sql import CALENDAR_SQL
from trendlake.plans.youtube import VIDEO_RAW_COLUMNS


def int_or(c: str, default: int) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END, {default})"


WRITTEN_DAY = (
    "CASE WHEN regexp_full_match(substr(trending_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(trending_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

CATEGORY_ROWS_SQL = """
WITH d AS (SELECT source_file, document FROM category_docs
           WHERE json_valid(document) AND json_type(document) = 'OBJECT'
             AND json_type(document, '$.items') = 'ARRAY'),
     e AS (SELECT source_file, unnest(json_extract(document, '$.items[*]')) AS item FROM d)
SELECT source_file, json_extract_string(item, '$.id') AS id,
       json_extract_string(item, '$.snippet.title') AS title
FROM e
WHERE json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.snippet.title') = 'VARCHAR'
"""

_NAMES = f"""
SELECT id, title AS category_name FROM ({CATEGORY_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file, title) = 1
"""

ENRICHED_VIDEOS_SQL = f"""
SELECT v.video_id, v.title, {int_or('c.id', -1)} AS category_id, c.category_name,
       {int_or('v.comment_count', 0)} AS comment_count, {int_or('v.view_count', 0)} AS view_count,
       v.trending_date
FROM video_trending v JOIN ({_NAMES}) c ON v.categoryId = c.id
"""

CALENDAR_VIDEOS_SQL = f"""
SELECT * FROM ({ENRICHED_VIDEOS_SQL})
WHERE {WRITTEN_DAY} IN (SELECT date FROM ({CALENDAR_SQL}))
"""

VIDEO_DAILY_TOTALS_SQL = f"""
SELECT {WRITTEN_DAY} AS date, count(*) AS video_count, CAST(sum(view_count) AS BIGINT) AS video_views,
       CAST(sum(comment_count) AS BIGINT) AS video_comments
FROM ({CALENDAR_VIDEOS_SQL}) GROUP BY 1
"""

_OTHERS = [c for c in VIDEO_RAW_COLUMNS if c not in ("video_id", "trending_date")]

ONE_ROW_PER_VIDEO_DAY_SQL = (
    "SELECT * FROM video_trending QUALIFY row_number() OVER (PARTITION BY video_id, trending_date ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _OTHERS)
    + ") = 1"
)

VIDEO_TEXT_ROWS_SQL = (
    "SELECT "
    + ", ".join(f"replace(coalesce({c}, ''), chr(0), '') AS \"{c}\"" for c in VIDEO_RAW_COLUMNS)
    + " FROM video_trending"
)

CHANNEL_DAY_LEADERS_SQL = f"""
WITH c AS (
  SELECT {WRITTEN_DAY} AS date, channelId AS channel_id, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos
  FROM video_trending
  WHERE {WRITTEN_DAY} IS NOT NULL
  GROUP BY 1, 2),
d AS (SELECT *, CAST(sum(n_rows) OVER (PARTITION BY date) AS BIGINT) AS day_rows FROM c)
SELECT date, channel_id, n_rows, n_videos, day_rows
FROM d
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY n_rows DESC, channel_id) = 1
"""

CATEGORY_DAY_TOTALS_SQL = f"""
WITH c AS (
  SELECT {WRITTEN_DAY} AS date, category_id, category_name, count(*) AS n_rows,
         count(DISTINCT video_id) AS n_videos, CAST(sum(view_count) AS BIGINT) AS views,
         CAST(sum(comment_count) AS BIGINT) AS comments
  FROM ({ENRICHED_VIDEOS_SQL})
  WHERE {WRITTEN_DAY} IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY date) AS day_share FROM c
"""
