"""DuckDB SQL stating what the streaming jobs return once every row has arrived."""

from trendlake.jobs.covid_sql import SPREAD_SQL
from trendlake.jobs.landing_sql import SHAPE_ROWS_SQL
from trendlake.jobs.playcounts_sql import HISTORIES_SQL

SPREAD_FROM_STREAM_SQL = SPREAD_SQL
SHAPES_FROM_STREAM_SQL = SHAPE_ROWS_SQL
HISTORIES_FROM_STREAM_SQL = HISTORIES_SQL

VIDEO_DAY_CATEGORY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM video_trending),
     k AS (
       SELECT CASE WHEN regexp_full_match(substr(trending_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(substr(trending_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
              categoryId AS category_id, video_id,
              coalesce(CASE WHEN regexp_full_match(view_count, '-?[0-9]+') THEN TRY_CAST(view_count AS BIGINT) END, 0)
                AS views
       FROM r)
SELECT date, category_id, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos, CAST(sum(views) AS BIGINT) AS views
FROM k WHERE date IS NOT NULL AND category_id IS NOT NULL
GROUP BY date, category_id
"""
