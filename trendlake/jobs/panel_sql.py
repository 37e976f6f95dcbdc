"""DuckDB SQL stating what the daily panel returns, used to test it."""

from trendlake.jobs.covid_sql import SPREAD_SQL
from trendlake.jobs.playcounts_sql import DAILY_STATS_AFTER_LATER_RUN_SQL, MONTH_LAST_DAILY_STATS_SQL
from trendlake.jobs.youtube_sql import VIDEO_DAILY_TOTALS_SQL

DAILY_PANEL_SQL = f"""
SELECT s.*, p.mostPopular, p.averageGamersCount, p.total, v.video_count, v.video_views, v.video_comments
FROM ({SPREAD_SQL}) s
LEFT JOIN ({MONTH_LAST_DAILY_STATS_SQL}) p ON p.date = s.date
LEFT JOIN ({VIDEO_DAILY_TOTALS_SQL}) v ON v.date = s.date
"""


def _pearson(x: str, y: str) -> str:
    paired = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN var_pop({x}) FILTER (WHERE {paired}) > 0 AND var_pop({y}) FILTER (WHERE {paired}) > 0 "
        f"THEN covar_pop({x}, {y}) / sqrt(var_pop({x}) FILTER (WHERE {paired}) * var_pop({y}) FILTER (WHERE {paired})) END"
    )


COUNTRY_CORRELATIONS_SQL = f"""
SELECT country,
       count(*) FILTER (WHERE new_cases IS NOT NULL AND total IS NOT NULL) AS player_days,
       {_pearson('new_cases', 'total')} AS players_corr,
       count(*) FILTER (WHERE new_cases IS NOT NULL AND video_views IS NOT NULL) AS video_days,
       {_pearson('new_cases', 'video_views')} AS views_corr
FROM ({DAILY_PANEL_SQL})
GROUP BY country
"""

PANEL_REFRESH_SQL = f"""
WITH d AS (SELECT date, count(*) AS n_rows FROM ({SPREAD_SQL}) GROUP BY 1)
SELECT d.date, n.mostPopular, n.averageGamersCount, n.total, o.mostPopular, o.averageGamersCount, o.total, n_rows
FROM d LEFT JOIN ({DAILY_STATS_AFTER_LATER_RUN_SQL}) n ON n.date = d.date LEFT JOIN ({MONTH_LAST_DAILY_STATS_SQL}) o ON o.date = d.date
WHERE (n.mostPopular, n.averageGamersCount, n.total) IS DISTINCT FROM (o.mostPopular, o.averageGamersCount, o.total)
"""
