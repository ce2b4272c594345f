"""DuckDB reference SQL for the results of the ``streams`` jobs once all input is processed."""

from feedgauge.queries.inputs_sql import (
    ALL_POSTS_CTE,
    ANALYSED_THEME_PREDICATE,
    DISTINCT_RAW_POSTS,
    ENGAGEMENT_EXPR,
    IDENTIFIABLE_PREDICATE,
    CANONICAL_THEME_EXPR,
    HASHTAGS_EXPR,
)
from feedgauge.queries.kpis_sql import KPI_SUITE_AFTER_LOADING

STREAM_INGEST_POSTS = f"SELECT * FROM {DISTINCT_RAW_POSTS}"

INCREMENTAL_REFRESH = KPI_SUITE_AFTER_LOADING

STREAM_THEME_ACTIVITY = f"""
SELECT date::DATE AS day, {CANONICAL_THEME_EXPR} AS theme, count(*) AS n_posts,
       sum({ENGAGEMENT_EXPR})::BIGINT AS total_engagement, sum(shares)::BIGINT AS total_shares
FROM {DISTINCT_RAW_POSTS} WHERE {ANALYSED_THEME_PREDICATE} AND date IS NOT NULL GROUP BY 1, 2"""

STREAM_TRENDING_HASHTAGS = f"""
WITH uses AS (
    SELECT captured_at::DATE AS day, lower(unnest({HASHTAGS_EXPR})) AS hashtag FROM {DISTINCT_RAW_POSTS}),
windows AS (
    SELECT window_start, hashtag, count(*) AS len
    FROM (SELECT day - unnest(range(7))::INT AS window_start, hashtag FROM uses) GROUP BY ALL)
SELECT w.window_start, w.hashtag,
       row_number() OVER (PARTITION BY w.window_start ORDER BY w.len DESC, w.hashtag)::INT AS rank,
       w.len, coalesce(p.len, 0) AS previous_len
FROM windows w LEFT JOIN windows p ON p.hashtag = w.hashtag AND p.window_start = w.window_start - 7
QUALIFY rank <= 15"""

STREAM_VIRAL_ALERTS = f"""{ALL_POSTS_CTE}
SELECT author_link, text, min(captured_at) AS first_seen_at, max(shares) AS peak_shares,
       (SELECT min_shares FROM thresholds) AS threshold
FROM {DISTINCT_RAW_POSTS}
WHERE {ANALYSED_THEME_PREDICATE} AND {IDENTIFIABLE_PREDICATE} AND shares >= (SELECT min_shares FROM thresholds)
GROUP BY author_link, text"""
