"""DuckDB reference SQL for the exact (non-approximate) ``hashtags`` queries."""

from feedgauge.queries.inputs_sql import ALL_POSTS_CTE, ENGAGEMENT_EXPR, HASHTAGS_EXPR

EXPLODE_HASHTAGS = f"""
SELECT id, unnest(range(len({HASHTAGS_EXPR})))::INT AS tag_pos, lower(unnest({HASHTAGS_EXPR})) AS hashtag
FROM posts"""

HASHTAG_LIFT = f"""{ALL_POSTS_CTE}
SELECT hashtag, count(*) AS n_posts, count(*) FILTER (is_viral) AS n_viral,
       avg(engagement_total) AS mean_engagement,
       avg(is_viral::INT) / (SELECT avg(is_viral::INT) FROM enriched) AS lift
FROM (SELECT DISTINCT id, is_viral, engagement_total, lower(unnest(tags)) AS hashtag FROM enriched)
GROUP BY hashtag"""

_HASHTAG_PAIRS_CTE = f"""
WITH RECURSIVE uses AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS uses
    FROM (SELECT DISTINCT id, {ENGAGEMENT_EXPR} AS engagement, lower(unnest({HASHTAGS_EXPR})) AS hashtag
          FROM posts)),
pairs AS (
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n_posts,
           avg(a.engagement) AS mean_engagement, a.uses + b.uses - count(*) AS either
    FROM uses a JOIN uses b ON a.id = b.id AND a.hashtag < b.hashtag
    GROUP BY a.hashtag, b.hashtag, a.uses, b.uses HAVING count(*) >= 3)"""

HASHTAG_PAIRS = f"{_HASHTAG_PAIRS_CTE} SELECT * EXCLUDE (either), n_posts / either AS jaccard FROM pairs"

HASHTAG_COMMUNITIES = f"""{_HASHTAG_PAIRS_CTE},
links AS (
    SELECT unnest([hashtag_a, hashtag_b]) AS hashtag, unnest([hashtag_b, hashtag_a]) AS other
    FROM pairs WHERE 10 * n_posts >= either),
reached(origin, hashtag) AS (
    SELECT hashtag, hashtag FROM links GROUP BY hashtag HAVING hashtag < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (hashtag)),
families AS (SELECT hashtag, min(origin) AS community FROM reached GROUP BY hashtag)
SELECT hashtag, community, count(*) OVER (PARTITION BY community) AS community_size, uses AS n_posts
FROM families JOIN (SELECT DISTINCT hashtag, uses FROM uses) USING (hashtag)"""
