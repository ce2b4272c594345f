"""DuckDB reference SQL for the ``segments`` queries whose results are uniquely determined.

The clustering computes all pairwise distances, so it only scales to a few thousand posts.
"""

from feedgauge.queries.inputs_sql import (
    CAPPED_POSTS_CTE,
    category_summary_sql,
    unpivot_sql,
    numeric_summary_sql,
)

_NUMERIC_COLUMNS = "likes comments shares followers text_length nbr_hashtags is_viral"
_CATEGORICAL_COLUMNS = "theme day_of_week time_of_day engagement_category"

_SCALED_CTE = f"""{CAPPED_POSTS_CTE},
categories AS {unpivot_sql("enriched", _CATEGORICAL_COLUMNS, "VARCHAR", "id,")},
levels AS (
    SELECT DISTINCT feature, value AS level FROM categories
    QUALIFY value > min(value) OVER (PARTITION BY feature)),
cells AS (
    FROM {unpivot_sql("enriched", _NUMERIC_COLUMNS, "BIGINT", "id,")}
    UNION ALL
    SELECT id, feature || '_' || level, (value IS NOT DISTINCT FROM level)::BIGINT
    FROM categories JOIN levels USING (feature)),
scaled AS (
    SELECT *, coalesce((value - avg(value) OVER f) / nullif(stddev_pop(value) OVER f, 0), 0) AS z
    FROM cells WINDOW f AS (PARTITION BY feature))"""

_CLUSTERED_CTE = f"""{_SCALED_CTE},
points AS (SELECT id, list(z ORDER BY feature) AS vector FROM scaled GROUP BY id),
near AS (
    SELECT a.id, b.id AS other
    FROM points a JOIN points b ON list_distance(a.vector, b.vector) <= 4.5),
core AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 28),
links AS (FROM near WHERE id IN (FROM core) AND other IN (FROM core)),
reached(origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)),
numbered AS (
    SELECT id AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS cluster
    FROM reached GROUP BY id),
labels AS (
    SELECT id, coalesce(min(cluster), -1)::INT AS cluster
    FROM near LEFT JOIN numbered USING (other) GROUP BY id),
clustered AS (FROM enriched JOIN labels USING (id))"""

STANDARDIZE_FEATURES = f"{_SCALED_CTE} SELECT id, feature, value, z FROM scaled"

SEGMENT_POSTS = f"""{_CLUSTERED_CTE}
SELECT id, likes, comments, shares, theme, followers, text_length, day_of_week, time_of_day,
       nbr_hashtags, is_viral, engagement_category, cluster
FROM clustered"""

CLUSTER_SIZES = f"""{_CLUSTERED_CTE}
SELECT cluster, count(*) AS count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, cluster)::INT AS rank
FROM clustered GROUP BY cluster"""

NOISE_POSTS = f"""{_CLUSTERED_CTE}
SELECT id, theme, likes, comments, shares, followers, text_length, nbr_hashtags, is_viral,
       engagement_category
FROM clustered WHERE cluster = -1"""

CLUSTER_NUMERIC_PROFILE = _CLUSTERED_CTE + numeric_summary_sql(
    "clustered", keys="cluster,"
)
CLUSTER_CATEGORY_PROFILE = _CLUSTERED_CTE + category_summary_sql(
    "clustered", keys="cluster,"
)

SEGMENT_HASHTAGS = f"""{_CLUSTERED_CTE},
tagged AS (SELECT DISTINCT id, cluster, lower(unnest(tags)) AS hashtag FROM clustered),
uses AS (
    SELECT cluster, hashtag, count(*) AS n_posts,
           sum(count(*)) OVER (PARTITION BY hashtag) / (SELECT count(*) FROM clustered) AS rate
    FROM tagged GROUP BY cluster, hashtag)
SELECT cluster, hashtag,
       row_number() OVER (PARTITION BY cluster ORDER BY rate * size - n_posts, hashtag)::INT
           AS rank,
       n_posts, n_posts / size / rate AS lift
FROM uses JOIN (SELECT cluster, count(*) AS size FROM clustered GROUP BY ALL) USING (cluster)
WHERE lift > 1 QUALIFY rank <= 5"""
