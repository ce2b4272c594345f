"""DuckDB reference SQL for the ``features`` queries."""

from feedgauge.queries.inputs_sql import (
    ALL_POSTS_CTE,
    ANALYSED_THEME_PREDICATE,
    CAPPED_POSTS_CTE,
    DISTINCT_RAW_POSTS,
    ENGAGEMENT_EXPR,
    add_features_sql,
    nearest_rank_sql,
)

TRANSFORM_POSTS = (
    f"{CAPPED_POSTS_CTE} SELECT * EXCLUDE (time_of_day, tags) FROM enriched"
)

POST_FEATURES = f"""
SELECT id, engagement_total, text_length, day_of_week, hour, time_of_day, hashtags, nbr_hashtags
FROM {add_features_sql("posts")}"""

POST_SENTIMENT = r"""
WITH senses AS (SELECT lower(word) AS token, avg(polarity) AS polarity FROM lexicon GROUP BY 1),
tokens AS (SELECT id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+'))) AS token FROM posts)
SELECT id, count(polarity) AS matched_words,
       if(abs(avg(polarity)) >= 1e-9, avg(polarity), 0) AS sentiment
FROM posts LEFT JOIN tokens USING (id) LEFT JOIN senses USING (token) GROUP BY id"""

COHORT_THRESHOLDS = f"""{ALL_POSTS_CTE}
SELECT 'shares' AS measure, min_shares AS threshold, (SELECT count(*) FROM enriched) AS n_posts,
       (SELECT count(*) FROM enriched WHERE shares >= min_shares) AS n_reaching,
       (SELECT count(*) FROM enriched WHERE shares = min_shares) AS n_tied
FROM thresholds
UNION ALL
SELECT 'engagement', min_engagement, (SELECT count(*) FROM enriched),
       (SELECT count(*) FROM enriched WHERE engagement_total >= min_engagement),
       (SELECT count(*) FROM enriched WHERE engagement_total = min_engagement)
FROM thresholds"""

VIRAL_POSTS = f"""{ALL_POSTS_CTE}
SELECT id, author_link, date, theme, shares, followers, engagement_total
FROM enriched WHERE is_viral"""

HIGH_ENGAGEMENT_POSTS = f"""{ALL_POSTS_CTE}
SELECT id, theme, followers, likes, engagement_total
FROM enriched WHERE engagement_category = 'Fort'"""

LABEL_CHANGES_AFTER_LOAD = f"""
WITH loaded AS (
    SELECT false AS is_new, coalesce(shares, 0) AS viral, {ENGAGEMENT_EXPR} AS engagement
    FROM posts WHERE {ANALYSED_THEME_PREDICATE}
    UNION ALL
    SELECT true, shares, {ENGAGEMENT_EXPR} FROM {DISTINCT_RAW_POSTS} WHERE {ANALYSED_THEME_PREDICATE}),
measured AS (UNPIVOT loaded ON viral, engagement INTO NAME cohort VALUE value),
earlier AS (
    SELECT cohort, {nearest_rank_sql("value")} AS old_threshold
    FROM measured WHERE NOT is_new GROUP BY cohort),
later AS (SELECT cohort, {nearest_rank_sql("value")} AS new_threshold FROM measured GROUP BY cohort)
SELECT cohort, if(is_new, 'new', if(value >= old_threshold, 'in', 'out')) AS status_before,
       if(value >= new_threshold, 'in', 'out') AS status_after, count(*) AS n_posts,
       old_threshold, new_threshold
FROM measured LEFT JOIN earlier USING (cohort) JOIN later USING (cohort) GROUP BY ALL"""

THRESHOLD_BACKFILL = f"""{ALL_POSTS_CTE},
months AS (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM prepared),
so_far AS (SELECT * FROM months JOIN prepared ON date_trunc('month', date) <= month),
monthly AS (
    SELECT month, {nearest_rank_sql("shares")} AS share_threshold,
           {nearest_rank_sql("engagement_total")} AS engagement_threshold
    FROM so_far GROUP BY month)
SELECT month, count(*) AS nbre_postes, share_threshold, engagement_threshold,
       count(*) FILTER (shares >= share_threshold) AS nbre_viraux,
       count(*) FILTER (engagement_total >= engagement_threshold) AS nbre_fort
FROM so_far JOIN monthly USING (month) GROUP BY ALL"""
