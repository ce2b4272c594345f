"""DuckDB reference SQL for the ``insights`` queries that do not need a fitted model."""

from feedgauge.queries.features_sql import POST_SENTIMENT
from feedgauge.queries.inputs_sql import (
    ALL_POSTS_CTE,
    ENGAGEMENT_EXPR,
    IDENTIFIABLE_PREDICATE,
    CANONICAL_THEME_EXPR,
    HASHTAGS_EXPR,
)

_PERFORMANCE_AGGREGATES = """count(*) AS n_posts, avg(is_viral::INT) AS viral_rate,
       avg(engagement_total) AS mean_engagement"""


def _top_items_sql(item_expr: str, group_key: str, relation: str, top_n: int) -> str:
    return f"""(
    SELECT {group_key}, array_to_string(list(item ORDER BY n DESC, item)[:{top_n}], ', ') AS items
    FROM (SELECT {group_key}, item, count(*) AS n
          FROM (SELECT {group_key}, {item_expr} AS item FROM {relation}) GROUP BY ALL)
    GROUP BY {group_key})"""


COHORT_COMPARISON = f"""{ALL_POSTS_CTE}
SELECT cohort, count(*) AS n_posts,
       count(*) FILTER (is_viral AND engagement_category = 'Fort') AS n_in_both,
       avg(text_length) AS mean_text_length, avg(followers) AS mean_followers,
       t.items AS top_themes, coalesce(h.items, '') AS top_hashtags
FROM members JOIN {_top_items_sql("theme", "cohort", "members", 3)} t USING (cohort)
LEFT JOIN {_top_items_sql("lower(unnest(tags))", "cohort", "members", 3)} h USING (cohort)
GROUP BY ALL"""

THEME_PLAYBOOK = f"""{ALL_POSTS_CTE},
successes AS (SELECT * FROM enriched WHERE engagement_category = 'Fort'),
best AS (
    SELECT theme, day_of_week AS best_day, time_of_day AS best_time,
           avg(engagement_total) AS best_mean_engagement
    FROM successes WHERE date IS NOT NULL GROUP BY theme, day_of_week, time_of_day
    QUALIFY row_number() OVER (
        PARTITION BY theme ORDER BY best_mean_engagement DESC, best_day, best_time) = 1)
SELECT theme, count(*) AS n_fort, median(text_length) AS median_text_length, best_day, best_time,
       best_mean_engagement, coalesce(items, '') AS top_hashtags
FROM successes LEFT JOIN best USING (theme)
LEFT JOIN {_top_items_sql("lower(unnest(tags))", "theme", "successes", 5)} USING (theme)
GROUP BY ALL"""

SLOT_PLAYBOOK = f"""{ALL_POSTS_CTE},
items AS (
    SELECT cohort, day_of_week, time_of_day, 'theme' AS kind, theme AS item FROM members
    UNION ALL
    SELECT cohort, day_of_week, time_of_day, 'hashtag', lower(unnest(tags)) FROM members),
lists AS (
    SELECT cohort, day_of_week, time_of_day,
           list(item ORDER BY n DESC, item) FILTER (kind = 'theme') AS themes,
           list(item ORDER BY n DESC, item) FILTER (kind = 'hashtag') AS tags
    FROM (SELECT cohort, day_of_week, time_of_day, kind, item, count(*) AS n
          FROM items GROUP BY ALL)
    GROUP BY ALL),
means AS (
    SELECT cohort, day_of_week, time_of_day, count(*) AS count,
           avg(engagement_total) AS mean_engagement_total, avg(shares) AS mean_shares
    FROM members GROUP BY ALL)
SELECT means.*, array_to_string(themes[:3], ', ') AS top_themes,
       coalesce(array_to_string(tags[:3], ', '), '') AS top_hashtags
FROM means JOIN lists USING (cohort, day_of_week, time_of_day)"""

AUTHOR_PERFORMANCE = f"""{ALL_POSTS_CTE}
SELECT author_link, count(*) AS n_posts, count(*) FILTER (is_viral) AS n_viral,
       sum(engagement_total)::BIGINT AS total_engagement,
       median(engagement_total) AS median_engagement,
       first(id ORDER BY engagement_total DESC, id) AS best_post_id,
       arg_max(followers, id) AS followers, rank() OVER (ORDER BY total_engagement DESC) AS rank
FROM enriched WHERE author_link <> 'N/A' GROUP BY author_link"""

AUDIENCE_LENGTH_GRID = f"""{ALL_POSTS_CTE}
SELECT CASE WHEN followers < 1 THEN 0 ELSE pow(10, floor(log10(followers))) END::BIGINT
           AS follower_band,
       least(text_length // 50 * 50, 300)::INT AS length_band, {_PERFORMANCE_AGGREGATES},
       median(engagement_total) AS median_engagement
FROM enriched GROUP BY ALL"""

THEME_TAG_ALIGNMENT = f"""{ALL_POSTS_CTE},
aligned AS (
    SELECT id FROM (SELECT id, theme, lower(unnest(tags)) AS tag FROM enriched)
    WHERE tag = '#' || lower(theme) OR (tag = '#ai' AND theme = 'IA')),
tagged AS (
    SELECT *, CASE WHEN id IN (FROM aligned) THEN 'aligned'
                   WHEN nbr_hashtags > 0 THEN 'other' ELSE 'none' END AS tagging
    FROM enriched)
SELECT theme, tagging, {_PERFORMANCE_AGGREGATES} FROM tagged GROUP BY ALL"""

SENTIMENT_IMPACT = f"""{ALL_POSTS_CTE}
SELECT theme, ['negative', 'neutral', 'positive'][sign(sentiment) + 2] AS tone, {_PERFORMANCE_AGGREGATES}
FROM enriched JOIN ({POST_SENTIMENT}) USING (id) GROUP BY ALL"""

_GAIN_AGGREGATES = ", ".join(
    f"arg_max(coalesce({metric}, 0), id) - arg_min(coalesce({metric}, 0), id) AS {metric}_gain"
    for metric in ("likes", "comments", "shares")
)
ENGAGEMENT_GROWTH = f"""
SELECT min(id) AS first_id, max(id) AS last_id, author_link, count(*) AS n_captures,
       count(DISTINCT theme) AS n_themes, {_GAIN_AGGREGATES}
FROM posts WHERE {IDENTIFIABLE_PREDICATE} GROUP BY author_link, text HAVING count(*) > 1"""

_NORMALIZED_TEXT_EXPR = r"""lower(array_to_string(regexp_extract_all(
               regexp_replace(text, '#[\p{L}\p{N}_]+', '', 'g'), '[\p{L}\p{N}]+'), ' '))"""
RECYCLED_POST_GAIN = f"""
WITH publications AS (
    SELECT id, author_link, date, {ENGAGEMENT_EXPR} AS engagement, {_NORMALIZED_TEXT_EXPR} AS wording
    FROM posts WHERE {IDENTIFIABLE_PREDICATE} AND date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY author_link, text))
SELECT p.id, o.id AS original_id, (p.date::DATE - o.date::DATE)::INT AS days_later,
       p.engagement - o.engagement AS engagement_gain
FROM publications p JOIN publications o USING (author_link, wording)
WHERE wording <> '' AND p.date::DATE - o.date::DATE BETWEEN 14 AND 21
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY o.date DESC, o.id DESC) = 1"""

BACKTEST_ADVICE = f"""{ALL_POSTS_CTE},
dated AS (SELECT *, date_trunc('month', date)::DATE AS month FROM prepared WHERE date IS NOT NULL),
choices AS (
    SELECT id, month, engagement_total,
           unnest(['theme', 'slot', 'length', 'nbr_hashtags']) AS factor,
           unnest([theme, day_of_week || '|' || time_of_day,
                   least(text_length // 50 * 50, 300)::VARCHAR, nbr_hashtags::VARCHAR]) AS choice
    FROM dated
    UNION
    SELECT id, month, engagement_total, 'hashtag', lower(unnest(tags)) FROM dated),
months AS (
    SELECT month, avg(engagement_total) AS usual,
           (SELECT avg(engagement_total) FROM dated e WHERE e.month < d.month) AS past_usual
    FROM dated d GROUP BY month),
compared AS (
    SELECT m.*, factor, choice,
           count(*) FILTER (c.month < m.month) AS past_posts,
           avg(engagement_total) FILTER (c.month < m.month) AS past_mean,
           count(*) FILTER (c.month = m.month) AS n_posts,
           avg(engagement_total) FILTER (c.month = m.month) AS mean
    FROM months m JOIN choices c ON c.month <= m.month GROUP BY ALL)
SELECT month, factor, choice, past_posts, past_mean / nullif(past_usual, 0) AS past_lift,
       row_number() OVER (PARTITION BY month, factor ORDER BY past_mean DESC, choice) AS past_rank,
       n_posts, mean / nullif(usual, 0) AS lift
FROM compared WHERE past_posts > 0 AND n_posts > 0"""

SUGGEST_HASHTAGS = f"""{ALL_POSTS_CTE},
best AS (
    SELECT theme, list_distinct([lower(tag) FOR tag IN tags]) AS tags
    FROM enriched WHERE is_viral OR engagement_category = 'Fort'),
new AS (
    SELECT batch, row_pos, {CANONICAL_THEME_EXPR} AS theme,
           coalesce([lower(tag) FOR tag IN {HASHTAGS_EXPR}], []) AS own
    FROM (SELECT DISTINCT * FROM raw_posts)),
votes AS (
    SELECT batch, row_pos, own, unnest(tags) AS hashtag,
           len(list_intersect(tags, own)) + coalesce(best.theme = new.theme, false)::INT AS weight
    FROM new, best WHERE weight > 0)
SELECT batch, row_pos,
       row_number() OVER (
           PARTITION BY batch, row_pos ORDER BY sum(weight) DESC, hashtag)::INT AS rank,
       hashtag, sum(weight)::BIGINT AS score
FROM votes WHERE NOT list_contains(own, hashtag)
GROUP BY batch, row_pos, hashtag QUALIFY rank <= 5"""
