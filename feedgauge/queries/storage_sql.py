"""DuckDB reference SQL for the ``storage`` queries that are fully specified and parse no CSV."""

from feedgauge.queries.inputs_sql import (
    DISTINCT_RAW_POSTS,
    IDENTIFIABLE_PREDICATE,
    TYPED_RAW_POSTS,
    cast_timestamp_sql,
    build_enrichment_cte,
    is_number_sql,
)

_VALIDATION_CTE = f"""
WITH present AS (
    SELECT *, coalesce(trim(author, ' '), '') IN ('', 'N/A') AS missing_author,
           coalesce(trim(author_link, ' '), '') IN ('', 'N/A') AS missing_link,
           coalesce(trim(text, ' '), '') IN ('', 'N/A') AS missing_text,
           coalesce(trim(theme, ' '), '') IN ('', 'N/A') AS missing_theme,
           coalesce(trim(date, ' '), '') IN ('', 'N/A') AS missing_date
    FROM raw_posts),
checked AS (
    SELECT *, NOT missing_date AND {cast_timestamp_sql("date")} IS NULL AS bad_date,
           ({is_number_sql("likes")} AND {is_number_sql("comments")} AND {is_number_sql("shares")}
            AND {is_number_sql("followers")}) IS NOT TRUE AS bad_number,
           NOT missing_link AND NOT missing_text AND row_number() OVER (
               PARTITION BY author_link, text ORDER BY captured_at, batch, row_pos
           ) > 1 AS duplicates
    FROM present)"""

_VALIDATION_RULES = (
    "missing_author missing_link missing_text missing_theme missing_date "
    "bad_date bad_number duplicates"
).split()

VALIDATE_POSTS = f"""{_VALIDATION_CTE}
SELECT batch, count(*) AS n_rows,
       {", ".join(f"count(*) FILTER ({rule}) AS {rule}" for rule in _VALIDATION_RULES)}
FROM checked GROUP BY batch"""

INVALID_POSTS = f"""{_VALIDATION_CTE}
SELECT batch, row_pos,
       concat_ws(',', {", ".join(f"if({rule}, '{rule}', NULL)" for rule in _VALIDATION_RULES)}) AS broken_rules
FROM checked WHERE {" OR ".join(_VALIDATION_RULES)}"""

SNAPSHOT_POSTS = """
SELECT * REPLACE (coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments,
                  coalesce(shares, 0) AS shares, coalesce(followers, 0) AS followers)
FROM posts"""

_HISTORY_BY_ORIGIN = f"""(
    SELECT * REPLACE (id::VARCHAR AS id) FROM ({SNAPSHOT_POSTS})
    UNION ALL
    SELECT batch || '|' || row_pos, * EXCLUDE (batch, row_pos, captured_at)
    FROM {DISTINCT_RAW_POSTS})"""

# Expected result of the daily database run, omitting generated ids as their values are unspecified.
LABELLED_HISTORY = f"""{build_enrichment_cte(_HISTORY_BY_ORIGIN)}
SELECT history.*, is_viral, engagement_category
FROM {_HISTORY_BY_ORIGIN} history LEFT JOIN enriched USING (id)"""

WRITE_BATCH_FILES = """
WITH written AS (
    SELECT DISTINCT batch, row_pos, nullif(author, '') AS author,
           nullif(author_link, '') AS author_link, nullif(text, '') AS text,
           nullif(date, '') AS date, nullif(likes, '') AS likes, nullif(comments, '') AS comments,
           nullif(shares, '') AS shares, nullif(theme, '') AS theme
    FROM raw_posts)
SELECT 'run' AS layout, batch, NULL::BIGINT AS row_index, * EXCLUDE (batch, row_pos) FROM written
UNION ALL
SELECT 'theme', batch, row_number() OVER (PARTITION BY batch, theme ORDER BY row_pos) - 1,
       * EXCLUDE (batch, row_pos)
FROM written"""

UPSERT_POSTS = f"""
WITH old AS (
    SELECT * FROM posts WHERE {IDENTIFIABLE_PREDICATE}
    QUALIFY id = max(id) OVER (PARTITION BY author_link, text)),
new AS (
    SELECT * FROM {TYPED_RAW_POSTS} WHERE {IDENTIFIABLE_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY author_link, text ORDER BY captured_at DESC, batch DESC, row_pos DESC) = 1)
SELECT author_link, text, old.id AS stored_id, coalesce(new.likes, old.likes, 0) AS likes,
       coalesce(new.comments, old.comments, 0) AS comments,
       coalesce(new.shares, old.shares, 0) AS shares,
       if(new.batch IS NULL, old.theme, new.theme) AS theme,
       CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.batch IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM old FULL JOIN new USING (author_link, text)"""
