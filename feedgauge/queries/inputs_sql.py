"""DuckDB SQL fragments shared by the reference queries.

The queries are written for clarity, not for scale, and share no code with the Spark jobs.
"""

from __future__ import annotations

ANALYSED_THEME_PREDICATE = "theme <> 'hackathonsport'"
IDENTIFIABLE_PREDICATE = "author_link NOT IN ('', 'N/A') AND text NOT IN ('', 'N/A')"
ENGAGEMENT_EXPR = "coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0)"
HASHTAGS_EXPR = r"regexp_extract_all(text, '#[\p{L}\p{N}_]+')"
CANONICAL_THEME_EXPR = """
    CASE WHEN theme IN ('DataScience', 'DataScienceInnovation') THEN 'IA'
         WHEN theme IN ('Innovation', 'Devoloppement') THEN 'Technology'
         ELSE theme END"""


def is_number_sql(column: str) -> str:
    """Build a predicate that checks whether a string column holds a decimal number."""
    return rf"regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def cast_count_sql(column: str) -> str:
    """Build an expression that casts a string column to BIGINT, or 0 if null or invalid."""
    cast_expr = f"TRY_CAST(trunc(TRY_CAST({column} AS DOUBLE)) AS BIGINT)"
    return f"coalesce(CASE WHEN {is_number_sql(column)} THEN {cast_expr} END, 0)"


def cast_timestamp_sql(column: str) -> str:
    """Build an expression that casts a string column to TIMESTAMP, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    matches_format = f"regexp_full_match({column}, '{pattern}')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({column} AS TIMESTAMP) END"


def nearest_rank_sql(column: str, quantile: float = 0.9) -> str:
    """Build an aggregate that returns the non-null value at the rank nearest to ``quantile``."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return f"({sorted_values})[floor({quantile}::DOUBLE * (count({column}) - 1) + 0.5)::BIGINT + 1]"


def add_features_sql(relation: str) -> str:
    """Build a subquery that adds feature columns to a relation of posts."""
    return f"""(
    SELECT id, author, author_link, text, date,
           coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments,
           coalesce(shares, 0) AS shares, theme, coalesce(followers, 0) AS followers,
           {ENGAGEMENT_EXPR} AS engagement_total,
           len(string_split(text, ' ')) AS text_length,
           isodow(date)::INT AS day_of_week, hour(date)::INT AS hour,
           CASE WHEN hour(date) BETWEEN 6 AND 8 THEN 'Tôt le matin'
                WHEN hour(date) BETWEEN 9 AND 11 THEN 'Milieu de matinée'
                WHEN hour(date) BETWEEN 12 AND 16 THEN 'Après-midi'
                WHEN hour(date) BETWEEN 17 AND 19 THEN 'Fin de journée'
                WHEN date IS NOT NULL THEN 'Soir' END AS time_of_day,
           {HASHTAGS_EXPR} AS tags,
           coalesce(array_to_string({HASHTAGS_EXPR}, ' '), '') AS hashtags,
           len({HASHTAGS_EXPR}) AS nbr_hashtags
    FROM {relation})"""


def build_enrichment_cte(relation: str = "posts", cap: int | None = None) -> str:
    """Build a WITH clause defining ``enriched`` and ``members`` (one row per post and cohort)."""
    sample_rank = "row_number() OVER (PARTITION BY theme ORDER BY md5('42:' || id))"
    sample_clause = f"QUALIFY theme <> 'IA' OR {sample_rank} <= {cap}" if cap else ""
    return f"""
WITH RECURSIVE merged AS (SELECT * REPLACE ({CANONICAL_THEME_EXPR} AS theme) FROM {relation} WHERE {ANALYSED_THEME_PREDICATE}),
kept AS (SELECT * FROM merged {sample_clause}),
prepared AS {add_features_sql("kept")},
thresholds AS (
    SELECT {nearest_rank_sql("shares")} AS min_shares,
           {nearest_rank_sql("engagement_total")} AS min_engagement
    FROM prepared),
enriched AS (
    SELECT *, shares >= (SELECT min_shares FROM thresholds) AS is_viral,
           CASE WHEN engagement_total >= (SELECT min_engagement FROM thresholds)
                THEN 'Fort' ELSE 'Faible' END AS engagement_category
    FROM prepared),
members AS (
    SELECT 'viral' AS cohort, * FROM enriched WHERE is_viral
    UNION ALL
    SELECT 'engagement', * FROM enriched WHERE engagement_category = 'Fort')"""


def unpivot_sql(relation: str, features: str, value_type: str, keys: str = "") -> str:
    """Build a subquery that unpivots space-separated ``features`` into (feature, value) rows.

    Without ``keys``, a null row is added per feature so that every feature appears even when
    the relation is empty.
    """
    selects = (
        f"SELECT {keys} '{name}' AS feature, {name}::{value_type} AS value FROM {relation}"
        + ("" if keys else f" UNION ALL SELECT '{name}', NULL")
        for name in features.split()
    )
    return f"({' UNION ALL '.join(selects)})"


def numeric_summary_sql(relation: str, keys: str = "") -> str:
    """Build a query that computes summary statistics for the numeric features.

    ``keys`` lists the grouping columns, each with a trailing comma.
    """
    features = "likes comments shares followers text_length nbr_hashtags day_of_week"
    return f"""
SELECT {keys} feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM {unpivot_sql(relation, features, "BIGINT", keys)} GROUP BY {keys} feature"""


def category_summary_sql(
    relation: str,
    features: str = "theme time_of_day is_viral engagement_category",
    keys: str = "",
) -> str:
    """Build a query that computes summary statistics for categorical features.

    ``keys`` has the same format as in ``numeric_summary_sql``.
    """
    return f"""
SELECT {keys} feature, sum(n)::BIGINT AS count, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top, nullif(max(n), 0) AS freq
FROM (SELECT {keys} feature, value, count(value) AS n
      FROM {unpivot_sql(relation, features, "VARCHAR", keys)} GROUP BY {keys} feature, value)
GROUP BY {keys} feature"""


ALL_POSTS_CTE = build_enrichment_cte()
CAPPED_POSTS_CTE = build_enrichment_cte(cap=220)

TYPED_RAW_POSTS = f"""(
    SELECT batch, row_pos, captured_at, author, author_link, coalesce(text, 'N/A') AS text,
           {cast_timestamp_sql("date")} AS date, {cast_count_sql("likes")} AS likes,
           {cast_count_sql("comments")} AS comments, {cast_count_sql("shares")} AS shares,
           theme, {cast_count_sql("followers")} AS followers
    FROM raw_posts)"""
DISTINCT_RAW_POSTS = f"(SELECT DISTINCT * FROM {TYPED_RAW_POSTS})"
