"""DuckDB reference SQL for the ``exploration`` queries that have exact results."""

from feedgauge.queries.inputs_sql import (
    ALL_POSTS_CTE,
    category_summary_sql,
    unpivot_sql,
    nearest_rank_sql,
    numeric_summary_sql,
)


def _pearson_sql(column_a: str, column_b: str) -> str:
    return f"if(isfinite(corr({column_a}, {column_b})), corr({column_a}, {column_b}), NULL)"


def _column_profile_sql(column: str, data_type: str) -> str:
    numeric_expr = (
        column if data_type == "bigint" else f"if({column} IS NULL, NULL, NULL)::BIGINT"
    )
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')"
        if data_type == "timestamp_ntz"
        else "{}::VARCHAR"
    )
    return f"""
SELECT '{column}' AS column_name, '{data_type}' AS data_type, count({column}) AS count,
       count(*) - count({column}) AS null_count, {cast_template.format(f"min({column})")} AS min_value,
       {cast_template.format(f"max({column})")} AS max_value, avg(number) AS mean,
       stddev_samp(number) AS std, {nearest_rank_sql("number", 0.25)} AS p25,
       {nearest_rank_sql("number", 0.5)} AS p50, {nearest_rank_sql("number", 0.75)} AS p75
FROM (SELECT {column}, {numeric_expr} AS number FROM posts)"""


THEME_COUNTS = """
SELECT theme, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, theme NULLS LAST)::INT AS rank
FROM posts GROUP BY theme"""

ORDERED_PREVIEW = """
SELECT row_number() OVER (ORDER BY id)::INT AS position, * FROM posts ORDER BY id LIMIT 5"""

PROFILE_TABLE = " UNION ALL ".join(
    [
        *(
            _column_profile_sql(name, "bigint")
            for name in ("id", "likes", "comments", "shares", "followers")
        ),
        *(
            _column_profile_sql(name, "string")
            for name in ("author", "author_link", "text", "theme")
        ),
        _column_profile_sql("date", "timestamp_ntz"),
    ]
)

_RAW_COLUMNS = "author author_link text date likes comments shares theme followers"
DESCRIBE_RAW_POSTS = f"""
SELECT feature AS column_name, * EXCLUDE (feature)
FROM ({category_summary_sql("raw_posts", _RAW_COLUMNS)})"""

DESCRIBE_NUMERIC = ALL_POSTS_CTE + numeric_summary_sql("enriched")
DESCRIBE_CATEGORICAL = ALL_POSTS_CTE + category_summary_sql("enriched")

_NUMERIC_COLUMNS = (
    "likes",
    "comments",
    "shares",
    "followers",
    "text_length",
    "nbr_hashtags",
)
CORRELATION_MATRIX = ALL_POSTS_CTE + " UNION ALL".join(
    f" SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_pearson_sql(a, b)} AS correlation FROM prepared"
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

DRIVER_CORRELATIONS = f"""{ALL_POSTS_CTE}
SELECT {_pearson_sql("nbr_hashtags", "engagement_total")} AS corr_nbr_hashtags_engagement,
       {_pearson_sql("nbr_hashtags", "shares")} AS corr_nbr_hashtags_shares,
       {_pearson_sql("followers", "shares")} AS corr_nbr_followers_shares,
       {_pearson_sql("followers", "engagement_total")} AS corr_nbr_followers_engagement_total
FROM prepared"""

_BOX_PLOT_CTE = f"""{ALL_POSTS_CTE},
boxed AS (
    SELECT feature AS split_by, value AS label, id, text_length,
           quantile_cont(text_length, 0.25) OVER box AS q1,
           quantile_cont(text_length, 0.75) OVER box AS q3,
           text_length NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM {unpivot_sql("enriched", "engagement_category is_viral", "VARCHAR", "id, text_length,")}
    WINDOW box AS (PARTITION BY feature, value))"""

LENGTH_OUTLIERS = f"{_BOX_PLOT_CTE} SELECT split_by, label, id, text_length FROM boxed WHERE is_outlier"

LENGTH_BOX_STATS = f"""{_BOX_PLOT_CTE}
SELECT split_by, label, count(*) AS count, q1, median(text_length) AS median, q3,
       min(text_length) FILTER (NOT is_outlier) AS whisker_low,
       max(text_length) FILTER (NOT is_outlier) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM boxed GROUP BY ALL"""

FOLLOWERS_LIKES_TREND = f"""{ALL_POSTS_CTE}
SELECT count(*) AS n_posts,
       if(count(DISTINCT followers) > 1, regr_slope(likes, followers), NULL) AS slope,
       if(count(DISTINCT followers) > 1, regr_intercept(likes, followers), NULL) AS intercept,
       pow({_pearson_sql("likes", "followers")}, 2) AS r_squared
FROM enriched WHERE engagement_category = 'Fort'"""
