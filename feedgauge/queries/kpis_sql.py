"""DuckDB reference SQL for the ``kpis`` queries."""

from feedgauge.queries.inputs_sql import (
    ALL_POSTS_CTE,
    CAPPED_POSTS_CTE,
    DISTINCT_RAW_POSTS,
    IDENTIFIABLE_PREDICATE,
    build_enrichment_cte,
)

_POST_COUNTS_SELECT = """
SELECT count(*) AS nbre_postes, count(*) FILTER (engagement_category = 'Fort') AS nbre_fort,
       count(*) FILTER (is_viral) AS nbre_viraux
FROM enriched"""

_LENGTH_AGGREGATES = """avg(text_length) AS mean_text_length, median(text_length) AS median_text_length,
       stddev_samp(text_length) AS std_text_length, count(*) AS count"""
_LENGTH_BY_ENGAGEMENT_SELECT = (
    f" SELECT engagement_category, {_LENGTH_AGGREGATES} FROM enriched GROUP BY ALL"
)
_LENGTH_BY_VIRALITY_SELECT = f"""
SELECT is_viral, {_LENGTH_AGGREGATES}, avg(followers) AS mean_followers FROM enriched GROUP BY ALL"""

_HASHTAG_IMPACT_SELECT = """
SELECT nbr_hashtags, avg(engagement_total) AS mean_engagement_total,
       median(engagement_total) AS median_engagement_total,
       avg(shares) AS mean_shares, median(shares) AS median_shares
FROM enriched GROUP BY ALL ORDER BY nbr_hashtags LIMIT 10"""

_TOP_HASHTAGS_SELECT = """
SELECT cohort, hashtag, count(*) AS len
FROM (SELECT cohort, lower(unnest(tags)) AS hashtag FROM members) GROUP BY cohort, hashtag
QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, hashtag) <= 15"""

_COHORT_THEMES_SELECT = """
SELECT cohort, theme, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM members GROUP BY cohort, theme"""

_SLOT_TIMING_SELECT = """
SELECT cohort, day_of_week, time_of_day, count(*) AS count,
       avg(engagement_total) AS mean_engagement_total, avg(shares) AS mean_shares
FROM members WHERE date IS NOT NULL GROUP BY ALL"""

POST_COUNTS = ALL_POSTS_CTE + _POST_COUNTS_SELECT
LENGTH_BY_ENGAGEMENT = ALL_POSTS_CTE + _LENGTH_BY_ENGAGEMENT_SELECT
LENGTH_BY_VIRALITY = ALL_POSTS_CTE + _LENGTH_BY_VIRALITY_SELECT
HASHTAG_IMPACT = ALL_POSTS_CTE + _HASHTAG_IMPACT_SELECT
TOP_HASHTAGS = ALL_POSTS_CTE + _TOP_HASHTAGS_SELECT
COHORT_THEMES = ALL_POSTS_CTE + _COHORT_THEMES_SELECT
SLOT_TIMING = ALL_POSTS_CTE + _SLOT_TIMING_SELECT

KNOWN_HOUR_SLOT_TIMING = f"""{ALL_POSTS_CTE}
SELECT cohort, day_of_week, time_of_day, count(*) AS count,
       avg(engagement_total) AS mean_engagement_total, avg(shares) AS mean_shares
FROM members WHERE date::TIME <> TIME '12:00:00' GROUP BY ALL"""

BEST_SLOTS = f"""{ALL_POSTS_CTE}
SELECT day_of_week, time_of_day,
       row_number() OVER (ORDER BY mean_engagement_total DESC, day_of_week, time_of_day)::INT
           AS rank,
       mean_engagement_total, mean_shares,
       (SELECT theme FROM enriched e
        WHERE is_viral AND e.day_of_week = s.day_of_week AND e.time_of_day = s.time_of_day
        GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 1) AS main_theme
FROM ({_SLOT_TIMING_SELECT}) s WHERE cohort = 'viral'"""

WEEKDAY_SHARE = f"""{ALL_POSTS_CTE}
SELECT day_of_week, sum(mean_engagement_total) AS summed_means,
       summed_means / nullif(sum(summed_means) OVER (), 0) AS share
FROM ({_SLOT_TIMING_SELECT}) WHERE cohort = 'viral' GROUP BY day_of_week"""

SLOT_THEMES_HASHTAGS = f"""{ALL_POSTS_CTE}
SELECT cohort, day_of_week, time_of_day, string_agg(DISTINCT theme, ', ' ORDER BY theme) AS themes,
       string_agg(hashtags, ', ' ORDER BY id) AS hashtags
FROM members WHERE date IS NOT NULL GROUP BY cohort, day_of_week, time_of_day"""

SLOT_HASHTAG_PAGES = f"""{ALL_POSTS_CTE},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY cohort, day_of_week, time_of_day ORDER BY id) - 1)
              // 10000 AS page
    FROM members WHERE date IS NOT NULL)
SELECT cohort, day_of_week, time_of_day, page, count(*) AS n_posts,
       string_agg(hashtags, ', ' ORDER BY id) AS hashtags
FROM paged GROUP BY cohort, day_of_week, time_of_day, page"""

DASHBOARD_CUBE = f"""{ALL_POSTS_CTE}
SELECT concat_ws(',', if(grouping(theme) = 0, 'theme', NULL),
                 if(grouping(day_of_week) = 0, 'day_of_week', NULL),
                 if(grouping(time_of_day) = 0, 'time_of_day', NULL)) AS grouped_by,
       theme, day_of_week, time_of_day, count(*) AS n_posts,
       count(DISTINCT nullif(author_link, 'N/A')) AS n_authors,
       avg(engagement_total) AS mean_engagement, avg(shares) AS mean_shares
FROM prepared GROUP BY CUBE (theme, day_of_week, time_of_day) HAVING count(*) > 0"""


def _unpivot_metrics_sql(
    kpi: str, source_sql: str, item_expr: str, metrics: str, cohort: str | None = None
) -> str:
    from_clause = f"({source_sql})" + (f" WHERE cohort = '{cohort}'" if cohort else "")
    return " UNION ALL ".join(
        f"SELECT '{kpi}' AS kpi, ({item_expr})::VARCHAR AS item, '{metric}' AS metric, "
        f"{metric}::DOUBLE AS value FROM {from_clause}"
        for metric in metrics.split()
    )


_SLOT_KEY_EXPR = "day_of_week || '|' || time_of_day"
_IMPACT_METRICS = (
    "mean_engagement_total median_engagement_total mean_shares median_shares"
)
_ALL_METRICS_SELECT = "\nUNION ALL ".join(
    [
        _unpivot_metrics_sql(
            "nbre_posts", _POST_COUNTS_SELECT, "''", "nbre_postes nbre_fort nbre_viraux"
        ),
        _unpivot_metrics_sql(
            "engagement_category_proportion",
            _LENGTH_BY_ENGAGEMENT_SELECT,
            "engagement_category",
            "mean_text_length",
        ),
        _unpivot_metrics_sql(
            "viral_categoy_proportion",
            _LENGTH_BY_VIRALITY_SELECT,
            "is_viral",
            "mean_text_length",
        ),
        _unpivot_metrics_sql(
            "top_hashtag_impact",
            _HASHTAG_IMPACT_SELECT,
            "nbr_hashtags",
            _IMPACT_METRICS,
        ),
        _unpivot_metrics_sql(
            "top_viral_hashtags", _TOP_HASHTAGS_SELECT, "hashtag", "len", "viral"
        ),
        _unpivot_metrics_sql(
            "top_engagement_hashtags",
            _TOP_HASHTAGS_SELECT,
            "hashtag",
            "len",
            "engagement",
        ),
        _unpivot_metrics_sql(
            "viral_post_theme_repartition",
            _COHORT_THEMES_SELECT,
            "theme",
            "count",
            "viral",
        ),
        _unpivot_metrics_sql(
            "engagement_post_theme",
            _COHORT_THEMES_SELECT,
            "theme",
            "count",
            "engagement",
        ),
        _unpivot_metrics_sql(
            "viral_timing",
            _SLOT_TIMING_SELECT,
            _SLOT_KEY_EXPR,
            "mean_engagement_total",
            "viral",
        ),
        _unpivot_metrics_sql(
            "viral_shares_timing",
            _SLOT_TIMING_SELECT,
            _SLOT_KEY_EXPR,
            "mean_shares",
            "viral",
        ),
        _unpivot_metrics_sql(
            "engagement_timing",
            _SLOT_TIMING_SELECT,
            _SLOT_KEY_EXPR,
            "mean_engagement_total",
            "engagement",
        ),
        _unpivot_metrics_sql(
            "engagement_shares_timing",
            _SLOT_TIMING_SELECT,
            _SLOT_KEY_EXPR,
            "mean_shares",
            "engagement",
        ),
    ]
)

KPI_SUITE = f"{CAPPED_POSTS_CTE} {_ALL_METRICS_SELECT}"
KPI_CSV_EXPORT = KPI_SUITE

_DEDUPLICATED_POSTS = f"""(
    FROM posts
    QUALIFY ({IDENTIFIABLE_PREDICATE}) IS NOT TRUE OR id = max(id) OVER (PARTITION BY author_link, text))"""
KPIS_WITHOUT_REPEATS = (
    f"{build_enrichment_cte(_DEDUPLICATED_POSTS)} {_ALL_METRICS_SELECT}"
)

_FULL_HISTORY = (
    f"(SELECT * FROM posts UNION ALL BY NAME SELECT * FROM {DISTINCT_RAW_POSTS})"
)
KPI_SUITE_AFTER_LOADING = f"{build_enrichment_cte(_FULL_HISTORY)} {_ALL_METRICS_SELECT}"
