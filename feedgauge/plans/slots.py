"""Posting-slot breakdowns that extend the timing KPI. Every function takes enriched posts.

A slot is a (weekday, time of day) pair, so a window partition over slots has at most 35 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    floor,
    row_number,
    sort_array,
    try_divide,
)

from feedgauge.functions.aggregates import most_frequent_value, concat_ordered
from feedgauge.functions.dates import has_known_hour
from feedgauge.operators.ordering import number_rows
from feedgauge.plans.cohorts import VIRAL_COHORT
from feedgauge.plans.kpis import SLOT_COLUMNS, assign_cohort_slots, slot_timing

POSTS_PER_PAGE = 10_000
_COHORT_SLOT_KEYS = ["cohort", *SLOT_COLUMNS]


def best_slots(enriched: DataFrame, cohort: str = VIRAL_COHORT) -> DataFrame:
    """Rank a cohort's slots by mean engagement, and include each slot's most frequent theme."""
    theme_totals = (
        assign_cohort_slots(enriched)
        .filter(col("cohort") == cohort)
        .groupBy(*_COHORT_SLOT_KEYS, "theme")
        .agg(
            count("*").alias("posts"),
            F.sum(col("engagement_total").cast("double")).alias("engagement"),
            F.sum(col("shares").cast("double")).alias("shares"),
        )
    )
    slot_stats = theme_totals.groupBy(*_COHORT_SLOT_KEYS).agg(
        (F.sum("engagement") / F.sum("posts")).alias("mean_engagement_total"),
        (F.sum("shares") / F.sum("posts")).alias("mean_shares"),
        most_frequent_value("theme", "posts").alias("main_theme"),
    )
    rank_window = Window.partitionBy("cohort").orderBy(
        desc("mean_engagement_total"), *SLOT_COLUMNS
    )
    rank = row_number().over(rank_window).alias("rank")
    return slot_stats.select(
        *SLOT_COLUMNS, rank, "mean_engagement_total", "mean_shares", "main_theme"
    )


def known_hour_slot_timing(enriched: DataFrame) -> DataFrame:
    """Compute the timing KPI excluding posts with a placeholder hour, which inflate the afternoon."""
    return slot_timing(enriched.filter(has_known_hour(col("date"))))


def weekday_share(enriched: DataFrame, cohort: str = VIRAL_COHORT) -> DataFrame:
    """Sum the slots' mean engagement per weekday, and compute each day's share of the weekly total."""
    weekday_totals = (
        slot_timing(enriched)
        .filter(col("cohort") == cohort)
        .groupBy("cohort", "day_of_week")
        .agg(F.sum("mean_engagement_total").alias("summed_means"))
    )
    weekly_total = F.sum("summed_means").over(Window.partitionBy("cohort"))
    return weekday_totals.withColumn(
        "share", try_divide("summed_means", weekly_total)
    ).drop("cohort")


def paginate_slot_hashtags(
    enriched: DataFrame, posts_per_page: int = POSTS_PER_PAGE
) -> DataFrame:
    """Return each slot's hashtags in post id order, in pages of at most ``posts_per_page`` posts."""
    return _aggregate_pages(enriched, posts_per_page).drop("themes")


def slot_themes_hashtags(
    enriched: DataFrame, posts_per_page: int = POSTS_PER_PAGE
) -> DataFrame:
    """Return one row per slot with its distinct themes and the hashtags of all its posts.

    Pages are sorted and concatenated in parallel, so the final task for a slot only concatenates
    its pages. The result must still fit Spark's 2 GB limit for a single value; use
    ``paginate_slot_hashtags`` for larger slots.
    """
    themes = sort_array(array_distinct(flatten(collect_list("themes"))))
    return (
        _aggregate_pages(enriched, posts_per_page)
        .groupBy(*_COHORT_SLOT_KEYS)
        .agg(
            array_join(themes, ", ").alias("themes"),
            concat_ordered("hashtags", "page").alias("hashtags"),
        )
    )


def _aggregate_pages(enriched: DataFrame, posts_per_page: int) -> DataFrame:
    posts = assign_cohort_slots(enriched).select(
        *_COHORT_SLOT_KEYS, "id", "theme", "hashtags"
    )
    numbered = number_rows(posts, _COHORT_SLOT_KEYS, ["id"], "position")
    page = floor(col("position") / posts_per_page).alias("page")
    return numbered.groupBy(*_COHORT_SLOT_KEYS, page).agg(
        count("*").alias("n_posts"),
        collect_set("theme").alias("themes"),
        concat_ordered("hashtags", "id").alias("hashtags"),
    )
