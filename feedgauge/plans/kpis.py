"""KPIs for post performance by theme, hashtag, text length and posting time.

All KPIs are computed from enriched posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, when

from feedgauge.operators import histograms
from feedgauge.plans.cohorts import explode_cohorts, has_high_engagement
from feedgauge.plans.hashtags import rank_top_hashtags
from feedgauge.plans.transform import add_time_of_day

SLOT_COLUMNS = ("day_of_week", "time_of_day")
NUM_TOP_HASHTAGS = 15
HASHTAG_IMPACT_ROW_LIMIT = 10


def post_counts(enriched: DataFrame) -> DataFrame:
    """Count total, high-engagement and viral posts."""
    return enriched.agg(
        count("*").alias("nbre_postes"),
        count_if(has_high_engagement()).alias("nbre_fort"),
        count_if("is_viral").alias("nbre_viraux"),
    )


def compute_length_by_engagement(enriched: DataFrame) -> DataFrame:
    """Compare the text length of high-engagement and other posts."""
    return _compute_length_stats(enriched, "engagement_category").drop("mean_followers")


def compute_length_by_virality(enriched: DataFrame) -> DataFrame:
    """Compare the text length and follower count of viral and non-viral posts."""
    return _compute_length_stats(enriched, "is_viral")


def compute_hashtag_impact(
    enriched: DataFrame, limit: int = HASHTAG_IMPACT_ROW_LIMIT
) -> DataFrame:
    """Compute mean and median engagement and shares for the ``limit`` lowest hashtag counts."""
    metrics = ["engagement_total", "shares"]
    group_keys = ["nbr_hashtags", "measure"]
    metric_values = enriched.unpivot("nbr_hashtags", metrics, "measure", "value")
    statistics = (
        histograms.histogram(metric_values, group_keys, "value")
        .groupBy(*group_keys)
        .agg(histograms.mean().alias("mean"), histograms.median().alias("median"))
    )
    pivot_columns = [
        F.max(when(col("measure") == metric, col(statistic))).alias(
            f"{statistic}_{metric}"
        )
        for metric in metrics
        for statistic in ("mean", "median")
    ]
    impact = statistics.groupBy("nbr_hashtags").agg(*pivot_columns)
    return impact.orderBy("nbr_hashtags").limit(limit)


def top_hashtags(enriched: DataFrame, k: int = NUM_TOP_HASHTAGS) -> DataFrame:
    """Return the ``k`` most frequent hashtags in each cohort."""
    return rank_top_hashtags(explode_cohorts(enriched), ["cohort"], k).drop("rank")


def cohort_themes(enriched: DataFrame) -> DataFrame:
    """Compute each theme's post count and share within each cohort."""
    counts = explode_cohorts(enriched).groupBy("cohort", "theme").count()
    cohort_sizes = broadcast(counts.groupBy("cohort").agg(F.sum("count").alias("size")))
    share = (col("count") / col("size")).alias("share")
    return counts.join(cohort_sizes, "cohort").select(*counts.columns, share)


def slot_timing(enriched: DataFrame) -> DataFrame:
    """Compute post count, mean engagement and mean shares per cohort, weekday and time of day."""
    return compute_slot_means(assign_cohort_slots(enriched))


def assign_cohort_slots(enriched: DataFrame) -> DataFrame:
    """Return the dated posts of each cohort with their posting time slot."""
    return add_time_of_day(explode_cohorts(enriched)).filter(
        col("day_of_week").isNotNull()
    )


def compute_slot_means(cohort_posts: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_cohort_slots`` into the timing KPI."""
    grouped_by_slot = cohort_posts.groupBy("cohort", *SLOT_COLUMNS)
    return grouped_by_slot.agg(
        count("*").alias("count"), _mean("engagement_total"), _mean("shares")
    )


def _mean(metric: str) -> Column:
    return avg(metric).alias(f"mean_{metric}")


def _compute_length_stats(enriched: DataFrame, key: str) -> DataFrame:
    total_followers = F.sum(col("followers").cast("double")).alias("audience")
    return (
        histograms.histogram(enriched, [key], "text_length", total_followers)
        .groupBy(key)
        .agg(
            histograms.mean().alias("mean_text_length"),
            histograms.median().alias("median_text_length"),
            histograms.deviation().alias("std_text_length"),
            histograms.count().alias("count"),
            (F.sum("audience") / histograms.count()).alias("mean_followers"),
        )
    )
