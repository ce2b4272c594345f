"""The viral and high-engagement cohorts of enriched posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from feedgauge.plans.transform import Thresholds
from feedgauge.settings import HIGH_ENGAGEMENT

VIRAL_COHORT = "viral"
ENGAGEMENT_COHORT = "engagement"


def has_high_engagement() -> Column:
    """Return a predicate for membership in the high-engagement cohort."""
    return col("engagement_category") == HIGH_ENGAGEMENT


def explode_cohorts(enriched: DataFrame) -> DataFrame:
    """Return one row per post and ``cohort``, so that a single aggregation covers both cohorts."""
    is_viral = col("is_viral")
    is_high_engagement = has_high_engagement()
    memberships = array(
        when(is_viral, VIRAL_COHORT), when(is_high_engagement, ENGAGEMENT_COHORT)
    )
    exploded = enriched.filter(is_viral | is_high_engagement).withColumn(
        "cohort", explode(memberships)
    )
    return exploded.filter(col("cohort").isNotNull())


def build_threshold_report(prepared: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count the posts that meet or exceed each threshold, and those that equal it exactly."""

    def summarize_threshold(measure: str, column: str, value: int | None) -> Column:
        threshold = lit(value).cast("bigint")
        return struct(
            lit(measure).alias("measure"),
            threshold.alias("threshold"),
            count("*").alias("n_posts"),
            count_if(col(column) >= threshold).alias("n_reaching"),
            count_if(col(column) == threshold).alias("n_tied"),
        )

    reports = array(
        summarize_threshold("shares", "shares", thresholds.shares),
        summarize_threshold("engagement", "engagement_total", thresholds.engagement),
    )
    return prepared.agg(reports.alias("reports")).select(inline("reports"))
