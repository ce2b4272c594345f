"""Queries that derive post features and select cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import cohorts, drift, sentiment, transform
from feedgauge.plans.loading import delivered_once
from feedgauge.queries.inputs import (
    read_enriched_posts,
    read_prepared_posts,
    stored_posts,
)
from feedgauge.runtime import make_scratch_path
from feedgauge.settings import CAPPED_RULES, UNCAPPED_RULES
from feedgauge.sources.tables import read_input


def transform_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation job: clean, cap the dominant theme, derive features, flag and save."""
    output = make_scratch_path(spark, "enriched")
    return transform.run_transform(stored_posts(spark, data_dir), output, CAPPED_RULES)


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive engagement, length, posting slot and hashtags for each stored post, before cleaning."""
    time_columns = ["day_of_week", "hour", "time_of_day"]
    return transform.add_features(stored_posts(spark, data_dir)).select(
        "id",
        "engagement_total",
        "text_length",
        *time_columns,
        "hashtags",
        "nbr_hashtags",
    )


def balance_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample with the same cap per theme, so no theme dominates a statistic."""
    return transform.balance_themes(stored_posts(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each stored post using the lexicon."""
    lexicon = read_input(spark, data_dir, "lexicon")
    return sentiment.score_sentiment(stored_posts(spark, data_dir), lexicon)


def cohort_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact top-decile thresholds of shares and engagement, and the ties at each."""
    posts = read_prepared_posts(spark, data_dir)
    return cohorts.build_threshold_report(
        posts, transform.fit_thresholds(posts, UNCAPPED_RULES.quantile)
    )


def viral_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of posts by shares."""
    viral = read_enriched_posts(spark, data_dir).filter("is_viral")
    return viral.select(
        "id", "author_link", "date", "theme", "shares", "followers", "engagement_total"
    )


def high_engagement_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of posts by engagement, with followers and likes for charting."""
    high_engagement = read_enriched_posts(spark, data_dir).filter(
        cohorts.has_high_engagement()
    )
    return high_engagement.select(
        "id", "theme", "followers", "likes", "engagement_total"
    )


def label_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the collected posts would shift the thresholds and relabel stored posts."""
    incoming = transform.prepare_posts(
        delivered_once(read_input(spark, data_dir, "raw_posts")), UNCAPPED_RULES
    )
    stored = read_prepared_posts(spark, data_dir)
    output = make_scratch_path(spark, "relabelled")
    return drift.run_label_changes(stored, incoming, UNCAPPED_RULES.quantile, output)


def threshold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the thresholds and cohort sizes as of the end of each month."""
    return drift.compute_monthly_thresholds(
        read_prepared_posts(spark, data_dir), UNCAPPED_RULES.quantile
    )
