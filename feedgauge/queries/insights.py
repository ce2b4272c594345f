"""Queries that derive insights and recommendations for authors from post data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import advice, insights, models, recaptures
from feedgauge.queries.inputs import (
    read_enriched_posts,
    read_prepared_posts,
    stored_posts,
)
from feedgauge.runtime import make_scratch_path
from feedgauge.sources.tables import read_input


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high-engagement and viral cohorts."""
    return insights.cohort_comparison(read_enriched_posts(spark, data_dir))


def theme_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a posting slot, text length and hashtags for each theme."""
    return insights.theme_playbook(read_enriched_posts(spark, data_dir))


def slot_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize engagement, top themes and top hashtags by cohort and posting slot."""
    return insights.slot_playbook(read_enriched_posts(spark, data_dir))


def author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by the total engagement of their posts."""
    return insights.author_performance(read_enriched_posts(spark, data_dir))


def audience_length_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post performance by text length band, controlling for follower count."""
    return insights.audience_length_grid(read_enriched_posts(spark, data_dir))


def theme_tag_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare viral rates of posts with and without a hashtag that matches their theme."""
    return insights.theme_tag_alignment(read_enriched_posts(spark, data_dir))


def sentiment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of positive, neutral and negative posts within each theme."""
    lexicon = read_input(spark, data_dir, "lexicon")
    return insights.compute_sentiment_impact(
        read_enriched_posts(spark, data_dir), lexicon
    )


def engagement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress engagement on audience size, text length, hashtags and weekend posting."""
    return insights.fit_engagement_regression(read_prepared_posts(spark, data_dir))


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement growth from first to last capture for posts stored more than once."""
    return recaptures.compute_engagement_growth(stored_posts(spark, data_dir))


def recycled_post_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement gain of reposts published two to three weeks after the original."""
    return recaptures.compute_repost_gain(stored_posts(spark, data_dir))


def backtest_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations by comparing each month's lift with that of all prior months."""
    return advice.backtest(read_prepared_posts(spark, data_dir))


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five additional hashtags per raw post from similar top-performing posts."""
    raw_posts = read_input(spark, data_dir, "raw_posts")
    return advice.suggest_hashtags(read_enriched_posts(spark, data_dir), raw_posts)


def virality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a virality model, then score every post."""
    output_path = make_scratch_path(spark, "virality-model")
    return models.run_virality_model(read_enriched_posts(spark, data_dir), output_path)


def theme_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a text classifier, then predict the theme of every post."""
    output_path = make_scratch_path(spark, "theme-model")
    return models.run_theme_classifier(stored_posts(spark, data_dir), output_path)
