"""Hashtag analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import hashtags
from feedgauge.queries.inputs import read_enriched_posts, stored_posts


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored posts into one row per lowercased hashtag occurrence."""
    return hashtags.explode_hashtag_occurrences(stored_posts(spark, data_dir))


def hashtag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's lift: its viral rate divided by the overall viral rate."""
    return hashtags.hashtag_lift(read_enriched_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs and the mean engagement of posts containing both."""
    return hashtags.compute_hashtag_cooccurrence(stored_posts(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into the connected components of their co-occurrence graph."""
    return hashtags.hashtag_communities(stored_posts(spark, data_dir))


def approx_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count for each hashtag, per month and overall."""
    return hashtags.estimate_hashtag_authors(stored_posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent hashtags across the full history, with approximate counts."""
    return hashtags.estimate_frequent_hashtags(stored_posts(spark, data_dir))
