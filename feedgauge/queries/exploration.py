"""Data profiling queries and statistics for the exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import profiling
from feedgauge.plans import exploration
from feedgauge.plans.cohorts import has_high_engagement
from feedgauge.plans.segmentation import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from feedgauge.queries.inputs import (
    read_enriched_posts,
    read_prepared_posts,
    stored_posts,
)
from feedgauge.schemas import LOAD_FILE
from feedgauge.sources.tables import read_input


def theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts per theme, before cleaning."""
    return exploration.count_posts_by_theme(stored_posts(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stored posts by id."""
    return exploration.preview_posts(stored_posts(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column: type, null count, min, max, mean, stddev and quartiles."""
    return profiling.profile_columns(stored_posts(spark, data_dir))


def describe_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each raw string column."""
    raw_posts = read_input(spark, data_dir, "raw_posts")
    summary = profiling.describe_categories(raw_posts, LOAD_FILE.names)
    return summary.withColumnRenamed("feature", "column_name")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and quartiles of each numeric feature."""
    return profiling.describe_numbers(
        read_prepared_posts(spark, data_dir), [*NUMERIC_COLUMNS, "day_of_week"]
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each categorical feature."""
    return profiling.describe_categories(
        read_enriched_posts(spark, data_dir), CATEGORICAL_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric features."""
    return profiling.correlation_matrix(
        read_prepared_posts(spark, data_dir), NUMERIC_COLUMNS
    )


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hashtag and follower counts with engagement and shares."""
    return exploration.compute_driver_correlations(read_prepared_posts(spark, data_dir))


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of text length, by engagement category and by virality."""
    return exploration.length_box_stats(read_enriched_posts(spark, data_dir))


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose text length falls outside the box-plot whiskers."""
    return exploration.find_length_outliers(read_enriched_posts(spark, data_dir))


def followers_likes_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of likes on followers for high-engagement posts."""
    return exploration.fit_likes_trend(
        read_enriched_posts(spark, data_dir).filter(has_high_engagement())
    )


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of shares and engagement per theme."""
    return exploration.estimate_theme_thresholds(read_prepared_posts(spark, data_dir))
