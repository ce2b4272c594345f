"""Queries that run the streaming jobs, using an input table's files as the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans.kpi_tables import as_measurements
from feedgauge.queries.inputs import stored_posts
from feedgauge.runtime import make_scratch_path
from feedgauge.schemas import INPUT_TABLES, RAW_POSTS
from feedgauge.sources.history import History
from feedgauge.streaming import activity, ingestion, watches
from feedgauge.streaming.runner import read_landing_stream


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the collected posts into an empty history and return that history."""
    output_dir, checkpoint_dir = _make_stream_paths(spark, "ingestion")
    history = History(spark, output_dir)
    ingestion.run_post_ingestion(
        _read_input_stream(spark, data_dir, "raw_posts"), history, checkpoint_dir
    )
    return history.read().select(*RAW_POSTS.names)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the collected posts into a history seeded with the stored posts; return all KPIs."""
    output_dir, checkpoint_dir = _make_stream_paths(spark, "refresh")
    history = History(spark, f"{output_dir}/history")
    history.start_from(stored_posts(spark, data_dir))
    posts_stream = _read_input_stream(spark, data_dir, "raw_posts")
    return as_measurements(
        ingestion.run_incremental_refresh(
            posts_stream, history, output_dir, checkpoint_dir
        )
    )


def stream_extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed posts from the stream of search pages."""
    pages_stream = _read_input_stream(spark, data_dir, "feed_pages")
    return ingestion.run_page_extraction(
        pages_stream, *_make_stream_paths(spark, "page-posts")
    )


def stream_theme_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate post counts and engagement by day and theme."""
    posts_stream = _read_input_stream(spark, data_dir, "raw_posts")
    return activity.run_theme_activity(
        posts_stream, *_make_stream_paths(spark, "theme-activity")
    )


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 hashtags per 7-day sliding window, with the previous week's counts."""
    posts_stream = _read_input_stream(spark, data_dir, "raw_posts")
    counts_df = activity.run_hashtag_windows(
        posts_stream, *_make_stream_paths(spark, "hashtag-windows")
    )
    return activity.trending_hashtags(counts_df)


def stream_follower_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest parseable follower count."""
    pages_stream = _read_input_stream(spark, data_dir, "profile_pages")
    return watches.run_follower_upsert(
        pages_stream, *_make_stream_paths(spark, "followers")
    )


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per collected post that reaches the history's viral threshold."""
    threshold = watches.compute_viral_threshold(stored_posts(spark, data_dir))
    posts_stream = _read_input_stream(spark, data_dir, "raw_posts")
    return watches.run_viral_alerts(
        posts_stream, threshold, *_make_stream_paths(spark, "alerts")
    )


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A file stream source rejects a single file path, but accepts a glob that matches one file.
    return read_landing_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name]
    )


def _make_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base_dir = make_scratch_path(spark, label)
    return f"{base_dir}/output", f"{base_dir}/checkpoint"
