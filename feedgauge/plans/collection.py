"""The collection job, which extracts each run's raw posts from stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, sequence

from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import zip_with_index, number_rows, top_k
from feedgauge.plans.extraction import POST_KEY, extract_containers
from feedgauge.plans.followers import attach_followers, get_latest_profiles
from feedgauge.runtime import materialize
from feedgauge.schemas import POST_FIELDS, RAW_POSTS
from feedgauge.settings import POSTS_PER_RUN
from feedgauge.sources.batch_exports import BatchExports
from feedgauge.sources.pages import with_container_count


def collect_posts(
    feed_pages: DataFrame,
    profile_pages: DataFrame,
    search_themes: DataFrame,
    posts_per_run: int = POSTS_PER_RUN,
) -> DataFrame:
    """Select each theme's quota of posts per run and enrich them with author follower counts.

    The result has the raw posts schema plus ``page_id`` and ``post_pos``.
    """
    quota = posts_per_run // _count_themes(search_themes)
    # A page cannot contribute more than the quota, so drop its later posts before the shuffle.
    candidates = extract_containers(feed_pages).filter(col("post_pos") < quota)
    within_quota = top_k(candidates, ["batch", "theme"], POST_KEY, quota)
    posts = (
        within_quota.filter("is_post")
        .withColumn("date", col("date_text"))
        .select(*POST_KEY, "batch", "captured_at", *POST_FIELDS)
    )
    numbered = number_rows(posts, ["batch"], POST_KEY, "row_pos")
    enriched = attach_followers(
        numbered, get_latest_profiles(profile_pages, numbered), POST_KEY
    )
    return enriched.select(
        *POST_KEY, *(col(f.name).cast(f.dataType) for f in RAW_POSTS)
    )


def run_collection(
    feed_pages: DataFrame,
    profile_pages: DataFrame,
    search_themes: DataFrame,
    output: str,
    posts_per_run: int = POSTS_PER_RUN,
) -> DataFrame:
    """Collect posts for each input batch, write the CSV and Parquet outputs and return the posts."""
    posts = materialize(
        collect_posts(feed_pages, profile_pages, search_themes, posts_per_run)
    )
    BatchExports(posts.sparkSession, output).replace(posts, feed_pages)
    return posts


def coverage(
    feed_pages: DataFrame, search_themes: DataFrame, posts_per_run: int = POSTS_PER_RUN
) -> DataFrame:
    """Count pages and posts per run and theme, including configured themes with no pages."""
    n_themes = _count_themes(search_themes)
    observed_counts = (
        with_container_count(feed_pages.select("page_id", "batch", "theme", "html"))
        .distinct()
        .groupBy("batch", "theme")
        .agg(
            F.count("*").alias("n_pages"),
            count_if(col("n_containers") == 0).alias("empty_pages"),
            F.sum("n_containers").alias("n_posts"),
        )
    )
    theme_index = explode(sequence(lit(0), lit(n_themes - 1)))
    expected_pairs = (
        feed_pages.select("batch").distinct().withColumn("number", theme_index)
    )
    themes = zip_with_index(search_themes.select("theme"), "number")
    count_cols = ["n_pages", "empty_pages", "n_posts"]
    return (
        join_dimension(expected_pairs, themes, ["number"], spread_by=["batch"])
        .join(observed_counts, ["batch", "theme"], "full")
        .fillna(0, count_cols)
        .select(
            "batch", "theme", col("number").isNotNull().alias("configured"), *count_cols
        )
        .withColumn(
            "shortfall", greatest(posts_per_run // n_themes - col("n_posts"), lit(0))
        )
    )


def _count_themes(search_themes: DataFrame) -> int:
    if count := search_themes.count():
        return count
    raise ValueError("at least one theme must be configured")
