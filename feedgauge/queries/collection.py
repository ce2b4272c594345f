"""Queries over stored search and profile pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import collection, extraction, followers
from feedgauge.plans.extraction import POST_KEY
from feedgauge.queries.inputs import read_collection_inputs, stored_posts
from feedgauge.runtime import make_scratch_path
from feedgauge.schemas import POST_FIELDS
from feedgauge.sources.tables import read_input


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's author, link, text, age label and likes from the search pages."""
    posts = extraction.extract_posts(read_input(spark, data_dir, "feed_pages"))
    return posts.select(
        *POST_KEY, "theme", "author", "author_link", "text", "age_label", "likes"
    )


def extract_social_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comment and share counts from each post container's French or English buttons."""
    containers = extraction.extract_containers(
        read_input(spark, data_dir, "feed_pages")
    )
    return containers.select(*POST_KEY, "comments", "shares")


def resolve_relative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each post's publication time from its age label and the page's capture time."""
    posts = extraction.extract_posts(read_input(spark, data_dir, "feed_pages"))
    return posts.select(*POST_KEY, "age_label", "date_text", "date")


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job: write each run's quota of posts, with followers, as batch files."""
    output = make_scratch_path(spark, "collected")
    posts = collection.run_collection(*read_collection_inputs(spark, data_dir), output)
    return posts.select(
        *POST_KEY, "batch", *POST_FIELDS, posts["followers"].cast("bigint")
    )


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the themes that were missing, empty or below quota in each run."""
    pages = read_input(spark, data_dir, "feed_pages")
    return collection.coverage(pages, read_input(spark, data_dir, "search_themes"))


def extract_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the follower count from each captured profile page."""
    return followers.extract_followers(_read_profile_pages(spark, data_dir))


def enrich_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post with both its stored and its author's latest follower count."""
    posts = stored_posts(spark, data_dir).select("id", "author_link", "followers")
    posts = posts.withColumnRenamed("followers", "stored_followers")
    return followers.attach_followers(
        posts, _read_profile_pages(spark, data_dir), ["id"]
    )


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct authors of collected posts; ``last_profile_at`` is null if never scraped."""
    raw_posts = read_input(spark, data_dir, "raw_posts")
    return followers.list_authors_to_scrape(
        raw_posts, _read_profile_pages(spark, data_dir)
    )


def follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each author's follower count history with validity intervals (SCD Type 2)."""
    output = make_scratch_path(spark, "follower-history")
    return followers.run_follower_history(_read_profile_pages(spark, data_dir), output)


def followers_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's follower count as of publication, and its engagement per follower."""
    posts = stored_posts(spark, data_dir)
    return followers.join_followers_at_publication(
        posts, _read_profile_pages(spark, data_dir)
    )


def _read_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "profile_pages")
