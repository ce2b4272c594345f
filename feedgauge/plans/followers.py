"""Author follower counts, derived from repeated profile captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, try_divide

from feedgauge.functions.numbers import follower_count, zero_if_null
from feedgauge.functions.text import is_known
from feedgauge.operators.joins import as_of_join, join_dimension
from feedgauge.operators.ordering import sort_into_slices, with_next, with_previous
from feedgauge.plans.transform import engagement
from feedgauge.runtime import materialize
from feedgauge.sources.pages import with_first_caption
from feedgauge.sources.tables import save_table

_AUTHOR_JOIN_KEY = ["author_link"]


def extract_followers(profile_pages: DataFrame) -> DataFrame:
    """Extract ``followers`` from each capture; a missing count defaults to 0 with ``found`` false."""
    captions = with_first_caption(
        profile_pages.select("author_link", "captured_at", "html")
    )
    with_count = captions.withColumn("count", follower_count(col("caption")))
    return with_count.select(
        "author_link",
        "captured_at",
        zero_if_null(col("count")).alias("followers"),
        col("count").isNotNull().alias("found"),
    )


def extract_valid_captures(profile_pages: DataFrame) -> DataFrame:
    """Return the captures that contain a follower count."""
    return extract_followers(profile_pages).filter("found").drop("found")


def latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture per author link, breaking ties by highest follower count."""
    latest = F.max(struct("captured_at", "followers")).alias("latest")
    return captures.groupBy("author_link").agg(latest).select("author_link", "latest.*")


def attach_followers(
    posts: DataFrame, profile_pages: DataFrame, post_key: Sequence[str]
) -> DataFrame:
    """Add ``followers`` and the ``profile_at`` timestamp from each author's latest capture.

    Authors without a link or a capture get 0 followers. ``post_key`` identifies a post and is
    used to distribute a prolific author's posts across tasks, which mitigates join skew.
    """
    captures = extract_followers(profile_pages.filter(is_known(col("author_link"))))
    latest_followers = latest_captures(captures).withColumnRenamed(
        "captured_at", "profile_at"
    )
    joined = join_dimension(
        posts, latest_followers, _AUTHOR_JOIN_KEY, spread_by=post_key
    )
    followers = zero_if_null(col("followers")).alias("followers")
    return joined.select(*posts.columns, followers, "profile_at")


def get_latest_profiles(profile_pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Filter to the latest captures of the posts' authors to avoid parsing other profile pages."""
    capture_key = ["author_link", "captured_at"]
    latest_times = profile_pages.groupBy("author_link").agg(
        F.max("captured_at").alias("captured_at")
    )
    required_captures = latest_times.join(
        posts.select("author_link").distinct(), "author_link", "left_semi"
    )
    return join_dimension(
        profile_pages,
        required_captures,
        capture_key,
        spread_by=["html"],
        how="left_semi",
    )


def list_authors_to_scrape(raw_posts: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """List the author links in the raw posts, with their last-seen and last profile capture times."""
    author_activity = (
        raw_posts.filter(is_known(col("author_link")))
        .groupBy("author_link")
        .agg(
            count_distinct("batch", "row_pos").alias("n_posts"),
            F.max("captured_at").alias("last_seen_at"),
        )
    )
    last_profile_times = profile_pages.groupBy("author_link").agg(
        F.max("captured_at").alias("last_profile_at")
    )
    return author_activity.join(last_profile_times, "author_link", "left")


def build_follower_history(profile_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per author link and period of constant followers."""
    followers = col("followers")
    captured_at = col("captured_at")
    sorted_captures = sort_into_slices(
        _deduplicate_captures(profile_pages), _AUTHOR_JOIN_KEY, ["captured_at"]
    )
    with_previous_count = with_previous(
        sorted_captures, _AUTHOR_JOIN_KEY, "before", followers
    )
    changes = materialize(
        with_previous_count.filter(~followers.eqNullSafe(col("before")))
    )
    return with_next(changes, _AUTHOR_JOIN_KEY, "valid_to", captured_at).select(
        "author_link",
        captured_at.alias("valid_from"),
        "valid_to",
        "followers",
        (followers - col("before")).alias("change"),
    )


def run_follower_history(profile_pages: DataFrame, output: str) -> DataFrame:
    """Overwrite the follower history table and return it."""
    return save_table(build_follower_history(profile_pages), output)


def join_followers_at_publication(
    posts: DataFrame, profile_pages: DataFrame
) -> DataFrame:
    """Return each post's author follower count as of publication and its engagement per follower."""
    # A null date sorts before every capture, so undated posts get no match.
    events = posts.select("id", "author_link", "date", engagement().alias("engagement"))
    captures = _deduplicate_captures(profile_pages.filter(is_known(col("author_link"))))
    return as_of_join(
        events, captures, _AUTHOR_JOIN_KEY, "date", "captured_at", "id"
    ).select(
        "id",
        col("captured_at").alias("profile_at"),
        col("followers").alias("followers_then"),
        try_divide("engagement", "followers").alias("engagement_rate"),
    )


def _deduplicate_captures(profile_pages: DataFrame) -> DataFrame:
    grouped_captures = extract_valid_captures(profile_pages).groupBy(
        "author_link", "captured_at"
    )
    return grouped_captures.agg(F.max("followers").alias("followers"))
