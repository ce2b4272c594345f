"""Deduplication, upserts and analysis of recaptured and reposted posts.

A post is identified by its exact author link and text. The number of captures per post is
unbounded, so captures are always aggregated rather than sorted or self-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
)

from feedgauge.functions.text import fingerprint, is_identifiable, wording
from feedgauge.operators.joins import join_dimension
from feedgauge.plans.loading import type_posts
from feedgauge.plans.transform import engagement, fill_null_counters
from feedgauge.runtime import materialize, materialize_table, repartition_small_scan
from feedgauge.schemas import REACTION_COLUMNS
from feedgauge.sources.commits import CommitLog, MergedTable

# Tests the recommendation to repost a successful post after two to three weeks.
REPOST_WINDOW_DAYS = (14, 21)

_DEDUP_KEY = ("author_link", "text")
_UPSERT_COLUMNS = (*REACTION_COLUMNS, "theme")
_CAPTURE_ORDER_COLUMNS = ("captured_at", "batch", "row_pos")
_CURRENT_POSTS_SCHEMA = (
    "author_link string, text string, stored_id bigint, captured_at timestamp_ntz, batch string, "
    "row_pos bigint, likes bigint, comments bigint, shares bigint, theme string"
)


def open_current_posts_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table that holds each post's latest counters."""
    return MergedTable(
        CommitLog(spark, path, _CURRENT_POSTS_SCHEMA), _DEDUP_KEY, _get_latest_state
    )


def run_upsert(stored_posts: DataFrame, raw_posts: DataFrame, output: str) -> DataFrame:
    """Upsert new captures into the current-posts table, seeding it from ``stored_posts`` if missing.

    Returns the table with an ``action`` column giving the cumulative effect of all captures on
    each post: inserted, updated or kept.
    """
    table = open_current_posts_table(stored_posts.sparkSession, output)
    empty_df = table.log.read([])

    def upsert(posts: DataFrame, *lineage_columns: Column | str) -> None:
        updates = _filter_identifiable(posts).select(
            *_DEDUP_KEY, *_UPSERT_COLUMNS, *lineage_columns
        )
        table.merge(empty_df.unionByName(updates, allowMissingColumns=True))

    if not table.exists():
        upsert(fill_null_counters(stored_posts), col("id").alias("stored_id"))
    upsert(type_posts(raw_posts), *_CAPTURE_ORDER_COLUMNS)

    action = (
        when(col("stored_id").isNull(), "inserted")
        .when(col("captured_at").isNull(), "kept")
        .otherwise("updated")
    )
    return table.read().select(
        *_DEDUP_KEY, "stored_id", *_UPSERT_COLUMNS, action.alias("action")
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the latest capture of each post. Rows without a usable deduplication key are all kept."""
    post_key = fingerprint(*map(col, _DEDUP_KEY)).alias("post")
    captures = materialize(_filter_identifiable(posts).select("id", post_key))
    duplicate_keys = (
        captures.groupBy("post")
        .agg(F.max("id").alias("last_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_dimension(
        captures, duplicate_keys, ["post"], spread_by=["id"], how="inner"
    )
    superseded_ids = duplicates.filter(col("id") < col("last_id")).select("id")
    return posts.join(materialize_table(superseded_ids), "id", "left_anti")


def compute_engagement_growth(posts: DataFrame) -> DataFrame:
    """Compute the change in counters between the first and last capture of each recaptured post."""
    gains = [
        (max_by(name, "id") - min_by(name, "id")).alias(f"{name}_gain")
        for name in REACTION_COLUMNS
    ]
    recaptured = (
        fill_null_counters(_filter_identifiable(posts))
        .groupBy("author_link", fingerprint(col("text")))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("n_captures"),
            count_distinct("theme").alias("n_themes"),
            *gains,
        )
        .filter(col("n_captures") > 1)
    )
    metric_columns = [
        "n_captures",
        "n_themes",
        *(f"{name}_gain" for name in REACTION_COLUMNS),
    ]
    return recaptured.select("first_id", "last_id", "author_link", *metric_columns)


def compute_repost_gain(
    posts: DataFrame, window_days: tuple[int, int] = REPOST_WINDOW_DAYS
) -> DataFrame:
    """Compute the engagement gain of each repost over its original.

    The original is the latest post with the same author and normalised text published
    ``window_days`` (min, max) days earlier. Only the latest post of a day can qualify, so
    candidates are pre-aggregated to one row per day, however often an author repeats a text.
    """
    publications = materialize(_get_latest_dated_captures(posts)).filter(
        col("family").isNotNull()
    )
    latest_per_day = publications.groupBy("family", "day").agg(
        F.max(struct("date", "id", "day", "engagement")).alias("latest")
    )
    lookback_window = (
        Window.partitionBy("family")
        .orderBy("day")
        .rangeBetween(-window_days[1], -window_days[0])
    )
    originals = (
        latest_per_day.withColumn("original", F.max("latest").over(lookback_window))
        .filter(col("original").isNotNull())
        .select(
            "family",
            "day",
            col("original.id").alias("original_id"),
            (col("day") - col("original.day")).alias("days_later"),
            col("original.engagement").alias("original_engagement"),
        )
    )
    reposts = join_dimension(
        publications, originals, ["family", "day"], spread_by=["id"], how="inner"
    )
    gain = col("engagement") - col("original_engagement")
    return reposts.select(
        "id", "original_id", "days_later", gain.alias("engagement_gain")
    )


def _filter_identifiable(posts: DataFrame) -> DataFrame:
    return posts.filter(is_identifiable(col("author_link"), col("text")))


def _get_latest_dated_captures(posts: DataFrame) -> DataFrame:
    """Return each post's latest dated capture, with ``family`` a hash of author and normalised text."""
    link, text = col("author_link"), col("text")
    dated = _filter_identifiable(posts).filter(col("date").isNotNull())
    captures = repartition_small_scan(
        dated.select("id", "date", *_DEDUP_KEY, engagement().alias("engagement"))
    )
    family_key = when(col("wording") != "", fingerprint(link, col("wording")))
    latest_values = [
        max_by(name, "id").alias(name) for name in ("id", "date", "engagement")
    ]
    return (
        captures.withColumn("wording", wording(text))
        .groupBy(family_key.alias("family"), fingerprint(link, text))
        .agg(*latest_values)
        .select(
            "family",
            "id",
            "date",
            "engagement",
            unix_date(to_date("date")).alias("day"),
        )
    )


def _get_latest_state(rows: DataFrame) -> DataFrame:
    """Return the latest values for each deduplication key.

    Stored rows have no capture time, so they sort before every capture, with ties broken by id.
    """
    latest = F.max(struct(*_CAPTURE_ORDER_COLUMNS, "stored_id", *_UPSERT_COLUMNS))
    fields = (
        latest[name].alias(name) for name in (*_CAPTURE_ORDER_COLUMNS, *_UPSERT_COLUMNS)
    )
    return rows.groupBy(*_DEDUP_KEY).agg(F.max("stored_id").alias("stored_id"), *fields)
