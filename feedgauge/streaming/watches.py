"""Streaming upserts of authors' latest follower counts and viral post alerts.

Both tables keep a minimum or maximum per key. These aggregates are order-independent and
idempotent, so each micro-batch is merged directly into its table without streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedgauge.functions.numbers import to_count
from feedgauge.functions.text import is_identifiable
from feedgauge.plans.followers import latest_captures, extract_valid_captures
from feedgauge.plans.transform import (
    fit_thresholds,
    has_analysed_theme,
    prepare_posts,
    meets_threshold,
)
from feedgauge.settings import UNCAPPED_RULES, AnalysisRules
from feedgauge.sources.commits import CommitLog, MergedTable
from feedgauge.streaming.runner import for_each_batch

_FOLLOWERS_SCHEMA = "author_link string, captured_at timestamp_ntz, followers bigint"


def run_follower_upsert(
    profile_pages: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Upsert each author's latest valid follower count, and return the table."""
    log = CommitLog(profile_pages.sparkSession, output, _FOLLOWERS_SCHEMA)
    table = MergedTable(log, ["author_link"], latest_captures)
    for_each_batch(
        profile_pages,
        lambda batch_df: table.merge(extract_valid_captures(batch_df)),
        checkpoint,
    )
    return table.read()


def compute_viral_threshold(
    stored_posts: DataFrame, rules: AnalysisRules = UNCAPPED_RULES
) -> int | None:
    """Compute the minimum share count for a viral post from the stored history."""
    return fit_thresholds(prepare_posts(stored_posts, rules), rules.quantile).shares


def run_viral_alerts(
    raw_posts: DataFrame,
    threshold: int | None,
    output: str,
    checkpoint: str,
    rules: AnalysisRules = UNCAPPED_RULES,
) -> DataFrame:
    """Upsert one alert per incoming post whose shares reach ``threshold``, and return the table."""
    is_eligible = has_analysed_theme(rules) & is_identifiable(
        col("author_link"), col("text")
    )
    alerts = (
        raw_posts.filter(is_eligible)
        .select(
            "author_link",
            "text",
            col("captured_at").alias("first_seen_at"),
            to_count(col("shares")).alias("peak_shares"),
            lit(threshold).cast("bigint").alias("threshold"),
        )
        .filter(meets_threshold("peak_shares", threshold))
    )
    log = CommitLog(raw_posts.sparkSession, output, alerts.schema)
    table = MergedTable(log, ["author_link", "text"], _merge_alerts_by_post)
    for_each_batch(alerts, table.merge, checkpoint)
    return table.read()


def _merge_alerts_by_post(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("author_link", "text").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("peak_shares").alias("peak_shares"),
        F.min("threshold").alias("threshold"),
    )
