"""Exactly-once ingestion of incoming posts and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedgauge.functions.numbers import to_count
from feedgauge.plans.extraction import POST_KEY, parse_pages, explode_containers
from feedgauge.plans.kpi_tables import Tables, run_kpis
from feedgauge.plans.loading import DELIVERY_KEY, delivered_once
from feedgauge.plans.transform import run_transform
from feedgauge.runtime import materialize
from feedgauge.schemas import REACTION_COLUMNS
from feedgauge.settings import UNCAPPED_RULES, AnalysisRules
from feedgauge.sources.commits import CommitLog
from feedgauge.sources.history import History
from feedgauge.streaming.runner import append_new_records, for_each_batch


def run_post_ingestion(raw_posts: DataFrame, history: History, checkpoint: str) -> None:
    """Cast incoming posts, deduplicate them by delivery key and append them to the history."""

    def append_batch(batch_df: DataFrame) -> None:
        history.append(materialize(delivered_once(batch_df)), unit=DELIVERY_KEY)

    for_each_batch(raw_posts, append_batch, checkpoint)


def run_incremental_refresh(
    raw_posts: DataFrame,
    history: History,
    output: str,
    checkpoint: str,
    rules: AnalysisRules = UNCAPPED_RULES,
) -> Tables:
    """Ingest new posts, then overwrite the enriched table and the KPI tables under ``output``.

    One new post can move a threshold and relabel old posts, so the KPIs cannot be running
    totals; they are recomputed over the whole history.
    """
    run_post_ingestion(raw_posts, history, checkpoint)
    enriched = run_transform(history.posts(), f"{output}/enriched", rules)
    return run_kpis(enriched, f"{output}/kpis")


def run_page_extraction(
    feed_pages: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Extract typed posts from incoming pages, append them to a table and return the table.

    Deduplication runs after parsing to avoid shuffling raw HTML.
    """
    posts = explode_containers(parse_pages(feed_pages)).filter("is_post")
    reaction_counts = (to_count(col(name)).alias(name) for name in REACTION_COLUMNS)
    typed_posts = posts.select(
        *POST_KEY, "theme", "author", "author_link", "text", "date", *reaction_counts
    )
    table = CommitLog(feed_pages.sparkSession, output, typed_posts.schema)
    for_each_batch(
        typed_posts,
        lambda batch_df: append_new_records(table, batch_df, POST_KEY),
        checkpoint,
    )
    return table.read()
