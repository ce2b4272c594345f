"""Incremental aggregates of incoming posts, per theme and per hashtag.

Incoming rows are deduplicated into a ledger that stores only the columns the aggregates need. New
ledger rows are then aggregated and appended to the totals, including those for past days. The totals
record a high-water mark, so a failure between the two steps neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    lower,
    to_date,
)

from feedgauge.functions.numbers import WIDE_DECIMAL_TYPE, clamp_to_bigint, zero_if_null
from feedgauge.functions.text import hashtags
from feedgauge.operators.ordering import top_k
from feedgauge.plans.kpis import NUM_TOP_HASHTAGS
from feedgauge.plans.loading import DELIVERY_KEY, type_posts
from feedgauge.plans.transform import clean_themes, engagement
from feedgauge.settings import UNCAPPED_RULES, AnalysisRules
from feedgauge.sources.commits import CommitLog
from feedgauge.streaming.runner import append_new_records, for_each_batch

WINDOW_DAYS = 7


def run_theme_activity(
    raw_posts: DataFrame,
    output: str,
    checkpoint: str,
    rules: AnalysisRules = UNCAPPED_RULES,
) -> DataFrame:
    """Update and return post, engagement and share totals per publication day and theme."""
    posts = clean_themes(type_posts(raw_posts), rules).filter(col("date").isNotNull())
    entries = posts.select(
        *DELIVERY_KEY,
        to_date("date").alias("day"),
        "theme",
        lit(1).alias("n_posts"),
        engagement().alias("total_engagement"),
        col("shares").alias("total_shares"),
    )
    return _maintain_running_totals(
        entries, lambda df: df, ["day", "theme"], output, checkpoint
    )


def run_hashtag_windows(
    raw_posts: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Update and return hashtag counts per one-week sliding window over the capture date."""

    def expand_to_windows(posts: DataFrame) -> DataFrame:
        occurrences = posts.select("day", explode("tags").alias("hashtag"))
        daily_counts = occurrences.groupBy(
            "day", lower("hashtag").alias("hashtag")
        ).count()
        starts = explode(array(*(date_sub("day", days) for days in range(WINDOW_DAYS))))
        return daily_counts.select(
            starts.alias("window_start"), "hashtag", col("count").alias("len")
        )

    entries = raw_posts.select(
        *DELIVERY_KEY,
        to_date("captured_at").alias("day"),
        hashtags(col("text")).alias("tags"),
    )
    return _maintain_running_totals(
        entries, expand_to_windows, ["window_start", "hashtag"], output, checkpoint
    )


def trending_hashtags(window_counts: DataFrame, k: int = NUM_TOP_HASHTAGS) -> DataFrame:
    """Return the top ``k`` hashtags per window, with their counts from the previous week."""
    top_hashtags = top_k(window_counts, ["window_start"], [desc("len"), "hashtag"], k)
    previous_week = window_counts.select(
        date_add("window_start", WINDOW_DAYS).alias("window_start"),
        "hashtag",
        col("len").alias("earlier"),
    )
    previous_count = zero_if_null(col("earlier")).alias("previous_len")
    joined = top_hashtags.join(previous_week, ["window_start", "hashtag"], "left")
    return joined.select("window_start", "hashtag", "rank", "len", previous_count)


def _maintain_running_totals(
    entries: DataFrame,
    to_measures: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Incrementally sum the non-key columns of ``to_measures(entries)``, grouped by ``keys``."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                F.sum(col(name).cast(WIDE_DECIMAL_TYPE)).alias(name)
                for name in measure_cols
            ),
            F.max("arrival").alias("arrival"),
        )

    def with_arrival(df: DataFrame, commit_number: int) -> DataFrame:
        return df.withColumn("arrival", lit(commit_number).cast("bigint"))

    def compute_deltas(new_entries: DataFrame, commit_number: int) -> DataFrame:
        return sum_by_key(
            with_arrival(to_measures(new_entries.drop(*DELIVERY_KEY)), commit_number)
        )

    def process_batch(batch_df: DataFrame) -> None:
        append_new_records(
            ledger, with_arrival(batch_df, ledger.next_number()), DELIVERY_KEY
        )
        high_water_mark = (
            totals.read(totals.commits()[-1:]).agg(F.max("arrival")).first()[0] or 0
        )
        pending = ledger.read().filter(col("arrival") > high_water_mark)
        if not to_measures(pending).isEmpty():
            totals.append(
                compute_deltas(pending, ledger.next_number() - 1), merge=sum_by_key
            )

    measure_cols = to_measures(entries).drop(*DELIVERY_KEY, *keys).columns
    ledger = CommitLog(
        entries.sparkSession, f"{output}/ledger", with_arrival(entries, 0).schema
    )
    totals = CommitLog(
        entries.sparkSession, f"{output}/totals", compute_deltas(entries, 0).schema
    )
    for_each_batch(entries, process_batch, checkpoint)
    return sum_by_key(totals.read()).select(
        *keys, *(clamp_to_bigint(col(n)).alias(n) for n in measure_cols)
    )
