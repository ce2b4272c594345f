"""Reports for authors on what high-performing posts have in common, based on enriched posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    ln,
    log1p,
    lower,
    max_by,
    size,
    when,
)

from feedgauge.functions.aggregates import concat_ordered, true_fraction
from feedgauge.functions.numbers import (
    WIDE_DECIMAL_TYPE,
    power_of_ten_below,
    clamp_to_bigint,
)
from feedgauge.functions.text import distinct_hashtags, is_known
from feedgauge.operators import histograms
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import number_rows, top_k
from feedgauge.operators.regression import fit_least_squares
from feedgauge.plans.cohorts import explode_cohorts, has_high_engagement
from feedgauge.plans.hashtags import rank_top_hashtags
from feedgauge.plans.kpis import SLOT_COLUMNS, assign_cohort_slots, compute_slot_means
from feedgauge.plans.sentiment import score_sentiment, tone
from feedgauge.runtime import materialize

# Hashtags that match a theme, in addition to the theme name itself.
THEME_SYNONYMS = {"IA": "#ai"}

_LENGTH_BUCKET_WIDTH = 50
_MAX_LENGTH_BUCKET = 300
_SATURDAY = 6


def cohort_comparison(enriched: DataFrame, listed: int = 3) -> DataFrame:
    """Compare the two cohorts, including the top ``listed`` themes and hashtags of each."""
    in_both_cohorts = (col("is_viral") & has_high_engagement()).alias("in_both")
    # Materialize so that the three aggregations below read the post text only once.
    columns = [
        "cohort",
        "theme",
        "text_length",
        "followers",
        "hashtags",
        in_both_cohorts,
    ]
    cohort_posts = materialize(explode_cohorts(enriched).select(*columns))
    cohort_stats = cohort_posts.groupBy("cohort").agg(
        count("*").alias("n_posts"),
        count_if("in_both").alias("n_in_both"),
        avg("text_length").alias("mean_text_length"),
        avg("followers").alias("mean_followers"),
    )
    return _add_top_themes_and_hashtags(cohort_stats, cohort_posts, ["cohort"], listed)


def slot_playbook(enriched: DataFrame, listed: int = 3) -> DataFrame:
    """Return the timing KPI with the top ``listed`` themes and hashtags of each time slot."""
    keys = ["cohort", *SLOT_COLUMNS]
    columns = [*keys, "theme", "engagement_total", "shares", "hashtags"]
    cohort_posts = materialize(assign_cohort_slots(enriched).select(*columns))
    return _add_top_themes_and_hashtags(
        compute_slot_means(cohort_posts), cohort_posts, keys, listed
    )


def theme_playbook(enriched: DataFrame, listed: int = 5) -> DataFrame:
    """Return the median length, best time slot and top hashtags of high-engagement posts per theme."""
    columns = ["theme", *SLOT_COLUMNS, "engagement_total", "text_length", "hashtags"]
    high_engagement_posts = materialize(
        enriched.filter(has_high_engagement()).select(*columns)
    )
    length_stats = (
        histograms.histogram(high_engagement_posts, ["theme"], "text_length")
        .groupBy("theme")
        .agg(
            histograms.count().alias("n_fort"),
            histograms.median().alias("median_text_length"),
        )
    )
    slot_means = (
        high_engagement_posts.filter(col("day_of_week").isNotNull())
        .groupBy("theme", *SLOT_COLUMNS)
        .agg(avg("engagement_total").alias("mean"))
    )
    best_slots = top_k(slot_means, ["theme"], [desc("mean"), *SLOT_COLUMNS], 1).drop(
        "rank"
    )
    theme_stats = length_stats.join(
        best_slots.toDF("theme", "best_day", "best_time", "best_mean_engagement"),
        "theme",
        "left",
    )
    return _add_top_items(
        theme_stats,
        rank_top_hashtags(high_engagement_posts, ["theme"], listed),
        ["theme"],
        "hashtag",
    )


def author_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate posts per author and rank authors by total engagement; ties share a rank."""
    engagement_histogram = histograms.histogram(
        enriched.filter(is_known(col("author_link"))),
        ["author_link"],
        "engagement_total",
        count_if("is_viral").alias("viral"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        max_by("followers", "id").alias("followers"),
    )
    author_stats = engagement_histogram.groupBy("author_link").agg(
        histograms.count().alias("n_posts"),
        F.sum("viral").alias("n_viral"),
        clamp_to_bigint(
            F.sum(col("value").cast(WIDE_DECIMAL_TYPE) * col("rows"))
        ).alias("total_engagement"),
        histograms.median().alias("median_engagement"),
        max_by("first_id", "value").alias("best_post_id"),
        max_by("followers", "last_id").alias("followers"),
    )
    numbered = number_rows(
        author_stats, [], [desc("total_engagement"), "author_link"], "place"
    )
    ranks = numbered.groupBy("total_engagement").agg((F.min("place") + 1).alias("rank"))
    ranked = join_dimension(
        numbered, ranks, ["total_engagement"], spread_by=["author_link"]
    )
    return ranked.select(*author_stats.columns, "rank")


def length_band() -> Column:
    """Bucket text length by rounding down to a multiple of 50, capped at 300."""
    length = col("text_length")
    return least(length - length % _LENGTH_BUCKET_WIDTH, lit(_MAX_LENGTH_BUCKET)).cast(
        "int"
    )


def audience_length_grid(enriched: DataFrame) -> DataFrame:
    """Compute viral rate and engagement by follower count bucket and text length bucket."""
    buckets = {
        "follower_band": power_of_ten_below(col("followers")),
        "length_band": length_band(),
    }
    viral_count = count_if("is_viral").alias("viral")
    return (
        histograms.histogram(
            enriched.withColumns(buckets),
            list(buckets),
            "engagement_total",
            viral_count,
        )
        .groupBy(*buckets)
        .agg(
            histograms.count().alias("n_posts"),
            (F.sum("viral") / histograms.count()).alias("viral_rate"),
            histograms.mean().alias("mean_engagement"),
            histograms.median().alias("median_engagement"),
        )
    )


def theme_tag_alignment(enriched: DataFrame) -> DataFrame:
    """Compare posts with a hashtag matching their theme, with only other hashtags, and with none."""
    theme, tags = col("theme"), col("tags")
    synonyms = (when(theme == name, tag) for name, tag in THEME_SYNONYMS.items())
    theme_tags = array(concat(lit("#"), lower(theme)), *synonyms)
    alignment = (
        when(arrays_overlap(tags, theme_tags), "aligned")
        .when(size(tags) > 0, "other")
        .otherwise("none")
    )
    with_tags = enriched.withColumn("tags", distinct_hashtags(col("text")))
    return _aggregate_performance(with_tags, ["theme", alignment.alias("tagging")])


def compute_sentiment_impact(enriched: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compare the positive, neutral and negative posts of each theme."""
    scored = score_sentiment(
        enriched, lexicon, keep=["theme", "is_viral", "engagement_total"]
    )
    return _aggregate_performance(
        scored, ["theme", tone(col("sentiment")).alias("tone")]
    )


def fit_engagement_regression(prepared: DataFrame) -> DataFrame:
    """Regress log engagement of dated posts on followers, length, hashtag count and a weekend flag."""

    def log_count(column: str) -> Column:
        return log1p(greatest(column, lit(0)))

    features = {
        "log_followers": log_count("followers"),
        "log_length": ln("text_length"),
        "nbr_hashtags": col("nbr_hashtags"),
        "weekend": (col("day_of_week") >= _SATURDAY).cast("int"),
    }
    dated_posts = prepared.filter(col("date").isNotNull())
    observations = dated_posts.withColumns(
        features | {"outcome": log_count("engagement_total")}
    )
    fit = fit_least_squares(observations, "outcome", list(features))
    return fit.withColumnRenamed("n_rows", "n_posts")


def _aggregate_performance(posts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return posts.groupBy(*keys).agg(
        count("*").alias("n_posts"),
        true_fraction("is_viral").alias("viral_rate"),
        avg("engagement_total").alias("mean_engagement"),
    )


def _add_top_themes_and_hashtags(
    report: DataFrame, posts: DataFrame, keys: list[str], listed: int
) -> DataFrame:
    top_themes = top_k(
        posts.groupBy(*keys, "theme").count(), keys, [desc("count"), "theme"], listed
    )
    top_tags = rank_top_hashtags(posts, keys, listed)
    return _add_top_items(
        _add_top_items(report, top_themes, keys, "theme"), top_tags, keys, "hashtag"
    )


def _add_top_items(
    report: DataFrame, ranked_items: DataFrame, keys: list[str], item_column: str
) -> DataFrame:
    """Concatenate each group's ranked items into a string column such as ``top_themes``."""
    output_column = f"top_{item_column}s"
    top_items = ranked_items.groupBy(*keys).agg(
        concat_ordered(item_column, "rank").alias(output_column)
    )
    return report.join(top_items, keys, "left").fillna({output_column: ""})
