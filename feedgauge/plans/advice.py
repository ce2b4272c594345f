"""Hashtag recommendations for new posts, and backtesting of past recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    sha2,
    sort_array,
    stack,
    struct,
    to_date,
    to_json,
    transform,
    trunc,
    try_divide,
    unhex,
)

from feedgauge.functions.numbers import WIDE_DECIMAL_TYPE
from feedgauge.functions.text import distinct_hashtags
from feedgauge.operators.cooccurrence import find_frequent_pairs
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import number_rows
from feedgauge.operators.top_sums import LIST_DEPTHS, top_sums
from feedgauge.plans.cohorts import has_high_engagement
from feedgauge.plans.insights import length_band
from feedgauge.plans.kpis import SLOT_COLUMNS
from feedgauge.plans.loading import DELIVERY_KEY
from feedgauge.plans.transform import canonical_theme
from feedgauge.runtime import materialize, materialize_table
from feedgauge.settings import UNCAPPED_RULES, AnalysisRules

NUM_SUGGESTIONS = 5

_ALL_POSTS = "all"


def suggest_hashtags(
    enriched: DataFrame,
    raw_posts: DataFrame,
    k: int = NUM_SUGGESTIONS,
    rules: AnalysisRules = UNCAPPED_RULES,
    depths: tuple[int, ...] = LIST_DEPTHS,
) -> DataFrame:
    """Recommend ``k`` additional hashtags for each new post, based on similar top posts.

    Top posts are those in the viral or high-engagement cohort. Each is weighted by its overlap with
    the new post: one per shared hashtag and one for a matching theme. A hashtag's ``score`` is the
    total weight of the top posts that use it. This equals a sum of co-occurrence counts, so no
    post-to-post join is needed.
    """
    tags = coalesce(distinct_hashtags(col("text")), array())
    top_posts = enriched.filter(col("is_viral") | has_high_engagement())
    top_posts = materialize(
        top_posts.select(
            _theme_lookup_key(col("theme")).alias("cue"), tags.alias("items")
        )
    )
    pairs = find_frequent_pairs(top_posts.withColumn("value", lit(0)), min_shared=1)
    symmetric_pairs = stack(lit(2), "first", "second", "second", "first").alias(
        "cue", "item"
    )
    theme_tag_counts = (
        top_posts.select("cue", explode("items").alias("item"))
        .groupBy("cue", "item")
        .count()
    )
    weights = pairs.select(symmetric_pairs, col("both").alias("weight")).union(
        theme_tag_counts
    )

    lookup_keys = sort_array(
        array_compact(array_append(tags, _theme_lookup_key(canonical_theme(rules))))
    )
    # New posts with the same hashtags and theme share a query key, so each query is scored once.
    posts = raw_posts.select(*DELIVERY_KEY, lookup_keys.alias("cues")).distinct()
    posts = materialize_table(
        posts.withColumn("question", unhex(sha2(to_json("cues"), 256)))
    )
    queries = posts.select("question", explode("cues").alias("cue")).distinct()
    suggestions = join_dimension(
        posts,
        top_sums(queries, weights, k, depths),
        ["question"],
        DELIVERY_KEY,
        "inner",
    )
    return suggestions.select(
        *DELIVERY_KEY, "rank", col("item").alias("hashtag"), "score"
    )


def backtest(prepared: DataFrame) -> DataFrame:
    """Compare each choice's monthly engagement with its engagement and rank over prior months.

    A choice is a theme, slot, length band, hashtag count or hashtag. Its ``lift`` is its mean
    engagement divided by that of all posts in the same period. Posts are pre-aggregated by month,
    so the running totals scan only one row per choice and month.
    """
    scalar_factors = {
        _ALL_POSTS: lit(""),
        "theme": col("theme"),
        "slot": concat_ws("|", *SLOT_COLUMNS),
        "length": length_band(),
        "nbr_hashtags": col("nbr_hashtags"),
    }
    choices = concat(
        array(*map(_factor_choice_struct, scalar_factors, scalar_factors.values())),
        transform(
            distinct_hashtags(col("text")),
            lambda tag: _factor_choice_struct("hashtag", tag),
        ),
    )
    month = trunc(to_date("date"), "month").alias("month")
    monthly_totals = (
        prepared.filter(col("date").isNotNull())
        .select(month, col("engagement_total").cast(WIDE_DECIMAL_TYPE), inline(choices))
        .groupBy("month", "factor", "choice")
        .agg(count("*").alias("n_posts"), F.sum("engagement_total").alias("total"))
    )
    history_window = Window.partitionBy("factor", "choice").orderBy("month")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    means = materialize(
        monthly_totals.withColumn("past_posts", F.sum("n_posts").over(history_window))
        .withColumn(
            "past_mean",
            F.sum("total").over(history_window).cast("double") / col("past_posts"),
        )
        .withColumn("mean", col("total").cast("double") / col("n_posts"))
        .filter(col("past_posts") > 0)
    )

    is_overall = col("factor") == _ALL_POSTS
    baseline = means.filter(is_overall).selectExpr(
        "month", "mean AS usual", "past_mean AS past_usual"
    )
    rank_order = [desc("past_mean"), "choice"]
    ranked = number_rows(
        means.filter(~is_overall), ["month", "factor"], rank_order, "place"
    )
    return join_dimension(ranked, baseline, ["month"], spread_by=["choice"]).select(
        "month",
        "factor",
        "choice",
        "past_posts",
        try_divide("past_mean", "past_usual").alias("past_lift"),
        (col("place") + 1).alias("past_rank"),
        "n_posts",
        try_divide("mean", "usual").alias("lift"),
    )


def _theme_lookup_key(theme: Column) -> Column:
    """Prefix a theme so that its lookup key cannot collide with a hashtag."""
    return concat(lit("theme "), theme)


def _factor_choice_struct(factor: str, choice: Column) -> Column:
    return struct(lit(factor).alias("factor"), choice.cast("string").alias("choice"))
