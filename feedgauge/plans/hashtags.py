"""Hashtag analysis: frequency, distinct authors, co-occurrence and impact on engagement."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    spark_partition_id,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    try_divide,
    xxhash64,
)

from feedgauge.functions.aggregates import true_fraction
from feedgauge.functions.text import distinct_hashtags, hashtags, is_known
from feedgauge.operators.components import connected_components
from feedgauge.operators.cooccurrence import find_frequent_pairs
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import top_k
from feedgauge.plans.transform import engagement
from feedgauge.runtime import materialize, materialize_table, coalesce_scan

NUM_DISTINCTIVE_HASHTAGS = 5
MIN_SHARED_POSTS = 3
MIN_JACCARD_SIMILARITY = Fraction(1, 10)
HEAVY_HITTER_SHARE = 0.002

# A theta sketch with 2^13 entries is exact up to that many authors and within 1.1% (one standard
# error) above that. Unlike HyperLogLog, its estimate does not depend on input order.
_AUTHOR_SKETCH_LG_K = 13
_SKETCH_MERGE_PARTITIONS = 256


def explode_hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """Return one row per occurrence, with ``id``, ``tag_pos`` and the lowercased ``hashtag``."""
    occurrences = posts.select(
        "id", posexplode(hashtags(col("text"))).alias("tag_pos", "hashtag")
    )
    return occurrences.withColumn("hashtag", lower("hashtag"))


def rank_top_hashtags(enriched: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Rank the ``k`` most frequent hashtags per group, with the occurrence count in ``len``."""
    occurrences = enriched.select(
        *keys, explode(split("hashtags", " ")).alias("hashtag")
    )
    counts = (
        occurrences.filter(col("hashtag") != "")
        .groupBy(*keys, lower("hashtag").alias("hashtag"))
        .agg(count("*").alias("len"))
    )
    return top_k(counts, keys, [desc("len"), "hashtag"], k)


def hashtag_lift(enriched: DataFrame) -> DataFrame:
    """Compute each hashtag's lift: the viral rate of its posts divided by the overall viral rate."""
    base_rate = enriched.agg(true_fraction("is_viral")).scalar()
    return (
        enriched.withColumn("hashtag", explode(distinct_hashtags(col("text"))))
        .groupBy("hashtag")
        .agg(
            count("*").alias("n_posts"),
            count_if("is_viral").alias("n_viral"),
            avg("engagement_total").alias("mean_engagement"),
        )
        .withColumn("lift", try_divide(col("n_viral") / col("n_posts"), base_rate))
    )


def rank_distinctive_hashtags(
    enriched: DataFrame, key: str, k: int = NUM_DISTINCTIVE_HASHTAGS
) -> DataFrame:
    """Rank the ``k`` most overrepresented hashtags in each group relative to all posts.

    Hashtags are ranked by observed minus expected post count, which, unlike ``lift``, is not
    biased towards rare hashtags. ``key`` must not be null.
    """
    posts = materialize_table(enriched.select(key, "hashtags"))
    post_hashtags = posts.select(
        key, explode(distinct_hashtags(col("hashtags"))).alias("hashtag")
    )
    hashtag_counts = materialize(
        post_hashtags.groupBy(key, "hashtag").agg(count("*").alias("n_posts"))
    )
    base_rates = hashtag_counts.groupBy("hashtag").agg(
        (F.sum("n_posts") / posts.count()).alias("rate")
    )
    with_rates = join_dimension(
        hashtag_counts, base_rates, ["hashtag"], spread_by=[key]
    )
    with_group_sizes = join_dimension(
        with_rates, posts.groupBy(key).count(), [key], spread_by=["hashtag"]
    )

    observed = col("n_posts")
    expected = col("rate") * col("count")
    lift = observed / col("count") / col("rate")
    ranked = top_k(
        with_group_sizes.filter(lift > 1), [key], [expected - observed, "hashtag"], k
    )
    return ranked.select(key, "hashtag", "rank", "n_posts", lift.alias("lift"))


def compute_hashtag_cooccurrence(
    posts: DataFrame, min_shared_posts: int = MIN_SHARED_POSTS
) -> DataFrame:
    """Return co-occurring hashtag pairs with their Jaccard similarity and mean engagement."""
    return _pairs(posts, min_shared_posts).select(
        col("first").alias("hashtag_a"),
        col("second").alias("hashtag_b"),
        col("both").alias("n_posts"),
        (col("total") / col("both")).alias("mean_engagement"),
        (col("both") / col("either")).alias("jaccard"),
    )


def hashtag_communities(
    posts: DataFrame,
    min_shared_posts: int = MIN_SHARED_POSTS,
    min_jaccard: Fraction = MIN_JACCARD_SIMILARITY,
) -> DataFrame:
    """Find connected components of the hashtag similarity graph, each named for its first hashtag."""
    edges = materialize(_pairs(posts, min_shared_posts, min_jaccard))
    hashtag_counts = edges.select("first", "first_sets").union(
        edges.select("second", "second_sets")
    )
    members = connected_components(edges.select("first", "second")).toDF(
        "hashtag", "community"
    )
    members = materialize(
        members.join(hashtag_counts.toDF("hashtag", "n_posts").distinct(), "hashtag")
    )
    community_sizes = members.groupBy("community").agg(
        count("*").alias("community_size")
    )
    with_sizes = join_dimension(
        members, community_sizes, ["community"], spread_by=["hashtag"]
    )
    return with_sizes.select("hashtag", "community", "community_size", "n_posts")


def estimate_hashtag_authors(posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct authors for each hashtag, per month and overall.

    The overall estimate merges the monthly sketches, so posts are scanned and shuffled once.
    """
    month = coalesce(date_format(to_date("date"), "yyyy-MM"), lit("undated"))
    authored_posts = (
        coalesce_scan(posts)
        .filter(is_known(col("author_link")))
        .select(month.alias("month"), xxhash64("author_link").alias("author"), "text")
    )
    monthly_sketches = (
        authored_posts.withColumn("hashtag", explode(distinct_hashtags(col("text"))))
        .groupBy("hashtag", "month")
        .agg(
            count("*").alias("posts"),
            theta_sketch_agg("author", _AUTHOR_SKETCH_LG_K).alias("sketch"),
        )
    )
    distinct_authors = theta_sketch_estimate(
        theta_union_agg("sketch", _AUTHOR_SKETCH_LG_K)
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("hashtag", "period")
        .agg(F.sum("posts").alias("n_posts"), distinct_authors.alias("authors"))
    )


def estimate_frequent_hashtags(
    posts: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter hashtags with at least ``min_share`` of occurrences, shuffling only sketches.

    A frequent-items sketch's error is at most 3.5 / ``max_items_tracked`` of the total, here under
    a fifth of ``min_share``. A cutoff at 75% of ``min_share`` therefore misses no heavy hitter and
    returns no hashtag below half of ``min_share``. Per-task sketches are merged in two stages.
    """
    max_results = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    partial_sketches = (
        explode_hashtag_occurrences(posts)
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(hashtag, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("uses"),
        )
    )
    # Combining zero sketches fails, so group by a constant to get no rows when there are no hashtags.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("uses").alias("total"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    is_heavy_hitter = col("estimate") >= 0.75 * min_share * col("total")
    return merged_sketch.select(top_items.alias("hashtag", "estimate"), "total").filter(
        is_heavy_hitter
    )


def _pairs(
    posts: DataFrame, min_shared_posts: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    tags = distinct_hashtags(col("text")).alias("items")
    engagement_value = engagement().cast("double").alias("value")
    return find_frequent_pairs(
        posts.select(tags, engagement_value), min_shared_posts, min_jaccard
    )
