"""Exploratory analysis of posts and the statistics used by the exploratory charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
)

from feedgauge.functions.aggregates import pearson_correlation, varies
from feedgauge.operators import histograms
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import rank_rows
from feedgauge.runtime import materialize, coalesce_scan

_BOX_PLOT_SPLIT_COLUMNS = ["engagement_category", "is_viral"]
_BOX_PLOT_KEYS = ("split_by", "label")
_WHISKER_IQR_MULTIPLIER = 1.5
_PERCENTILE_ACCURACY = 10_000


def count_posts_by_theme(posts: DataFrame) -> DataFrame:
    """Rank the raw theme values by post count, treating null as a separate theme."""
    counts = posts.groupBy("theme").count()
    return rank_rows(counts, [desc("count"), asc_nulls_last("theme")])


def preview_posts(posts: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` posts by id, with their ``position``.

    The ids are collected first, so text is read only from the parts of the table that contain them.
    """
    first_ids = [
        row.id for row in coalesce_scan(posts.select("id")).orderBy("id").take(num_rows)
    ]
    position = array_position(lit(first_ids).cast("array<bigint>"), col("id")).cast(
        "int"
    )
    return posts.filter(col("id").isin(first_ids)).select(
        position.alias("position"), "*"
    )


def compute_driver_correlations(prepared: DataFrame) -> DataFrame:
    """Correlate hashtag and follower counts with engagement and shares."""
    return prepared.agg(
        pearson_correlation("nbr_hashtags", "engagement_total").alias(
            "corr_nbr_hashtags_engagement"
        ),
        pearson_correlation("nbr_hashtags", "shares").alias("corr_nbr_hashtags_shares"),
        pearson_correlation("followers", "shares").alias("corr_nbr_followers_shares"),
        pearson_correlation("followers", "engagement_total").alias(
            "corr_nbr_followers_engagement_total"
        ),
    )


def fit_likes_trend(posts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of likes on followers; undefined statistics are null."""
    has_variance = varies("followers")
    return posts.agg(
        count("*").alias("n_posts"),
        when(has_variance, regr_slope("likes", "followers")).alias("slope"),
        when(has_variance, regr_intercept("likes", "followers")).alias("intercept"),
        (pearson_correlation("followers", "likes") ** 2).alias("r_squared"),
    )


def length_box_stats(enriched: DataFrame) -> DataFrame:
    """Compute text length quartiles, whiskers and outlier counts by category and by virality."""
    length_histogram = histograms.histogram(
        _unpivot_box_plot_groups(enriched), _BOX_PLOT_KEYS, "text_length"
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    group_window = Window.partitionBy(*_BOX_PLOT_KEYS)
    with_quartiles = length_histogram.withColumns(
        {
            name: histograms.interpolated_quantile(fraction, over=group_window)
            for name, fraction in quartiles.items()
        }
    )
    length = col("value")
    fence_offset = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = length.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return with_quartiles.groupBy(*_BOX_PLOT_KEYS).agg(
        histograms.count().alias("count"),
        *(F.max(name).alias(name) for name in quartiles),
        F.min(when(is_inlier, length)).alias("whisker_low"),
        F.max(when(is_inlier, length)).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("n_outliers"),
    )


def find_length_outliers(enriched: DataFrame) -> DataFrame:
    """Return the posts outside the whiskers of each ``length_box_stats`` group."""
    lengths = materialize(
        enriched.select("id", "text_length", *_BOX_PLOT_SPLIT_COLUMNS)
    )
    whiskers = length_box_stats(lengths).select(
        *_BOX_PLOT_KEYS, "whisker_low", "whisker_high"
    )
    with_whiskers = join_dimension(
        _unpivot_box_plot_groups(lengths), whiskers, _BOX_PLOT_KEYS, spread_by=["id"]
    )
    is_inlier = col("text_length").between(col("whisker_low"), col("whisker_high"))
    return with_whiskers.filter(~is_inlier).select(*_BOX_PLOT_KEYS, "id", "text_length")


def estimate_theme_thresholds(
    prepared: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate share and engagement percentiles per theme, with a relative rank error of 1/10,000."""
    fractions = [percentile / 100 for percentile in percentiles]
    metric_columns = {"shares": "shares", "engagement": "engagement_total"}
    theme_estimates = (
        coalesce_scan(prepared)
        .groupBy("theme")
        .agg(
            count("*").alias("n_posts"),
            *(
                percentile_approx(column, fractions, _PERCENTILE_ACCURACY).alias(metric)
                for metric, column in metric_columns.items()
            ),
        )
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        theme_estimates.unpivot(
            ["theme", "n_posts"], list(metric_columns), "measure", "estimates"
        )
        .select("*", exploded_estimates.alias("percent", "estimate"))
        .select("theme", "measure", "percent", "n_posts", "estimate")
    )


def _unpivot_box_plot_groups(enriched: DataFrame) -> DataFrame:
    with_string_labels = enriched.withColumn("is_viral", col("is_viral").cast("string"))
    return with_string_labels.unpivot(
        ["id", "text_length"], _BOX_PLOT_SPLIT_COLUMNS, *_BOX_PLOT_KEYS
    )
