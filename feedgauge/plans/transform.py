"""The transformation job: cleaned themes, derived features and the two top cohorts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    hour,
    lit,
    md5,
    size,
    try_add,
    when,
)

from feedgauge.functions.dates import day_of_week, time_of_day
from feedgauge.functions.numbers import WIDE_DECIMAL_TYPE, clamp_to_bigint, zero_if_null
from feedgauge.functions.text import hashtags, text_length
from feedgauge.operators.ordering import top_k
from feedgauge.operators.quantiles import nearest_rank_quantiles
from feedgauge.runtime import coalesce_scan
from feedgauge.schemas import COUNT_COLUMNS, ENRICHED_POSTS, REACTION_COLUMNS
from feedgauge.settings import (
    CAPPED_RULES,
    HIGH_ENGAGEMENT,
    LOW_ENGAGEMENT,
    UNCAPPED_RULES,
    AnalysisRules,
)
from feedgauge.sources.tables import save_table


class Thresholds(NamedTuple):
    """The least shares of a viral post and the least engagement of a high-engagement post.

    Both are None if they were fitted on no posts; then no post reaches them.
    """

    shares: int | None
    engagement: int | None


def engagement() -> Column:
    """The sum of a post's likes, comments and shares, with unknown ones as 0. It saturates."""
    likes, comments, shares = (zero_if_null(col(name)) for name in REACTION_COLUMNS)
    beyond_range = clamp_to_bigint(likes.cast(WIDE_DECIMAL_TYPE) + comments + shares)
    return coalesce(try_add(try_add(likes, comments), shares), beyond_range, lit(0))


def has_analysed_theme(rules: AnalysisRules) -> Column:
    """Whether a post has a theme that is not excluded."""
    return col("theme").isNotNull() & ~col("theme").isin(*rules.excluded_themes)


def canonical_theme(rules: AnalysisRules) -> Column:
    """A post's theme, with an alias replaced by the theme it stands for."""
    theme = col("theme")
    aliases = (
        when(theme == alias, name) for alias, name in rules.theme_aliases.items()
    )
    return coalesce(*aliases, theme)


def fill_null_counters(posts: DataFrame) -> DataFrame:
    """Let 0 stand for unknown counters."""
    return posts.withColumns({name: zero_if_null(col(name)) for name in COUNT_COLUMNS})


def clean_themes(posts: DataFrame, rules: AnalysisRules) -> DataFrame:
    """Drop the posts without an analysed theme, and merge the aliases."""
    return posts.filter(has_analysed_theme(rules)).withColumn(
        "theme", canonical_theme(rules)
    )


def downsample_dominant_theme(posts: DataFrame, rules: AnalysisRules) -> DataFrame:
    """Keep a random ``rules.cap`` posts of the dominant theme, and all others.

    Only the highest winning draw is looked up, which turns the cap into a plain filter.
    """
    if rules.cap is None:
        return posts
    is_dominant = col("theme") == rules.capped_theme
    draws = (
        coalesce_scan(posts)
        .filter(is_dominant)
        .select(_deterministic_random(rules.seed).alias("draw"))
    )
    highest = draws.orderBy("draw").limit(rules.cap).agg(F.max("draw")).first()[0]
    return posts.filter(
        ~is_dominant | (_deterministic_random(rules.seed) <= lit(highest))
    )


def balance_themes(posts: DataFrame, rules: AnalysisRules = CAPPED_RULES) -> DataFrame:
    """Draw ``rules.cap`` posts from every theme: ``id``, ``theme`` and the theme's full size."""
    if rules.cap is None:
        raise ValueError("balancing themes needs a cap")
    themed = clean_themes(posts, rules).select("id", "theme")
    sizes = themed.groupBy("theme").agg(count("*").alias("theme_posts"))
    drawn = top_k(
        coalesce_scan(themed),
        ["theme"],
        [_deterministic_random(rules.seed), "id"],
        rules.cap,
    )
    return drawn.join(sizes, "theme").select("id", "theme", "theme_posts")


def add_features(posts: DataFrame) -> DataFrame:
    """Derive engagement, length, posting slot and hashtags. Unused ones cost nothing."""
    text, date = col("text"), col("date")
    featured = fill_null_counters(posts).withColumns(
        {
            "engagement_total": engagement(),
            "text_length": text_length(text),
            "day_of_week": day_of_week(date),
            "hour": hour(date),
            "hashtags": array_join(hashtags(text), " "),
            "nbr_hashtags": size(hashtags(text)).cast("bigint"),
        }
    )
    return add_time_of_day(featured)


def add_time_of_day(posts: DataFrame) -> DataFrame:
    """Name the part of the day of each post's ``hour``, which the enriched table does not store."""
    return posts.withColumn("time_of_day", time_of_day(col("hour")))


def prepare_posts(posts: DataFrame, rules: AnalysisRules) -> DataFrame:
    """Select the analysed posts and derive their features."""
    return add_features(downsample_dominant_theme(clean_themes(posts, rules), rules))


def fit_thresholds(prepared: DataFrame, quantile: float) -> Thresholds:
    """Find the exact quantile of shares and of engagement."""
    found = nearest_rank_quantiles(prepared, ["shares", "engagement_total"], [quantile])
    return Thresholds(found["shares", quantile], found["engagement_total", quantile])


def flag_cohorts(prepared: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``is_viral`` and ``engagement_category``. A post at a threshold is in the cohort."""
    is_high = meets_threshold("engagement_total", thresholds.engagement)
    return prepared.withColumns(
        {
            "is_viral": meets_threshold("shares", thresholds.shares),
            "engagement_category": when(is_high, HIGH_ENGAGEMENT).otherwise(
                LOW_ENGAGEMENT
            ),
        }
    )


def meets_threshold(measure: str, threshold: int | None) -> Column:
    """Whether a measure is at least its threshold."""
    return lit(False) if threshold is None else col(measure) >= threshold


def enrich_posts(posts: DataFrame, rules: AnalysisRules = UNCAPPED_RULES) -> DataFrame:
    """Prepare the posts and flag them by their own thresholds.

    The thresholds enter the plan as constants, so a filter on a cohort costs no join.
    """
    prepared = prepare_posts(posts, rules)
    return flag_cohorts(prepared, fit_thresholds(prepared, rules.quantile))


def run_transform(
    posts: DataFrame, output: str, rules: AnalysisRules = UNCAPPED_RULES
) -> DataFrame:
    """Write the enriched table in place of the earlier one, and return it."""
    return save_table(enrich_posts(posts, rules).select(*ENRICHED_POSTS.names), output)


def _deterministic_random(seed: int) -> Column:
    """A random number that depends only on seed and id, not on how the table is laid out."""
    return md5(concat(lit(f"{seed}:"), col("id").cast("string")))
