"""Lexicon-based sentiment scoring of posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode_outer,
    when,
)

from feedgauge.functions.text import words
from feedgauge.operators.joins import join_dimension
from feedgauge.runtime import repartition_small_scan

# Polarities that cancel out leave floating-point error, which must still count as neutral.
_NEUTRAL_TOLERANCE = 1e-9


def score_sentiment(
    posts: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each post's ``matched_words`` count and their mean polarity as ``sentiment``.

    A word with several lexicon entries uses their mean polarity. The columns in ``keep`` are
    passed through to avoid joining the scores back to the posts.
    """
    polarities = (
        lexicon.filter(col("polarity").isNotNull())
        .groupBy(lower("word").alias("word"))
        .agg(avg("polarity").alias("polarity"))
    )
    tokens = (
        repartition_small_scan(posts.select("id", *keep, "text"))
        .select(
            "id", *keep, posexplode_outer(words(col("text"))).alias("position", "word")
        )
        .withColumn("word", lower("word"))
    )
    # Most tokens are not in the lexicon and can be dropped. Keep the first so every post has a row.
    is_matched_or_first = col("polarity").isNotNull() | (
        coalesce("position", lit(0)) == 0
    )
    mean_polarity = avg("polarity")
    return (
        join_dimension(tokens, polarities, ["word"], spread_by=["id"])
        .filter(is_matched_or_first)
        .groupBy("id", *keep)
        .agg(
            count("polarity").alias("matched_words"),
            when(F.abs(mean_polarity) >= _NEUTRAL_TOLERANCE, mean_polarity)
            .otherwise(0.0)
            .alias("sentiment"),
        )
    )


def tone(sentiment: Column) -> Column:
    """Label a sentiment score as positive, negative or neutral."""
    return (
        when(sentiment > 0, "positive")
        .when(sentiment < 0, "negative")
        .otherwise("neutral")
    )
