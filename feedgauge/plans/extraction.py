"""Extract posts from stored search pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    substring_index,
    transform,
    try_element_at,
    when,
)

from feedgauge.functions.dates import estimate_publication_time, format_timestamp
from feedgauge.functions.text import first_token
from feedgauge.settings import UNKNOWN
from feedgauge.sources.pages import with_post_containers

POST_KEY = ("page_id", "post_pos")

# Patterns for French and English button labels. The comment pattern takes precedence.
_COMMENT_LABEL_PATTERN = "comment"
_SHARE_LABEL_PATTERN = "republication|share"
_AGE_SEPARATOR = "•"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML into the raw fields of its post containers."""
    return with_post_containers(
        pages.select("page_id", "batch", "theme", "captured_at", "html")
    )


def explode_containers(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per post container, with its extracted fields.

    ``is_post`` is false for a container that has an author but no author link. Such a container
    is not treated as a post, but it still occupies a ``post_pos`` index.
    """
    containers = parsed_pages.select(
        "*", posexplode("containers").alias("post_pos", "raw")
    )
    raw = col("raw")
    labels = transform(raw["labels"], lambda label: lower(label))
    comment_labels = F.filter(labels, lambda label: label.rlike(_COMMENT_LABEL_PATTERN))
    share_labels = F.filter(
        labels,
        lambda label: ~label.rlike(_COMMENT_LABEL_PATTERN)
        & label.rlike(_SHARE_LABEL_PATTERN),
    )
    extracted = containers.select(
        *POST_KEY,
        "batch",
        "theme",
        "captured_at",
        (~raw["has_author"] | raw["author_link"].isNotNull()).alias("is_post"),
        _coalesce_unknown(raw["author"]).alias("author"),
        raw["author_link"].alias("author_link"),
        _coalesce_unknown(raw["body"]).alias("text"),
        substring_index(_coalesce_unknown(raw["age"]), _AGE_SEPARATOR, 1).alias(
            "age_label"
        ),
        coalesce(raw["likes"], lit("0")).alias("likes"),
        _extract_last_count(comment_labels).alias("comments"),
        _extract_last_count(share_labels).alias("shares"),
    )
    age_label = col("age_label")
    fallback_date_text = when(age_label.contains(UNKNOWN), UNKNOWN).otherwise(age_label)
    with_date = extracted.withColumn(
        "date", estimate_publication_time(age_label, col("captured_at"))
    )
    return with_date.withColumn(
        "date_text", coalesce(format_timestamp(col("date")), fallback_date_text)
    )


def extract_containers(pages: DataFrame) -> DataFrame:
    """Parse pages and extract their containers, deduplicating pages delivered more than once.

    Deduplication runs after parsing, so the shuffle moves posts rather than the much larger pages.
    """
    return explode_containers(parse_pages(pages)).dropDuplicates(list(POST_KEY))


def extract_posts(pages: DataFrame) -> DataFrame:
    """Return one row per post of each distinct page."""
    return extract_containers(pages).filter("is_post")


def _coalesce_unknown(field: Column) -> Column:
    return coalesce(field, lit(UNKNOWN))


def _extract_last_count(labels: Column) -> Column:
    return coalesce(first_token(try_element_at(labels, lit(-1))), lit("0"))
