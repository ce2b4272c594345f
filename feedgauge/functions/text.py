"""Text expressions for extracting hashtags and words and building post deduplication keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    transform,
    trim,
    unhex,
)

from feedgauge.settings import UNKNOWN

# Java's \w and \s match only ASCII, so use explicit Unicode character classes.
WORD_PATTERN = r"[\p{L}\p{N}_]++"
HASHTAG_PATTERN = f"#{WORD_PATTERN}"
_TOKEN_PATTERN = r"\P{IsWhite_Space}+"

# Word separators replaced by ``wording``. The lookahead skips the common case of a single space.
_SEPARATOR_PATTERN = rf"(?! ?[a-zA-Z])(?:{HASHTAG_PATTERN}|[^\p{{L}}\p{{N}}])++"


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def hashtags(text: Column) -> Column:
    """Extract hashtags in order, preserving the ``#`` prefix, case and duplicates."""
    return _matches(text, HASHTAG_PATTERN)


def distinct_hashtags(text: Column) -> Column:
    """Extract lowercased, deduplicated hashtags."""
    return array_distinct(transform(hashtags(text), lambda tag: lower(tag)))


def words(text: Column) -> Column:
    """Extract runs of letters, numbers and underscores, including those inside hashtags."""
    return _matches(text, WORD_PATTERN)


def text_length(text: Column) -> Column:
    """Count space-delimited tokens, including empty ones. Line breaks are not delimiters."""
    num_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return num_spaces.cast("bigint") + 1


def wording(text: Column) -> Column:
    """Normalize text for repost detection by removing hashtags and punctuation and lowercasing."""
    return lower(trim(regexp_replace(text, _SEPARATOR_PATTERN, " ")))


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token, or an empty string if there is none.

    No-break spaces count as whitespace.
    """
    return regexp_extract(text, _TOKEN_PATTERN, 0)


def is_known(value: Column) -> Column:
    """Return whether a value is neither null nor the ``UNKNOWN`` placeholder."""
    return value.isNotNull() & (value != UNKNOWN)


def is_identifiable(author_link: Column, text: Column) -> Column:
    """Return whether a row has the author link and text that form a post's deduplication key."""
    return is_known(author_link) & (author_link != "") & is_known(text) & (text != "")


def fingerprint(*values: Column) -> Column:
    """Hash non-null strings to 32 bytes so they can be compared without shuffling the full text.

    Each string is length-prefixed, so different tuples never produce the same SHA-256 input.
    """
    length_prefixed = [
        part for value in values for part in (octet_length(value).cast("string"), value)
    ]
    return unhex(sha2(concat_ws(":", *length_prefixed), 256))
