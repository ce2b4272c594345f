"""Explicit schemas for the tables shared between jobs. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING, _TIME = StringType(), TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


REACTION_COLUMNS = ("likes", "comments", "shares")
COUNT_COLUMNS = (*REACTION_COLUMNS, "followers")
POST_FIELDS = ("author", "author_link", "text", "date", *REACTION_COLUMNS, "theme")

# CSV schemas are all strings: per-run files, per-run-and-theme files, and load-ready files.
RUN_FILE = _build_schema(**dict.fromkeys(POST_FIELDS, _STRING))
THEME_FILE = _build_schema(*_build_schema(row_index=_STRING), *RUN_FILE)
LOAD_FILE = _build_schema(*RUN_FILE, followers=_STRING)

FEED_PAGES = _build_schema(
    page_id=_LONG, batch=_STRING, theme=_STRING, captured_at=_TIME, html=_STRING
)
PROFILE_PAGES = _build_schema(author_link=_STRING, captured_at=_TIME, html=_STRING)
BATCH_FILES = _build_schema(
    file_id=_LONG, folder=_STRING, file_name=_STRING, content=_STRING
)
SEARCH_THEMES = _build_schema(theme=_STRING, search_order=_INT)
LEXICON = _build_schema(word=_STRING, polarity=_DOUBLE)

RAW_POSTS = _build_schema(
    *_build_schema(batch=_STRING, row_pos=_LONG, captured_at=_TIME), *LOAD_FILE
)

POSTS = _build_schema(
    id=_LONG,
    author=_STRING,
    author_link=_STRING,
    text=_STRING,
    date=_TIME,
    likes=_LONG,
    comments=_LONG,
    shares=_LONG,
    theme=_STRING,
    followers=_LONG,
)

# The history adds lineage columns: each post's collection run and page, or its source file.
HISTORY = _build_schema(
    *POSTS,
    batch=_STRING,
    row_pos=_LONG,
    captured_at=_TIME,
    page_id=_LONG,
    post_pos=_INT,
    file_id=_LONG,
)

ENRICHED_POSTS = _build_schema(
    *POSTS,
    engagement_total=_LONG,
    text_length=_LONG,
    day_of_week=_INT,
    hour=_INT,
    hashtags=_STRING,
    nbr_hashtags=_LONG,
    is_viral=_BOOLEAN,
    engagement_category=_STRING,
)

CORE_POSTS = _build_schema(
    id=_LONG, vector=ArrayType(_DOUBLE), block=_LONG, cluster=_INT
)
CATEGORY_LEVELS = _build_schema(column=_STRING, level=_STRING, rows=_LONG, code=_LONG)

INPUT_TABLES = {
    "posts": POSTS,
    "raw_posts": RAW_POSTS,
    "feed_pages": FEED_PAGES,
    "profile_pages": PROFILE_PAGES,
    "batch_files": BATCH_FILES,
    "search_themes": SEARCH_THEMES,
    "lexicon": LEXICON,
}
