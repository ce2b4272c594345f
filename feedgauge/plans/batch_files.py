"""Parsers for the three CSV formats that collection produces.

Each parser takes a DataFrame of files with ``file_id``, ``file_name`` and ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    day,
    format_string,
    hour,
    month,
    regexp_extract,
    regexp_replace,
    when,
    year,
)

from feedgauge.functions.dates import to_timestamp
from feedgauge.operators.joins import join_dimension
from feedgauge.plans.extraction import POST_KEY, extract_posts
from feedgauge.plans.followers import attach_followers
from feedgauge.runtime import materialize
from feedgauge.schemas import LOAD_FILE, POST_FIELDS, RUN_FILE, THEME_FILE
from feedgauge.sources.csv_files import parse_files
from feedgauge.sources.theme_archive import ThemeArchive

# <theme>_HH_mm_dd_MM_yyyy.csv
_THEME_FILE_PATTERN = (
    r"(?s)\A(.*)_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{4})\.csv\z"
)
_TIMESTAMP_REPLACEMENT = "$6-$5-$4 $2:$3:00"


def parse_theme_files(files: DataFrame) -> DataFrame:
    """Parse per-theme files, extracting the theme and capture minute from each file name."""
    theme, minute = _parse_theme_and_timestamp()
    is_valid_name = (theme != "") & minute.isNotNull()
    metadata_cols = {
        "file_theme": when(is_valid_name, theme),
        "captured_minute": when(is_valid_name, minute),
    }
    files_with_metadata = files.withColumns(metadata_cols).select(
        "file_id", *metadata_cols, "content"
    )
    records = parse_files(files_with_metadata, THEME_FILE).filter("is_well_formed")
    row_index = col("row_index").try_cast("bigint")
    return records.select(
        "file_id", "file_theme", "captured_minute", row_index, *POST_FIELDS
    )


def run_theme_archive(feed_pages: DataFrame, output: str) -> DataFrame:
    """Write all posts of each search to a file named after its theme and last capture minute.

    Only the batches in ``feed_pages`` are overwritten. Returns the archive, read back from storage.
    """
    # Format the fields individually: a timestamp pattern would apply the session time zone.
    time_parts = (
        extract(F.max("captured_at")) for extract in (hour, F.minute, day, month, year)
    )
    file_name = format_string("%s_%02d_%02d_%02d_%02d_%04d.csv", "theme", *time_parts)
    searches = materialize(
        feed_pages.groupBy("batch", "theme").agg(file_name.alias("file_name"))
    )
    posts = materialize(extract_posts(feed_pages).withColumn("date", col("date_text")))

    archive = ThemeArchive(feed_pages.sparkSession, output)
    archive.write(
        searches,
        join_dimension(posts, searches, ["batch", "theme"], POST_KEY),
        POST_KEY,
    )
    return archive.read().select(
        "batch", "file_name", *_parse_theme_and_timestamp(), *THEME_FILE.names
    )


def parse_run_files(files: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """Parse per-run files and enrich them with author follower counts, ready for loading."""
    records = parse_files(files.select("file_id", "content"), RUN_FILE).filter(
        "is_well_formed"
    )
    enriched = attach_followers(records, profile_pages, ["file_id", "record_pos"])
    return enriched.select("file_id", *POST_FIELDS, "followers")


def parse_load_files(files: DataFrame) -> DataFrame:
    """Parse semicolon-delimited files with followers, keeping the raw ``record`` if malformed."""
    records = parse_files(files.select("file_id", "content"), LOAD_FILE, separator=";")
    return records.withColumn("record", when(~col("is_well_formed"), col("record")))


def filter_malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw records that have the wrong number of fields."""
    return records.filter(~col("is_well_formed")).select(
        "file_id", "record_pos", "record"
    )


def _parse_theme_and_timestamp() -> tuple[Column, Column]:
    file_name = col("file_name")
    timestamp_str = when(
        file_name.rlike(_THEME_FILE_PATTERN),
        regexp_replace(file_name, _THEME_FILE_PATTERN, _TIMESTAMP_REPLACEMENT),
    )
    theme = regexp_extract(file_name, _THEME_FILE_PATTERN, 1)
    return theme.alias("file_theme"), to_timestamp(timestamp_str).alias(
        "captured_minute"
    )
