"""Input readers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.plans import transform
from feedgauge.settings import UNCAPPED_RULES
from feedgauge.sources.tables import read_input


def stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored post history without transforming it."""
    return read_input(spark, data_dir, "posts")


def read_prepared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all posts with an analysed theme and add feature columns."""
    return transform.prepare_posts(stored_posts(spark, data_dir), UNCAPPED_RULES)


def read_enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all posts with an analysed theme and add feature columns and cohort labels."""
    return transform.enrich_posts(stored_posts(spark, data_dir), UNCAPPED_RULES)


def read_collection_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the search pages, profile pages and configured themes, in that order."""
    table_names = ("feed_pages", "profile_pages", "search_themes")
    return [read_input(spark, data_dir, name) for name in table_names]


def read_csv_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the CSV files in one folder: ``themes``, ``runs`` or ``loads``."""
    return read_input(spark, data_dir, "batch_files").filter(col("folder") == folder)
