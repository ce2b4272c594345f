"""Queries that validate, read, write and load collected posts."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from feedgauge.plans import (
    batch_files,
    daily,
    loading,
    recaptures,
    transform,
    validation,
)
from feedgauge.plans.loading import DELIVERY_KEY
from feedgauge.queries.inputs import read_csv_folder, stored_posts
from feedgauge.runtime import make_scratch_path
from feedgauge.schemas import ENRICHED_POSTS, HISTORY, POST_FIELDS, POSTS
from feedgauge.sources.batch_exports import BatchExports
from feedgauge.sources.database import SqlTable, in_process_table
from feedgauge.sources.history import History, SqlHistory
from feedgauge.sources.tables import read_input, read_parquet

DATABASE_URL_SETTING = "spark.feedgauge.jdbc.url"
DATABASE_TABLE_SETTING = "spark.feedgauge.jdbc.table"


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job, counting missing values, bad formats and duplicates per batch."""
    raw_posts = read_input(spark, data_dir, "raw_posts")
    return validation.run_validation(raw_posts, make_scratch_path(spark, "validation"))


def invalid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected row that fails validation, with the rules it violates."""
    checked_df = validation.check_posts(read_input(spark, data_dir, "raw_posts"))
    return validation.offending_rows(checked_df).select(*DELIVERY_KEY, "broken_rules")


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on a history seeded with the stored posts and return the appended rows."""
    history = History(spark, make_scratch_path(spark, "history"))
    history.start_from(stored_posts(spark, data_dir))
    appended_df = loading.run_batch_load(
        read_input(spark, data_dir, "raw_posts"), history
    )
    return appended_df.select("id", *DELIVERY_KEY, *POST_FIELDS, "followers")


def load_csv_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the semicolon-delimited files into an empty history and return the appended rows."""
    output_dir = make_scratch_path(spark, "file-load")
    history = History(spark, f"{output_dir}/history")
    files_df = read_csv_folder(spark, data_dir, "loads")
    appended_df = loading.run_file_load(files_df, history, f"{output_dir}/rejects")
    return appended_df.select("file_id", *POST_FIELDS, "followers")


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a file load would reject for having the wrong field count."""
    records_df = batch_files.parse_load_files(read_csv_folder(spark, data_dir, "loads"))
    return batch_files.filter_malformed_records(records_df)


def snapshot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored posts to a SQL table, then snapshot that table to Parquet.

    Uses the database at ``spark.feedgauge.jdbc.url``, or an in-process database if that is unset.
    """
    with _open_sql_table(spark) as table:
        table.append(stored_posts(spark, data_dir))
        return loading.run_snapshot(
            table.read(spark), make_scratch_path(spark, "snapshot")
        )


def daily_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily workflow on a SQL history, using the same database as ``snapshot_posts``.

    Returns every stored post with its ``origin`` and, if it is analysed, its cohort labels.
    """
    output_dir = make_scratch_path(spark, "daily-database")
    with _open_sql_table(spark) as table:
        SqlHistory(spark, table).start_from(stored_posts(spark, data_dir))
        daily.run_daily_database(
            read_input(spark, data_dir, "raw_posts"), table, output_dir
        )

    snapshot_df = transform.fill_null_counters(
        read_parquet(spark, f"{output_dir}/snapshot", HISTORY)
    )
    label_columns = ["is_viral", "engagement_category"]
    labels_df = read_parquet(spark, f"{output_dir}/enriched", ENRICHED_POSTS).select(
        "id", *label_columns
    )
    delivery_key = concat("batch", lit("|"), col("row_pos").cast("string"))
    origin = coalesce(delivery_key, col("id").cast("string")).alias("origin")
    return snapshot_df.join(labels_df, "id", "left").select(
        origin, *POSTS.names, *label_columns
    )


def archive_theme_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each search's posts to a file named by theme and minute, then read all files back."""
    pages_df = read_input(spark, data_dir, "feed_pages")
    return batch_files.run_theme_archive(
        pages_df, make_scratch_path(spark, "theme-archive")
    )


def read_theme_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all per-theme CSV files, adding the theme and minute parsed from each file name."""
    return batch_files.parse_theme_files(read_csv_folder(spark, data_dir, "themes"))


def enrich_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all per-run CSV files, adding each author's latest follower count."""
    profiles_df = read_input(spark, data_dir, "profile_pages")
    return batch_files.parse_run_files(
        read_csv_folder(spark, data_dir, "runs"), profiles_df
    )


def write_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collected posts as per-run and per-theme CSV, then read both layouts back."""
    exports = BatchExports(spark, make_scratch_path(spark, "batch-files"))
    exports.write_csv(read_input(spark, data_dir, "raw_posts").distinct())
    themes_df = exports.read_themes().select(lit("theme").alias("layout"), "*")
    runs_df = exports.read_runs().withColumn("layout", lit("run"))
    return themes_df.unionByName(runs_df, allowMissingColumns=True)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the collected captures into a table with one current row per post."""
    raw_posts = read_input(spark, data_dir, "raw_posts")
    output_dir = make_scratch_path(spark, "current")
    return recaptures.run_upsert(stored_posts(spark, data_dir), raw_posts, output_dir)


def _open_sql_table(spark: SparkSession) -> AbstractContextManager[SqlTable]:
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    table_name = spark.conf.get(
        DATABASE_TABLE_SETTING, f"posts_{uuid.uuid4().hex[:12]}"
    )
    return (
        nullcontext(SqlTable(url, table_name))
        if url
        else in_process_table(spark, table_name)
    )
