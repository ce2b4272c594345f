"""Individual KPI queries over all posts, and jobs that write and export the full KPI suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import (
    daily,
    dashboard,
    kpi_tables,
    kpis,
    recaptures,
    slots,
    transform,
)
from feedgauge.queries.features import transform_posts
from feedgauge.queries.inputs import (
    read_collection_inputs,
    read_enriched_posts,
    read_prepared_posts,
    stored_posts,
)
from feedgauge.runtime import materialize_table, make_scratch_path
from feedgauge.settings import CAPPED_RULES
from feedgauge.sources.history import History


def post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, high-engagement and viral post counts."""
    return kpis.post_counts(read_enriched_posts(spark, data_dir))


def length_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text length statistics by engagement category."""
    return kpis.compute_length_by_engagement(read_enriched_posts(spark, data_dir))


def length_by_virality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text length and follower count between viral and non-viral posts."""
    return kpis.compute_length_by_virality(read_enriched_posts(spark, data_dir))


def hashtag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement and shares by the number of hashtags in a post."""
    return kpis.compute_hashtag_impact(read_prepared_posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent hashtags in each cohort."""
    return kpis.top_hashtags(read_enriched_posts(spark, data_dir))


def cohort_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the theme distribution of each cohort."""
    return kpis.cohort_themes(read_enriched_posts(spark, data_dir))


def slot_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engagement and shares by cohort, weekday and time of day."""
    return kpis.slot_timing(read_enriched_posts(spark, data_dir))


def known_hour_slot_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slot timing using only posts captured early enough to have a known posting hour."""
    return slots.known_hour_slot_timing(read_enriched_posts(spark, data_dir))


def best_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the posting slots of viral posts by mean engagement."""
    return slots.best_slots(read_enriched_posts(spark, data_dir))


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekday's share of viral engagement."""
    return slots.weekday_share(read_enriched_posts(spark, data_dir))


def slot_themes_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct themes and all hashtags for each cohort and posting slot."""
    return slots.slot_themes_hashtags(read_enriched_posts(spark, data_dir))


def slot_hashtag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each slot's hashtags, for histories too large to fit in one row per slot."""
    return slots.paginate_slot_hashtags(read_enriched_posts(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard cube of aggregates over theme, weekday and time of day."""
    output_path = make_scratch_path(spark, "dashboard")
    return dashboard.run_dashboard_totals(
        read_prepared_posts(spark, data_dir), output_path
    )


def kpi_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform and KPI jobs, and return all metrics from the 12 KPI tables."""
    tables = kpi_tables.run_kpis(
        transform_posts(spark, data_dir), make_scratch_path(spark, "kpis")
    )
    return kpi_tables.as_measurements(tables)


def kpis_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPI metrics over the full history after deduplicating recaptured posts."""
    output_path = make_scratch_path(spark, "kpis-without-repeats")
    deduplicated = materialize_table(
        recaptures.deduplicate_posts(stored_posts(spark, data_dir))
    )
    enriched = transform.run_transform(deduplicated, f"{output_path}/enriched")
    return kpi_tables.as_measurements(
        kpi_tables.run_kpis(enriched, f"{output_path}/kpis")
    )


def kpi_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved KPI tables as CSV and return all exported metrics."""
    kpi_path = _save_kpi_tables(spark, data_dir)
    output_path = make_scratch_path(spark, "kpi-csv")
    return kpi_tables.as_measurements(
        kpi_tables.run_csv_export(spark, kpi_path, output_path)
    )


def kpi_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved KPI rows as JSON documents and return the documents."""
    kpi_path = _save_kpi_tables(spark, data_dir)
    output_path = make_scratch_path(spark, "kpi-documents")
    return kpi_tables.run_json_export(spark, kpi_path, output_path)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history with the stored posts, run the daily refresh and return all KPI metrics."""
    output_path = make_scratch_path(spark, "daily")
    history = History(spark, f"{output_path}/history")
    history.start_from(stored_posts(spark, data_dir))
    tables = daily.run_daily_refresh(
        *read_collection_inputs(spark, data_dir), history, output_path, CAPPED_RULES
    )
    return kpi_tables.as_measurements(tables)


def _save_kpi_tables(spark: SparkSession, data_dir: str) -> str:
    output_path = make_scratch_path(spark, "kpis")
    kpi_tables.run_kpis(transform_posts(spark, data_dir), output_path)
    return output_path
