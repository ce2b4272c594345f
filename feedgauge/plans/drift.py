"""Cohort threshold drift as new posts are added. All functions take prepared posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from feedgauge.operators import histograms
from feedgauge.plans.cohorts import ENGAGEMENT_COHORT, VIRAL_COHORT
from feedgauge.plans.transform import fit_thresholds, meets_threshold
from feedgauge.runtime import materialize
from feedgauge.sources.tables import save_table

_METRIC_COLUMNS = ["shares", "engagement_total"]


def compare_cohort_labels(
    existing_posts: DataFrame, new_posts: DataFrame, quantile: float
) -> DataFrame:
    """Return each post's status in each cohort before and after ``new_posts`` are loaded."""
    existing_metrics = existing_posts.select("id", *_METRIC_COLUMNS)
    all_metrics = existing_metrics.unionByName(
        materialize(new_posts.select(*_METRIC_COLUMNS)), allowMissingColumns=True
    )
    old_thresholds = fit_thresholds(existing_metrics, quantile)
    new_thresholds = fit_thresholds(all_metrics, quantile)

    def membership_status(metric: str, threshold: int | None) -> Column:
        return when(meets_threshold(metric, threshold), "in").otherwise("out")

    def build_status_struct(
        cohort: str, metric: str, old_threshold: int | None, new_threshold: int | None
    ) -> Column:
        status_before = when(col("id").isNull(), "new").otherwise(
            membership_status(metric, old_threshold)
        )
        return struct(
            lit(cohort).alias("cohort"),
            status_before.alias("status_before"),
            membership_status(metric, new_threshold).alias("status_after"),
            lit(old_threshold).cast("bigint").alias("old_threshold"),
            lit(new_threshold).cast("bigint").alias("new_threshold"),
        )

    status_structs = map(
        build_status_struct,
        (VIRAL_COHORT, ENGAGEMENT_COHORT),
        _METRIC_COLUMNS,
        old_thresholds,
        new_thresholds,
    )
    return all_metrics.select("id", inline(array(*status_structs)))


def run_label_changes(
    existing_posts: DataFrame, new_posts: DataFrame, quantile: float, output: str
) -> DataFrame:
    """Write the existing posts that enter or leave a cohort and return counts per transition."""
    statuses = compare_cohort_labels(existing_posts, new_posts, quantile)
    transition_columns = ["cohort", "status_before", "status_after"]
    threshold_columns = ["old_threshold", "new_threshold"]
    has_changed = col("id").isNotNull() & (col("status_before") != col("status_after"))
    save_table(statuses.filter(has_changed).select("id", *transition_columns), output)
    counts = statuses.groupBy(*transition_columns, *threshold_columns).agg(
        count("*").alias("n_posts")
    )
    return counts.select(*transition_columns, "n_posts", *threshold_columns)


def compute_monthly_thresholds(prepared: DataFrame, quantile: float) -> DataFrame:
    """Compute thresholds and cohort sizes as of the end of each month that has posts.

    Posts are scanned once and pre-aggregated by month and value. Only those counts are replicated
    to later months, so the fan-out is bounded by the number of calendar months.
    """
    dated_posts = prepared.filter(col("date").isNotNull())
    metric_values = dated_posts.withColumn(
        "published", trunc(to_date("date"), "month")
    ).unpivot("published", _METRIC_COLUMNS, "measure", "value")
    monthly_counts = materialize(
        metric_values.groupBy("published", "measure", "value").count()
    )

    group_keys = ["month", "measure"]
    months = monthly_counts.agg(collect_set("published")).scalar()
    counts_to_date = (
        monthly_counts.withColumn("months", months)
        .withColumn("month", explode("months"))
        .filter(col("month") >= col("published"))
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("rows"))
    )
    threshold = histograms.nearest_rank_quantile(
        quantile, over=Window.partitionBy(*group_keys)
    )
    cohort_counts = (
        histograms.with_cumulative_counts(counts_to_date, group_keys)
        .withColumn("threshold", threshold)
        .filter(col("value") >= col("threshold"))
    )

    def value_for_metric(metric: str, column: str) -> Column:
        return when(col("measure") == metric, col(column))

    return cohort_counts.groupBy("month").agg(
        F.max("group_rows").alias("nbre_postes"),
        F.max(value_for_metric("shares", "threshold")).alias("share_threshold"),
        F.max(value_for_metric("engagement_total", "threshold")).alias(
            "engagement_threshold"
        ),
        F.sum(value_for_metric("shares", "rows")).alias("nbre_viraux"),
        F.sum(value_for_metric("engagement_total", "rows")).alias("nbre_fort"),
    )
