"""Precomputed aggregates for every combination of dashboard filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, find_in_set, lit, when

from feedgauge.functions.text import is_known
from feedgauge.sources.tables import save_table

FILTER_COLUMNS = ("theme", "day_of_week", "time_of_day")


def build_dashboard_cube(prepared: DataFrame) -> DataFrame:
    """Compute post counts, distinct authors and mean engagement for every subset of the filters.

    ``grouped_by`` names the grouping set, which distinguishes an unset filter from the nulls of an
    undated post. A ``cube`` with a distinct count would shuffle every author eight times. Instead,
    each author's few pre-aggregated rows are co-located first, then exploded within the partition.
    """
    link = col("author_link")
    author_totals = prepared.groupBy(
        when(is_known(link), link).alias("author"), *FILTER_COLUMNS
    ).agg(
        count("*").alias("posts"),
        F.sum(col("engagement_total").cast("double")).alias("engagement"),
        F.sum(col("shares").cast("double")).alias("shares"),
    )
    sizes = range(len(FILTER_COLUMNS) + 1)
    grouping_sets = [
        ",".join(subset)
        for size in sizes
        for subset in combinations(FILTER_COLUMNS, size)
    ]
    grouping_cols = [
        when(find_in_set(lit(name), "grouped_by") > 0, col(name)).alias(name)
        for name in FILTER_COLUMNS
    ]
    return (
        author_totals.repartition("author")
        .withColumn("grouped_by", explode(lit(grouping_sets)))
        .groupBy("author", "grouped_by", *grouping_cols)
        .agg(*(F.sum(name).alias(name) for name in ("posts", "engagement", "shares")))
        .groupBy("grouped_by", *FILTER_COLUMNS)
        .agg(
            F.sum("posts").alias("n_posts"),
            count("author").alias("n_authors"),
            (F.sum("engagement") / F.sum("posts")).alias("mean_engagement"),
            (F.sum("shares") / F.sum("posts")).alias("mean_shares"),
        )
    )


def run_dashboard_totals(prepared: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with the dashboard aggregates and return them."""
    return save_table(build_dashboard_cube(prepared), output)
