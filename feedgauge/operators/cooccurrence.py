"""Frequent pair mining: find items that co-occur in the same sets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedgauge.operators.joins import join_dimension
from feedgauge.runtime import materialize

ITEMS_PER_TILE = 128


def find_frequent_pairs(
    itemsets_df: DataFrame,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Find item pairs with support >= ``min_shared`` and Jaccard similarity >= ``min_jaccard``.

    ``itemsets_df`` has an array of distinct ``items`` and a ``value``. Each output row has the
    items ``first`` and ``second``, their support counts (``first_sets`` and ``second_sets``), the
    number of sets containing ``both`` and ``either``, and the ``total`` value of those with both.

    Candidates are pruned early: identical sets are merged, infrequent items are dropped, and
    items whose support counts differ too much to reach ``min_jaccard`` are not paired.
    """

    def meets_min_ratio(numerator: Column, denominator: Column) -> Column:
        return (
            numerator * min_jaccard.denominator >= denominator * min_jaccard.numerator
        )

    tiles_df = _split_into_tiles(
        _explode_frequent_items(itemsets_df, min_shared), items_per_tile
    )
    left, right = col("one"), col("other")
    candidates_df = (
        tiles_df.withColumn("one", explode("rows"))
        .withColumn("other", explode("columns"))
        .filter((col("row_part") < col("column_part")) | (left["item"] < right["item"]))
        .filter(
            meets_min_ratio(left["sets"], right["sets"])
            & meets_min_ratio(right["sets"], left["sets"])
        )
    )
    first = least(left, right)
    second = greatest(left, right)
    return (
        candidates_df.groupBy(
            first["item"].alias("first"),
            second["item"].alias("second"),
            first["sets"].alias("first_sets"),
            second["sets"].alias("second_sets"),
        )
        .agg(F.sum("copies").alias("both"), F.sum("total").alias("total"))
        .withColumn("either", col("first_sets") + col("second_sets") - col("both"))
        .filter(
            (col("both") >= min_shared) & meets_min_ratio(col("both"), col("either"))
        )
    )


def _explode_frequent_items(itemsets_df: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per distinct set and frequent ``item``, with its support count in ``sets``."""
    distinct_sets_df = materialize(
        itemsets_df.groupBy(sort_array("items").alias("items"))
        .agg(count("*").alias("copies"), F.sum("value").alias("total"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    exploded_df = distinct_sets_df.withColumn("size", size("items")).select(
        "set_id", "copies", "total", "size", explode("items").alias("item")
    )
    support_df = exploded_df.groupBy("item").agg(F.sum("copies").alias("sets"))
    frequent_items_df = support_df.filter(col("sets") >= min_shared)
    return join_dimension(
        exploded_df, frequent_items_df, ["item"], spread_by=["set_id"], how="inner"
    )


def _split_into_tiles(exploded_df: DataFrame, items_per_tile: int) -> DataFrame:
    """Tile each set's triangular pair matrix so that large sets are spread across tasks."""
    n_buckets = ceil(col("size") / items_per_tile)
    bucket = col("part")
    paired_bucket = col("partner")
    entry = struct("item", "sets")
    return (
        exploded_df.withColumn("part", pmod(xxhash64("item"), n_buckets))
        .withColumn("partner", explode(sequence(lit(0), n_buckets - 1)))
        .groupBy(
            "set_id",
            "copies",
            "total",
            least(bucket, paired_bucket).alias("row_part"),
            greatest(bucket, paired_bucket).alias("column_part"),
        )
        .agg(
            collect_list(when(bucket <= paired_bucket, entry)).alias("rows"),
            collect_list(when(bucket >= paired_bucket, entry)).alias("columns"),
        )
    )
