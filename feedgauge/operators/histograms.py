"""Exact order statistics per group, computed from value counts.

Spark's ``median`` and ``percentile`` hold a group's values in the memory of a single task. This
module pre-aggregates rows by group and value before the shuffle, and derives ranks from cumulative
counts. ``histogram``, ``high_cardinality_histogram`` and ``with_cumulative_counts`` prepare the
counts; the other functions are aggregate expressions over their output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and value, with any ``extra_aggs``, and add cumulative counts.

    A single task sorts each group's distinct values. This is safe for word or reaction counts: a
    group would need half a trillion words or reactions to have a million distinct values.
    """
    return with_cumulative_counts(_count_values(df, keys, value_col, *extra_aggs), keys)


def high_cardinality_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Like ``histogram``, for an integer column that may have a distinct value in every row.

    Cumulative counts are computed at two levels: within buckets of adjacent values, and across
    buckets. At either level, a task sorts at most about ``2 * sqrt(max_value)`` rows.
    """
    value = col("value").cast("double")
    bucket_id = floor(signum(value) * sqrt(F.abs(value)))
    # A struct join key keeps the join null-safe when a group key or the value is null.
    counts_df = _count_values(df, keys, value_col).withColumn(
        "band", struct(*keys, bucket_id.alias("root"))
    )
    buckets_df = counts_df.groupBy(*keys, "band").agg(
        F.sum("rows").alias("rows"),
        try_divide(F.sum(value * col("rows")), F.sum("rows")).alias("value"),
    )
    rows_before = (col("rows_so_far") - col("rows")).alias("rows_before")
    offsets_df = with_cumulative_counts(buckets_df, keys, order="band").select(
        "band", rows_before, "group_rows", "group_mean"
    )
    cumulative_count = col("rows_before") + F.sum("rows").over(
        _cumulative_window(["band"], "value")
    )
    return (
        counts_df.join(offsets_df, "band")
        .withColumn("rows_so_far", cumulative_count)
        .drop("band", "rows_before")
    )


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], order: str = "value"
) -> DataFrame:
    """Add each group's cumulative count, total count and mean to a ``value``/``rows`` table."""
    group_window = Window.partitionBy(*keys)
    total_count = F.sum("rows").over(group_window)
    weighted_sum = F.sum(col("value").cast("double") * col("rows")).over(group_window)
    return counts_df.withColumns(
        {
            "rows_so_far": F.sum("rows").over(_cumulative_window(keys, order)),
            "group_rows": total_count,
            "group_mean": try_divide(weighted_sum, total_count),
        }
    )


def count() -> Column:
    """Return the number of non-null values."""
    return F.sum("rows")


def mean() -> Column:
    """Return the mean of the values."""
    return F.max("group_mean")


def deviation() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    sum_of_squares = F.sum((col("value") - col("group_mean")) ** 2 * col("rows"))
    return when(count() > 1, sqrt(sum_of_squares / (count() - 1)))


def median() -> Column:
    """Return the median, averaging the two middle values if the count is even."""
    return interpolated_quantile(0.5)


def interpolated_quantile(fraction: float, over: WindowSpec | None = None) -> Column:
    """Return the quantile at position ``fraction * (n - 1)``, using linear interpolation.

    Pass the group's window as ``over`` to get a window expression instead of an aggregate.
    """
    position = _quantile_position(fraction)
    lower = _value_at(floor(position), over)
    upper = _value_at(ceil(position), over)
    weight = _min_over(position - floor(position), over)
    return lower + weight * (upper.cast("double") - lower)


def nearest_rank_quantile(fraction: float, over: WindowSpec | None = None) -> Column:
    """Return the value nearest to position ``fraction * (n - 1)``.

    See ``interpolated_quantile`` for ``over``.
    """
    return _value_at(floor(_quantile_position(fraction) + 0.5), over)


def _count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    grouped = df.groupBy(*keys, col(value_col).alias("value"))
    return grouped.agg(F.count(value_col).alias("rows"), *extra_aggs)


def _cumulative_window(keys: Sequence[str], order: str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _quantile_position(fraction: float) -> Column:
    return (col("group_rows") - 1) * float(fraction)


def _value_at(index: Column, over: WindowSpec | None) -> Column:
    return _min_over(when(col("rows_so_far") > index, col("value")), over)


def _min_over(value: Column, over: WindowSpec | None) -> Column:
    return F.min(value) if over is None else F.min(value).over(over)
