"""Row numbers, ranks, adjacent values and top-k, for groups of any size.

A window function sends a whole group to one task. These operators range-partition the rows by
group and sort order instead, so a large group is split into consecutive partitions (slices).
Each slice is processed independently, and one summary row per slice and group carries state
across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from feedgauge.functions.numbers import array_literal
from feedgauge.runtime import materialize, materialize_table, coalesce_scan

_SLICE_COL = "_slice"
_POSITION_COL = "_place"
_CARRY_COL = "_carry"
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

SortOrder = Sequence[Column | str]


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort rows for ``with_row_number``, ``with_previous`` and ``with_next``.

    Rows that tie on ``keys`` and ``order_by`` share a slice, so the order should be nearly unique.
    """
    return sort_within_slices(df.repartitionByRange(*keys, *order_by), keys, order_by)


def sort_within_slices(
    partitioned_df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Like ``sort_into_slices``, for input where each group is already ordered across partitions."""
    # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
    return materialize(
        _with_slice_positions(partitioned_df.sortWithinPartitions(*keys, *order_by))
    )


def with_previous(
    sliced_df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows of each row's group."""
    return _with_adjacent(sliced_df, keys, output_col, value, direction=1)


def with_next(
    sliced_df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the first non-null ``value`` among the following rows of each row's group."""
    return _with_adjacent(sliced_df, keys, output_col, value, direction=-1)


def with_row_number(
    sliced_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row number per group. ``sliced_df`` must not have been filtered."""
    slice_stats = sliced_df.groupBy(_SLICE_COL, *keys).agg(
        count("*").alias("_rows"), F.min(_POSITION_COL).alias("_first")
    )
    if keys:
        running_count = F.sum("_rows").over(
            Window.partitionBy(*keys).orderBy(_SLICE_COL)
        )
        offsets = slice_stats.withColumn(
            _CARRY_COL, running_count - col("_rows") - col("_first")
        )
        # Materializing gives Spark the true size of the offsets, so it can broadcast them if small.
        with_offsets = _join_carry(sliced_df, materialize_table(offsets), keys)
    else:
        with_offsets = sliced_df.withColumn(
            _CARRY_COL, _compute_slice_offsets(slice_stats)[col(_SLICE_COL)]
        )
    return with_offsets.withColumn(
        output_col, col(_POSITION_COL) + col(_CARRY_COL)
    ).drop(_SLICE_COL, _POSITION_COL, _CARRY_COL)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row number per group, or globally if ``keys`` is empty."""
    return with_row_number(sort_into_slices(df, keys, order_by), keys, output_col)


def zip_with_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive 0-based row index in arbitrary order, without shuffling the rows."""
    return with_row_number(
        materialize(_with_slice_positions(coalesce_scan(df))), [], output_col
    )


def rank_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number, for ranking the rows of a report."""
    numbered = number_rows(df, [], order_by, output_col)
    return numbered.withColumn(output_col, (col(output_col) + 1).cast("int"))


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1.

    For a small ``k`` Spark applies a window group limit before the shuffle, which makes a window
    safe for groups of any size. At or above that threshold, the rows are numbered in slices.
    """
    if k < int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, rank).filter(col(output_col) <= k)
    top_rows = number_rows(df, keys, order_by, output_col).filter(col(output_col) < k)
    return top_rows.withColumn(output_col, (col(output_col) + 1).cast("int"))


def _with_slice_positions(df: DataFrame) -> DataFrame:
    position_cols = {
        _SLICE_COL: spark_partition_id(),
        _POSITION_COL: monotonically_increasing_id(),
    }
    return df.withColumns(position_cols)


def _with_adjacent(
    sliced_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    direction: int,
) -> DataFrame:
    position = col(_POSITION_COL) * direction

    def previous_non_null(
        column: Column, partition_by: Sequence[str], order_by: Column
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_values = sliced_df.groupBy(_SLICE_COL, *keys).agg(
        max_by(value, when(value.isNotNull(), position)).alias("_end")
    )
    carries = last_values.withColumn(
        _CARRY_COL, previous_non_null(col("_end"), keys, col(_SLICE_COL) * direction)
    )
    # Safe to broadcast: only a group spanning a slice boundary has a carry, so at most one per slice.
    boundary_carries = carries.filter(col(_CARRY_COL).isNotNull())
    joined = _join_carry(sliced_df, broadcast(boundary_carries), keys)
    adjacent_value = coalesce(
        previous_non_null(value, [_SLICE_COL, *keys], position), col(_CARRY_COL)
    )
    return joined.withColumn(output_col, adjacent_value).drop(_CARRY_COL)


def _compute_slice_offsets(slice_stats: DataFrame) -> Column:
    """Return an array, indexed by slice, of the offsets that convert positions to row numbers."""
    offsets, preceding_rows = {}, 0
    for slice_id, row_count, first_position in sorted(slice_stats.collect()):
        offsets[slice_id], preceding_rows = (
            preceding_rows - first_position,
            preceding_rows + row_count,
        )
    slice_ids = range(max(offsets, default=0) + 1)
    return array_literal((offsets.get(slice_id, 0) for slice_id in slice_ids), "bigint")


def _join_carry(
    sliced_df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the carry column on slice and group keys, using null-safe equality."""
    key_aliases = {column: f"_carry_{column}" for column in (_SLICE_COL, *keys)}
    carries = summaries.select(*key_aliases, _CARRY_COL).withColumnsRenamed(key_aliases)
    join_condition = [
        col(column).eqNullSafe(col(alias)) for column, alias in key_aliases.items()
    ]
    return sliced_df.join(carries, join_condition, "left").drop(*key_aliases.values())
