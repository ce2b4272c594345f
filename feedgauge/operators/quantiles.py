"""Exact quantiles of entire integer columns, without sorting.

Each pass builds a histogram with a bounded number of ordered buckets and locates the bucket that
contains the target rank. If that bucket has several distinct values, the next pass subdivides it.
Small values get their own buckets, so counters take one pass and 64-bit ids at most seven.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack, when

# Values share a bucket if they agree in sign, magnitude and this many leading bits. That gives
# fewer than 57,000 buckets, regardless of the data.
_BUCKET_BITS = 10


class _ValueRange(NamedTuple):
    """A column's values from ``low`` to ``high`` inclusive, bucketed by offset from ``origin``."""

    column: str
    low: int = -(2**63)
    high: int = 2**63 - 1
    origin: int = 0


_BucketCounts = list[tuple[_ValueRange, int]]


def nearest_rank_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[tuple[str, float], int | None]:
    """Return, per column and fraction, the value at sorted index ``floor(q * (n - 1) + 0.5)``.

    Nulls are ignored, and a column with no non-null values maps to None.
    """
    searches = {}
    for value_range, buckets in _count_buckets(df, map(_ValueRange, columns)).items():
        count = sum(size for _, size in buckets)
        for fraction in fractions:
            rank = math.floor(fraction * (count - 1) + 0.5)
            searches[value_range.column, fraction] = _locate_rank(buckets, rank)

    while unresolved := {
        value_range
        for value_range, _ in searches.values()
        if value_range.low < value_range.high
    }:
        bucket_counts = _count_buckets(df, unresolved)
        searches = {
            key: (
                _locate_rank(bucket_counts[value_range], rank)
                if value_range in unresolved
                else (value_range, rank)
            )
            for key, (value_range, rank) in searches.items()
        }

    defaults = {
        (column, fraction): None for column in columns for fraction in fractions
    }
    return defaults | {
        key: value_range.low for key, (value_range, _) in searches.items()
    }


def _locate_rank(buckets: _BucketCounts, rank: int) -> tuple[_ValueRange, int]:
    """Return the bucket that contains ``rank``, and the rank within that bucket."""
    starts = list(accumulate((size for _, size in buckets), initial=0))
    index = bisect_right(starts, rank) - 1
    return buckets[index][0], rank - starts[index]


def _count_buckets(
    df: DataFrame, value_ranges: Iterable[_ValueRange]
) -> dict[_ValueRange, _BucketCounts]:
    """Split each non-empty range into ascending buckets and count their values, in one scan."""
    sorted_ranges = sorted(value_ranges)
    stack_args = []
    for index, value_range in enumerate(sorted_ranges):
        column = col(value_range.column).cast("bigint")
        value = when(column.between(value_range.low, value_range.high), column)
        stack_args += [lit(index), value, value - value_range.origin]
    values = df.select(
        stack(lit(len(sorted_ranges)), *stack_args).alias("span", "value", "offset")
    )

    magnitude = "floor(log2(abs(double(offset)) + 1)) + 1"
    rows = (
        values.filter(col("value").isNotNull())
        .withColumn(
            "dropped_bits", expr(f"int(greatest({magnitude} - {_BUCKET_BITS}, 0))")
        )
        .groupBy("span", "dropped_bits", expr("shiftright(offset, dropped_bits)"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .select("span", "low", "high", "size")
        .collect()
    )
    bucket_counts: dict[_ValueRange, _BucketCounts] = {}
    for index, low, high, size in sorted(rows):
        value_range = sorted_ranges[index]
        bucket_counts.setdefault(value_range, []).append(
            (_ValueRange(value_range.column, low, high, origin=low), size)
        )
    return bucket_counts
