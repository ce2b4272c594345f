"""Aggregate expressions that break ties deterministically and tolerate degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    covar_pop,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)


def varies(column: str) -> Column:
    """Return whether a column has at least two distinct values.

    Variance is unreliable for this check because merging partial aggregates adds rounding error.
    """
    return F.min(column) < F.max(column)


def pearson_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    if x_col == y_col:
        return when(varies(x_col), 1.0)
    stddev_product = sqrt(var_pop(x_col) * var_pop(y_col))
    return when(
        varies(x_col) & varies(y_col),
        covar_pop(*sorted((x_col, y_col))) / stddev_product,
    )


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]


def true_fraction(flag_col: str) -> Column:
    """Return the fraction of rows where a boolean column is true."""
    return avg(col(flag_col).cast("int"))


def concat_ordered(value_col: str, order_col: str, separator: str = ", ") -> Column:
    """Concatenate a group's strings in ascending ``order_col`` order. Use only on small groups."""
    pairs = collect_list(
        struct(col(order_col).alias("order"), col(value_col).alias("value"))
    )
    return array_join(sort_array(pairs)["value"], separator)
