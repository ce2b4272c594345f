"""Summary statistics and correlations for the columns of any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    nullif,
    stack,
    stddev_samp,
    struct,
)

from feedgauge.functions.aggregates import most_frequent_value, pearson_correlation
from feedgauge.functions.dates import format_timestamp
from feedgauge.operators import histograms
from feedgauge.operators.quantiles import nearest_rank_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def get_integer_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer columns."""
    return [name for name, dtype in df.dtypes if dtype in _INTEGER_TYPES]


def describe_numbers(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per group and integer feature."""
    group_cols = [*keys, "feature"]
    counts = histograms.high_cardinality_histogram(
        _unpivot_features(df, features, keys, "bigint"), group_cols, "value"
    )
    summary = counts.groupBy(*group_cols).agg(
        histograms.count().alias("count"),
        histograms.mean().alias("mean"),
        histograms.deviation().alias("std"),
        F.min("value").alias("min"),
        *(
            histograms.interpolated_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max("value").alias("max"),
    )
    return summary if keys else _fill_missing_features(summary, features, ["count"])


def describe_categories(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, distinct count, mode and mode frequency per group and feature.

    Aggregates in two stages, counting each value and then reducing the counts, so it handles
    both high-cardinality and heavily skewed features.
    """
    group_cols = [*keys, "feature"]
    values = _unpivot_features(df, features, keys, "string")
    counts = values.groupBy(*group_cols, "value").agg(count("value").alias("rows"))
    summary = counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("count"),
        count("value").alias("n_distinct"),
        most_frequent_value("value", "rows").alias("top"),
        nullif(F.max("rows"), lit(0)).alias("freq"),
    )
    return (
        summary
        if keys
        else _fill_missing_features(summary, features, ["count", "n_distinct"])
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of non-null features in one scan."""
    pairs = list(combinations_with_replacement(features, 2))
    coefficients = df.agg(
        array(*(pearson_correlation(*pair) for pair in pairs)).alias("coefficients")
    )
    stack_args = []
    for index, (first, second) in enumerate(pairs):
        for names in sorted({(first, second), (second, first)}):
            stack_args += [*map(lit, names), get("coefficients", index)]
    matrix = stack(lit(len(features) ** 2), *stack_args)
    return coefficients.select(matrix.alias("feature_a", "feature_b", "correlation"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type, counts, min and max, plus mean, stddev and quartiles for integers."""
    quartiles = nearest_rank_quantiles(
        df, get_integer_columns(df), list(QUARTILES.values())
    )

    def build_profile(name: str, dtype: str) -> Column:
        def format_value(value: Column) -> Column:
            return (
                format_timestamp(value)
                if dtype == "timestamp_ntz"
                else value.cast("string")
            )

        numeric_value = (
            col(name) if dtype in _INTEGER_TYPES else lit(None).cast("double")
        )
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count(name).alias("count"),
            (count("*") - count(name)).alias("null_count"),
            format_value(F.min(name)).alias("min_value"),
            format_value(F.max(name)).alias("max_value"),
            avg(numeric_value).alias("mean"),
            stddev_samp(numeric_value).alias("std"),
            *(
                lit(quartiles.get((name, fraction))).cast("bigint").alias(label)
                for label, fraction in QUARTILES.items()
            ),
        )

    profiles = array(*(build_profile(name, dtype) for name, dtype in df.dtypes))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _unpivot_features(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], dtype: str
) -> DataFrame:
    cast_df = df.select(*keys, *(col(feature).cast(dtype) for feature in features))
    return cast_df.unpivot(list(keys), list(features), "feature", "value")


def _fill_missing_features(
    summary: DataFrame, features: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Ensure every feature has a row, with counts of 0 if the input was empty."""
    feature_col = explode(lit(list(features))).alias("feature")
    all_features = summary.sparkSession.range(1, numPartitions=1).select(feature_col)
    return all_features.join(broadcast(summary), "feature", "left").fillna(
        0, count_cols
    )
