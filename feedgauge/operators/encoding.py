"""Feature vectors from one-hot encoding and z-scores, for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    stack,
    stddev_pop,
    when,
)

from feedgauge.functions.aggregates import varies
from feedgauge.functions.numbers import array_literal
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import number_rows
from feedgauge.operators.spatial.metric import CATEGORY_CODE_STEP, DistanceMetric

# Maximum number of levels inlined as literals in the plan. Above it, an equivalent join is used.
FEW_LEVELS = 128


class ColumnScale(NamedTuple):
    """A numeric column with its mean and population standard deviation."""

    column: str
    mean: float
    deviation: float

    def z(self) -> Column:
        """Return the column's z-score, or 0 if the column was constant at fit time."""
        value = col(self.column).cast("bigint")
        return (value - self.mean) / self.deviation if self.deviation else lit(0.0)


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder fitted on ``n_rows`` rows that scales features by population standard deviation.

    MLlib's scaler divides by the sample standard deviation, which would shift every distance
    relative to a fixed clustering radius.

    Attributes:
        scales: The scaling parameters of the numeric columns.
        first_levels: The reference level of each categorical column (the first in code-point
            order), which has no indicator feature.
        levels: The ``column``, ``level``, number of ``rows`` and 1-based ``code`` of each level.
    """

    n_rows: int
    scales: tuple[ColumnScale, ...]
    first_levels: dict[str, str | None]
    levels: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> FeatureEncoder:
        """Fit on non-null integer or boolean ``numeric_cols`` and nullable ``categorical_cols``."""
        dtypes = dict.fromkeys(numeric_cols, "bigint") | dict.fromkeys(
            categorical_cols, "string"
        )
        typed_df = df.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))
        moment_exprs = (
            array(avg(name), when(varies(name), stddev_pop(name)))
            for name in numeric_cols
        )
        n_rows, moments, reference_levels = typed_df.agg(
            count("*"), array(*moment_exprs), array(*map(F.min, categorical_cols))
        ).first()
        scales = tuple(
            ColumnScale(name, mean or 0.0, stddev or 0.0)
            for name, (mean, stddev) in zip(numeric_cols, moments)
        )
        return cls(
            n_rows,
            scales,
            dict(zip(categorical_cols, reference_levels)),
            _count_category_levels(typed_df, categorical_cols),
        )

    @property
    def metric(self) -> DistanceMetric:
        """The distance metric for the vectors returned by ``points``."""
        return DistanceMetric(len(self.first_levels))

    @property
    def dimensions(self) -> int:
        """The number of numeric and indicator features."""
        return len(self.scales) + self._indicators().count()

    def points(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return each row's ``keys`` and a compact ``vector`` that preserves z-score distances.

        Null and unseen levels are encoded like the reference level, as 0 on all of the column's
        indicator axes.
        """
        codes, magnitudes = [], []
        for name, reference_level in self.first_levels.items():
            df = self._with_level(
                df.withColumn(name, col(name).cast("string")), name, keys
            )
            has_indicator = (col(name) != lit(reference_level)) & col(
                f"{name}_code"
            ).isNotNull()
            magnitude = 1 / self._deviation(col(f"{name}_rows"))
            codes.append(
                when(
                    has_indicator, col(f"{name}_code") * float(CATEGORY_CODE_STEP)
                ).otherwise(0.0)
            )
            magnitudes.append(when(has_indicator, magnitude).otherwise(0.0))
        vector = array(*codes, *magnitudes, *(scale.z() for scale in self.scales))
        return df.select(*keys, vector.alias("vector"))

    def cells(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return one row per input row and ``feature``, with its ``value`` and ``z`` score."""
        numeric_exprs = [
            (lit(s.column), col(s.column).cast("bigint"), s.z()) for s in self.scales
        ]
        stacked = stack(
            lit(len(numeric_exprs)),
            *(expr for exprs in numeric_exprs for expr in exprs),
        )
        numeric_df = df.select(*keys, stacked.alias("feature", "value", "z"))

        all_codes = explode(sequence(lit(0), lit(self.levels.count())))
        exploded_df = df.select(*keys, *self.first_levels, all_codes.alias("code"))
        row_level = self._by_category(
            {name: col(name).cast("string") for name in self.first_levels}
        )
        value = row_level.eqNullSafe(col("level")).cast("bigint")
        z_score = (value - col("rows") / self.n_rows) / self._deviation(col("rows"))
        indicators_df = join_dimension(
            exploded_df, self._indicators(), ["code"], spread_by=keys, how="inner"
        )
        return numeric_df.union(
            indicators_df.select(
                *keys, concat_ws("_", "column", "level"), value, z_score
            )
        )

    @cached_property
    def _listed_levels(self) -> list[Row] | None:
        level_rows = self.levels.take(FEW_LEVELS + 1)
        return level_rows if len(level_rows) <= FEW_LEVELS else None

    def _with_level(self, df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Add the code and row count of each row's level in the categorical column ``name``."""
        aliases = {"code": f"{name}_code", "rows": f"{name}_rows"}
        if self._listed_levels is None:
            column_levels = self.levels.filter(col("column") == name).select(
                "level", *aliases
            )
            return join_dimension(
                df, column_levels.toDF(name, *aliases.values()), [name], spread_by=keys
            )
        column_levels = [row for row in self._listed_levels if row.column == name]
        position = array_position(
            lit([row.level for row in column_levels]).cast("array<string>"), df[name]
        )
        lookup_arrays = {
            alias: array_literal((row[field] for row in column_levels), "bigint")
            for field, alias in aliases.items()
        }
        return df.withColumns(
            {
                alias: get(lookup_arrays[alias], (position - 1).cast("int"))
                for alias in lookup_arrays
            }
        )

    def _indicators(self) -> DataFrame:
        reference_levels = {
            name: lit(level) for name, level in self.first_levels.items()
        }
        return self.levels.filter(col("level") != self._by_category(reference_levels))

    def _by_category(self, values: dict[str, Column]) -> Column:
        return coalesce(*(when(col("column") == name, values[name]) for name in values))

    def _deviation(self, level_count: Column) -> Column:
        return (
            sqrt(level_count.cast("double") * (self.n_rows - level_count)) / self.n_rows
        )


def _count_category_levels(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], list(categorical_cols), "column", "level").dropna()
    counts_df = unpivoted_df.groupBy("column", "level").agg(count("*").alias("rows"))
    collected_levels = counts_df.limit(FEW_LEVELS + 1).toArrow()
    if len(collected_levels) > FEW_LEVELS:
        numbered_df = number_rows(counts_df, [], ["column", "level"], "code")
        return numbered_df.withColumn("code", col("code") + 1)
    sorted_levels = collected_levels.sort_by(
        [("column", "ascending"), ("level", "ascending")]
    )
    return df.sparkSession.createDataFrame(
        sorted_levels.append_column("code", [np.arange(len(collected_levels)) + 1])
    )
