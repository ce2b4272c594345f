"""Least-squares linear regression and ROC AUC evaluation of classifier scores."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    try_divide,
)

from feedgauge.functions.aggregates import varies

# Terms are collinear if their correlation matrix has a singular value below this.
_RANK_TOLERANCE = 1e-11


def fit_least_squares(df: DataFrame, label_col: str, terms: Sequence[str]) -> DataFrame:
    """Regress ``label_col`` on an intercept and ``terms``. The columns must not contain nulls.

    Returns one row per ``term`` with its ``coefficient``, and the fit's ``n_rows`` and
    ``r_squared``. Coefficients are null if the solution is not unique, whereas MLlib would
    silently return one of many.
    """
    columns = [*terms, label_col]
    moments = df.agg(
        count("*").alias("n_rows"),
        array(*map(varies, columns)).alias("varies"),
        array(*map(avg, columns)).alias("means"),
        array(
            *(array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns)
        ).alias("covariances"),
    )
    term_names = ["intercept", *terms]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for summary in (row for batch in batches for row in batch.to_pylist()):
            coefficients, r_squared = _solve_normal_equations(summary) or (
                [None] * len(term_names),
                None,
            )
            yield pa.record_batch(
                {
                    "term": term_names,
                    "coefficient": pa.array(coefficients, pa.float64()),
                    "n_rows": [summary["n_rows"]] * len(term_names),
                    "r_squared": pa.array([r_squared] * len(term_names), pa.float64()),
                }
            )

    schema = "term string, coefficient double, n_rows bigint, r_squared double"
    return moments.mapInArrow(solve, schema)


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the ROC AUC of each named score against the boolean ``label_col``.

    The AUC is null if either class is absent. Rows are counted per distinct score value, so each
    score must have bounded cardinality.
    """
    counts = (
        df.withColumns(dict(scores))
        .unpivot(label_col, list(scores), "name", "level")
        .groupBy("name", "level")
        .agg(
            count_if(label_col).cast("double").alias("flagged"),
            count_if(~col(label_col)).cast("double").alias("others"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("name").orderBy("level"))
        - col("others") / 2
    )
    auc = try_divide(F.sum("wins"), F.sum("flagged") * F.sum("others"))
    concordant_pairs = counts.withColumn("wins", col("flagged") * negatives_below)
    return concordant_pairs.groupBy().pivot("name", list(scores)).agg(auc)


def _solve_normal_equations(summary: dict) -> tuple[list[float], float | None] | None:
    """Solve the normal equations on standardised terms, or return None if they are singular."""
    *terms_vary, label_varies = summary["varies"]
    if not all(terms_vary):
        return None
    means = np.array(summary["means"])
    covariances = np.array(summary["covariances"])
    scale = np.sqrt(np.diag(covariances)[:-1])
    correlations = covariances[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlations, tol=_RANK_TOLERANCE) < len(scale):
        return None
    label_covariances = covariances[:-1, -1]
    slopes = np.linalg.solve(correlations, label_covariances / scale) / scale
    r_squared = (
        slopes @ label_covariances / covariances[-1, -1] if label_varies else None
    )
    return [means[-1] - slopes @ means[:-1], *slopes], r_squared
