"""Principal component analysis."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size

from feedgauge.functions.numbers import array_literal
from feedgauge.operators.spatial.arrays import to_matrix
from feedgauge.operators.spatial.metric import (
    CATEGORY_CODE_STEP,
    EUCLIDEAN_METRIC,
    DistanceMetric,
)

_KRYLOV_VECTORS = 160
_LOW_32_BITS_MASK = 2**32 - 1


def compute_pca_projection(
    points: DataFrame, metric: DistanceMetric = EUCLIDEAN_METRIC
) -> DataFrame:
    """Project points onto their first two principal axes, returning ``id``, ``dim1``, ``dim2``.

    Executors sum the products of coordinates, and only those sums are collected to the driver. A
    point has one level per category, so the scatter matrix is sparse, with a few dozen entries per
    level. Each axis is oriented so that its largest component is positive, which keeps charts from
    flipping between runs.
    """
    first_row = points.select(size("vector")).first()
    if not first_row:
        return points.select("id", lit(0.0).alias("dim1"), lit(0.0).alias("dim2"))
    n_numeric = first_row[0] - 2 * metric.categories
    rows, columns, sums = _compute_scatter_entries(points, metric)
    # Coordinate 0 is a constant 1, so its products give the row count and the coordinate sums.
    moments, n_dims = sums / sums[0], rows.max() + 1
    mean = np.bincount(columns, moments * (rows == 0), n_dims)

    def covariance_matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, moments * vector[columns], n_dims) - mean * (
            mean @ vector
        )

    def project_onto(axis: np.ndarray) -> Column:
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        vector = col("vector")
        level_loadings = array_literal(axis[1 + n_numeric :])
        n = metric.categories
        numeric_terms = (
            vector[2 * n + i] * float(axis[1 + i]) for i in range(n_numeric)
        )
        level_terms = (
            vector[n + i] * level_loadings[(vector[i] / CATEGORY_CODE_STEP).cast("int")]
            for i in range(n)
        )
        return sum([*numeric_terms, *level_terms], lit(float(-mean @ axis)))

    pc1, pc2 = _compute_top_eigenvectors(covariance_matvec, n_dims)
    return points.select(
        "id", project_onto(pc1).alias("dim1"), project_onto(pc2).alias("dim2")
    )


def _compute_scatter_entries(
    points: DataFrame, metric: DistanceMetric
) -> tuple[np.ndarray, ...]:
    """Return the sparse scatter matrix as row indices, column indices and values.

    Its dimensions are a constant term, the numeric coordinates and one axis per category level.
    """

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, magnitudes, numeric = metric.split(to_matrix(batch["vector"]))
            values = np.column_stack([np.ones(len(numeric)), numeric, magnitudes])
            dense_axes = np.tile(np.arange(1 + numeric.shape[1]), (len(numeric), 1))
            axes = np.hstack(
                [
                    dense_axes,
                    dense_axes.shape[1] + codes.astype(np.int64) // CATEGORY_CODE_STEP,
                ]
            )
            cell_keys = (axes[:, :, None] << 32 | axes[:, None]).ravel()
            products = (values[:, :, None] * values[:, None]).ravel()
            by_cell = pa.table({"cell": cell_keys, "product": products}).group_by(
                "cell", False
            )
            yield from by_cell.aggregate([("product", "sum")]).to_batches()

    partial_sums = points.select("vector").mapInArrow(
        sum_products, "cell bigint, product_sum double"
    )
    totals = partial_sums.groupBy("cell").sum("product_sum").toArrow().sort_by("cell")
    cell_keys, sums = (column.to_numpy() for column in totals.columns)
    return cell_keys >> 32, cell_keys & _LOW_32_BITS_MASK, sums


def _compute_top_eigenvectors(
    matvec: Callable[[np.ndarray], np.ndarray], n_dims: int
) -> np.ndarray:
    """Return the top two eigenvectors using block Lanczos. Small noise restarts it on breakdown."""
    basis = np.random.default_rng(0).normal(
        0, 1e-10, (min(n_dims, _KRYLOV_VECTORS), n_dims)
    )
    for step, vector in enumerate(basis):
        if step >= 2:
            vector += matvec(basis[step - 2])
        for _ in range(2):
            vector -= basis[:step] @ vector @ basis[:step]
        vector /= np.linalg.norm(vector)
    reduced_matrix = np.array(list(map(matvec, basis))) @ basis.T
    return np.linalg.eigh(reduced_matrix).eigenvectors.T[[-1, -2]] @ basis
