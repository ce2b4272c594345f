"""NumPy and Arrow array helpers that run on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Upper bound on the rounding error of a squared distance computed by matrix product, relative to
# the squared norms of its inputs.
ROUNDING_TOLERANCE = 1e-11


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a column of equal-length lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Sum the squares along the last axis."""
    return np.einsum("...i,...i->...", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of two matrices, up to rounding error."""
    centre = right.mean(axis=0)
    left, right = left - centre, right - centre
    augmented_left = np.column_stack(
        [-2 * left, squared_norms(left), np.ones(len(left))]
    )
    augmented_right = np.column_stack(
        [right, np.ones(len(right)), squared_norms(right)]
    )
    return augmented_left @ augmented_right.T


def within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of row pairs at most ``radius`` apart, rechecking borderline pairs exactly."""
    sq_distances = squared_distances(left, right)
    margin = _rounding_error_bounds(left, right, radius**2).max()
    in_range = sq_distances <= radius**2 + margin
    borderline = in_range & (sq_distances > radius**2 - margin)
    if borderline.any():
        rows, columns = np.nonzero(borderline)
        in_range[rows, columns] = (
            np.sqrt(squared_norms(left[rows] - right[columns])) <= radius
        )
    return in_range


def nearest(
    left: np.ndarray, right: np.ndarray, k: int, same_rows: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the ``k`` nearest right rows for each left row.

    Set ``same_rows`` when both matrices are the same, to exclude each row from its own neighbours.
    """
    sq_distances = squared_distances(left, right)
    if same_rows:
        np.fill_diagonal(sq_distances, np.inf)
    k = min(k, len(right) - same_rows)
    order = np.argpartition(sq_distances, min(k, len(right) - 1), axis=1)
    indices = order[:, :k].copy()
    exact_sq_distances = np.empty(indices.shape)
    for i in range(k):
        exact_sq_distances[:, i] = squared_norms(left - right[indices[:, i]])

    # If the next-nearest row is within rounding error of the k-th, re-rank by exact distance.
    if 0 < k < len(right):
        kth_sq_distance = exact_sq_distances.max(axis=1)
        threshold = kth_sq_distance + _rounding_error_bounds(
            left, right, kth_sq_distance
        )
        next_sq_distance = sq_distances[np.arange(len(left)), order[:, k]]
        for row in np.flatnonzero(
            (next_sq_distance <= threshold) & (kth_sq_distance > 0)
        ):
            candidates = np.flatnonzero(sq_distances[row] <= threshold[row])
            candidate_sq_distances = squared_norms(right[candidates] - left[row])
            top_k = candidate_sq_distances.argsort(kind="stable")[:k]
            indices[row], exact_sq_distances[row] = (
                candidates[top_k],
                candidate_sq_distances[top_k],
            )
    return indices, np.sqrt(exact_sq_distances)


def _rounding_error_bounds(
    left: np.ndarray, right: np.ndarray, sq_distance: np.ndarray | float
) -> np.ndarray:
    """Bound the error of ``squared_distances`` near the value ``sq_distance``, per left row."""
    return ROUNDING_TOLERANCE * (sq_distance + squared_norms(left - right.mean(axis=0)))
