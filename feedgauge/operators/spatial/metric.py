"""Distances between points with categorical features, without full one-hot encoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedgauge.operators.spatial.arrays import squared_norms, to_matrix

# Code spacing approximates the distance between levels, so block splits tend to separate levels.
CATEGORY_CODE_STEP = 3


@dataclass(frozen=True)
class DistanceMetric:
    """Euclidean distance with an implicit one-hot axis for each level of the ``categories``.

    A vector starts with one code per category, a multiple of ``CATEGORY_CODE_STEP`` that identifies
    the axis of the point's level. Next comes one magnitude per category: the point's value on that
    axis. The remaining coordinates are numeric features. Two different levels therefore add both
    their squared magnitudes to the squared distance.
    """

    categories: int = 0

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vectors into category codes, magnitudes and numeric coordinates."""
        return np.split(vectors, [self.categories, 2 * self.categories], axis=-1)

    def spelled_out(
        self, probes: pa.Table, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """One-hot encode the probes and a block, preserving every probe-to-point distance.

        Only levels present in the block get their own axis. All other levels of a category share
        one extra axis, since none of them matches a point in the block.
        """
        components = [
            self.split(to_matrix(table["vector"])) for table in (probes, block)
        ]
        block_levels = [
            np.append(np.unique(codes), np.inf) for codes in components[1][0].T
        ]

        def one_hot_encode(
            codes: np.ndarray, magnitudes: np.ndarray, numeric: np.ndarray
        ) -> np.ndarray:
            parts = [numeric]
            for levels, code, magnitude in zip(block_levels, codes.T, magnitudes.T):
                axis = levels.searchsorted(code)
                parts.append(np.zeros((len(code), len(levels))))
                parts[-1][
                    np.arange(len(code)), np.where(levels[axis] == code, axis, -1)
                ] = magnitude
            return np.hstack(parts)

        return one_hot_encode(*components[0]), one_hot_encode(*components[1])

    def squared_gaps(
        self,
        low: np.ndarray,
        high: np.ndarray,
        other_low: np.ndarray,
        other_high: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on the squared distance between points in two bounding boxes."""
        gaps = np.maximum(other_low - high, low - other_high)
        code_gaps, _, numeric_gaps = self.split(np.maximum(gaps, 0, out=gaps))
        min_mismatch_cost = self.split(low)[1] ** 2 + self.split(other_low)[1] ** 2
        return squared_norms(numeric_gaps) + np.einsum(
            "...i,...i->...", min_mismatch_cost, np.sign(code_gaps)
        )


EUCLIDEAN_METRIC = DistanceMetric()
