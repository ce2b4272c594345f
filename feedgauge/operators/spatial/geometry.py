"""What a task needs to order its points, cut them into blocks and test them against boxes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedgauge.operators.spatial.arrays import ROUNDING_TOLERANCE, to_matrix
from feedgauge.operators.spatial.metric import DistanceMetric

# The curve resolves 1/256 over a range of 256, which suits standardised coordinates. Other
# scales give less compact blocks but the same results.
_CURVE_STEPS = 256
_PROBES_PER_SEARCH = 1024
_PAIR_BATCH_SIZE = 512


def compute_z_order_keys(vectors: pa.Array, metric: DistanceMetric) -> pa.Array:
    """The codes, and then the Z-order: the other coordinates' bits, interleaved from the top."""
    codes, _, plain = metric.split(to_matrix(vectors))
    steps = np.floor(plain * _CURVE_STEPS)
    cells = np.clip(steps + 2**15, 0, 2**16 - 1).astype(np.uint16)
    planes = [
        np.packbits(cells & (1 << bit) > 0, axis=1) for bit in reversed(range(16))
    ]
    keys = np.hstack([codes.astype(">u8", order="C").view(np.uint8), *planes])
    return pa.array([key.tobytes() for key in keys], pa.binary())


def iter_kd_tree_leaves(vectors: np.ndarray, leaf_rows: int) -> Iterator[np.ndarray]:
    """Yield the rows of each leaf of a k-d tree.

    A node is cut at the mean of the coordinate that moves points farthest from the other side.
    That prefers the codes of levels, whose gap keeps most probes out of the other side. About
    a leaf's worth of the node's points is enough to choose the cut.
    """
    pending = [np.arange(len(vectors))]
    while pending:
        rows = pending.pop()
        if len(rows) <= leaf_rows:
            yield rows
            continue
        stride = len(rows) // leaf_rows
        sample = vectors[rows[::stride]]
        centre = sample.mean(axis=0)
        offsets = sample - centre
        above = offsets > 0
        gap = np.where(above, offsets, np.inf).min(0) - np.where(
            above, -np.inf, offsets
        ).max(0)
        deviation = np.abs(offsets).mean(axis=0)
        upper_rows = above.sum(axis=0)
        is_balanced = (
            np.minimum(upper_rows, len(sample) - upper_rows) * stride > leaf_rows // 8
        )
        if is_balanced.any():
            axis = np.where(is_balanced, deviation + gap, -1).argmax()
            upper = vectors[rows, axis] > centre[axis]
            pending += [rows[upper], rows[~upper]]
        else:
            ordered = rows[np.argsort(vectors[rows, deviation.argmax()], kind="stable")]
            pending += [ordered[len(rows) // 2 :], ordered[: len(rows) // 2]]


class BoundingBoxes(NamedTuple):
    """Blocks with their corners and their range of tags, ordered so that neighbours are alike."""

    block: np.ndarray
    low: np.ndarray
    high: np.ndarray
    tag_from: np.ndarray
    tag_to: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> BoundingBoxes:
        """Take the boxes out of a table with a column for each field."""
        ordered = table.sort_by([("tag_from", "ascending"), ("block", "ascending")])
        corners = {name: to_matrix(ordered[name]) for name in ("low", "high")}
        labels = {
            name: ordered[name].to_numpy() for name in ("block", "tag_from", "tag_to")
        }
        return cls(**corners, **labels)

    def in_reach_of(self, probes: pa.Table, metric: DistanceMetric) -> pa.ListArray:
        """List for each probe the blocks that it reaches and does not skip."""
        rows = [np.empty(0, int)]
        boxes = [np.empty(0, int)]
        for start in range(0, len(probes), _PROBES_PER_SEARCH):
            for reaching, reached in self._search(
                probes.slice(start, _PROBES_PER_SEARCH), metric
            ):
                rows.append(start + reaching)
                boxes.append(reached)
        rows = np.concatenate(rows)
        boxes = np.concatenate(boxes)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(probes) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, self.block[boxes[order]])

    def _search(
        self, probes: pa.Table, metric: DistanceMetric
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching probes and boxes: halve the probes, and rule out boxes for each half.

        Consecutive probes lie close together, so a run of them has few boxes in its reach.
        """
        vectors = to_matrix(probes["vector"])
        limit = probes["reach"].to_numpy() ** 2 * (1 + ROUNDING_TOLERANCE)
        skip_from = probes["skip_from"].to_numpy()
        skip_to = probes["skip_to"].to_numpy()

        pending = [(0, len(probes), np.arange(len(self.block)))]
        while pending:
            start, stop, boxes = pending.pop()
            run, middle = slice(start, stop), (start + stop) // 2
            if middle == start or (stop - start) * len(boxes) <= _PAIR_BATCH_SIZE:
                each = (
                    part[run, None]
                    for part in (vectors, vectors, limit, skip_from, skip_to)
                )
                rows, columns = np.nonzero(self._are_wanted(metric, boxes, *each))
                yield start + rows, boxes[columns]
            else:
                corners = vectors[run].min(axis=0), vectors[run].max(axis=0)
                skipped_by_all = skip_from[run].max(), skip_to[run].min()
                bounds = (*corners, limit[run].max(), *skipped_by_all)
                boxes = boxes[self._are_wanted(metric, boxes, *bounds)]
                pending += [(middle, stop, boxes), (start, middle, boxes)]

    def _are_wanted(
        self,
        metric: DistanceMetric,
        boxes: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        squared_reach: np.ndarray,
        skip_from: np.ndarray,
        skip_to: np.ndarray,
    ) -> np.ndarray:
        gaps = metric.squared_gaps(low, high, self.low[boxes], self.high[boxes])
        is_skipped = (skip_from <= self.tag_from[boxes]) & (
            self.tag_to[boxes] <= skip_to
        )
        return ~is_skipped & (gaps <= squared_reach)
