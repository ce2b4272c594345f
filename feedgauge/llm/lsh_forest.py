"""A MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005) with sort-based candidate search.

A text's signature has one path of MinHash digits per tree. Two texts match on a digit with a
probability equal to their Jaccard similarity, so similar texts share long prefixes. Rows sorted by
path are the leaves of the tree's prefix trie, and each inner node is a run of adjacent rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, sequence, substring, xxhash64

from feedgauge.llm import ragged
from feedgauge.llm.tiles import cores_and_tiles, rebatch_by_tile
from feedgauge.llm.words import splitmix64
from feedgauge.operators.components import merge_roots
from feedgauge.operators.joins import join_dimension

# Fraction of the false-negative budget allocated to filtering out pairs with dissimilar signatures.
_FILTER_SHARE = 0.1


@dataclass(frozen=True)
class LshForest:
    """``trees`` tries of ``depth`` digits, with a target ``recall`` for pairs at the threshold."""

    trees: int = 32
    depth: int = 8
    recall: float = 0.9999

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each hash set's signature: its 16-bit digits' low bytes, then the high bytes."""
        multipliers = (
            splitmix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)) | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        digits = np.zeros((len(offsets) - 1, len(multipliers)), np.uint32)
        for i, multiplier in enumerate(multipliers.astype(np.uint32)):
            digits[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        byte_planes = np.hstack([digits, digits >> 8]).astype(np.uint8)
        return ragged.to_binary(
            byte_planes.ravel(), np.arange(len(offsets)) * byte_planes.shape[1]
        )

    def shortest_prefix(self, threshold: float) -> int:
        """Return the prefix length to match in some tree, reduced until the recall is met."""
        for prefix_len in range(self.depth, 0, -1):
            if (1 - threshold**prefix_len) ** self.trees <= (1 - self.recall) * (
                1 - _FILTER_SHARE
            ):
                return prefix_len
        raise ValueError(
            f"a recall of {self.recall} at {threshold} needs over {self.trees} trees"
        )

    def least_agreement(self, threshold: float) -> int:
        """Return the number of matching digits that nearly every pair at the threshold reaches."""
        pmf = np.ones(1)
        for _ in range(self.trees * self.depth):
            pmf = np.convolve(pmf, [1 - threshold, threshold])
        return int(
            np.searchsorted(np.cumsum(pmf), (1 - self.recall) * _FILTER_SHARE, "right")
        )

    def candidate_edges(
        self, texts: DataFrame, threshold: float, slice_rows: int
    ) -> DataFrame:
        """Return edges connecting, directly or transitively, texts that may reach the threshold.

        ``texts`` must have ``doc_id``, ``copies``, ``n_shingles`` and ``signature`` columns. A trie
        node emits at most one edge per text in each tile, rather than all pairs.
        """
        prefix_len = self.shortest_prefix(threshold)
        tree = col("tree")
        node_key = xxhash64(
            tree,
            self._digits(tree, prefix_len),
            self._digits(tree + self.trees, prefix_len),
        )
        leaves_df = texts.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        leaves_df = leaves_df.select("doc_id", "tree", node_key.alias("group"))
        shared_nodes_df = leaves_df.groupBy("group").count().filter(col("count") > 1)
        slice_counts_df = shared_nodes_df.select(
            "group", ceil(col("count") / slice_rows).alias("n_slices")
        )

        # Join signatures only for texts that share a node, and include only the low bytes.
        low_bytes = substring("signature", 1, self.trees * self.depth).alias(
            "signature"
        )
        fill_fraction = lit(1 / slice_rows).alias("fill")
        members_df = join_dimension(
            leaves_df, slice_counts_df, ["group"], spread_by=["doc_id"], how="inner"
        ).join(
            texts.select("doc_id", "copies", "n_shingles", low_bytes, fill_fraction),
            "doc_id",
        )
        min_matches = self.least_agreement(threshold)
        is_core = partial(self._agree_with_majority, min_matches)
        cores_df, tiles_df = cores_and_tiles(
            members_df, is_core, order=self._digits(tree, self.depth)
        )
        find_edges = partial(self._climb, threshold, prefix_len, min_matches)
        edges_df = tiles_df.mapInArrow(find_edges, "doc_id bigint, root bigint")
        return edges_df.unionByName(cores_df.select(*edges_df.columns)).distinct()

    def _low_bytes(self, signatures: pa.Array) -> np.ndarray:
        return ragged.from_binary(signatures)[0].reshape(-1, self.trees * self.depth)

    def _agree_with_majority(
        self, min_matches: int, rows: pa.Table, sample: pa.Table
    ) -> np.ndarray:
        row_digits, sample_digits = (
            self._low_bytes(t["signature"].combine_chunks()) for t in (rows, sample)
        )
        return (
            row_digits == np.sort(sample_digits, axis=0)[len(sample_digits) // 2]
        ).sum(axis=1) >= min_matches

    def _digits(self, tree: Column, count: int) -> Column:
        return substring("signature", tree * self.depth + 1, count)

    def _climb(
        self,
        threshold: float,
        min_prefix_len: int,
        min_matches: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Traverse each trie bottom-up, comparing pairs only in nodes with multiple components."""
        for rows, offsets in rebatch_by_tile(batches):
            digits = self._low_bytes(rows["signature"])
            doc_ids, sizes, sides, trees = (
                rows[name].to_numpy()
                for name in ("doc_id", "n_shingles", "side", "tree")
            )
            root = np.arange(len(rows))
            paths = digits.reshape(len(rows), self.trees, self.depth)[root, trees]
            common_prefix_len = np.append(
                0, np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
            )
            common_prefix_len[offsets[:-1]] = 0

            for prefix_len in range(self.depth, min_prefix_len - 1, -1):
                node = np.cumsum(common_prefix_len < prefix_len) - 1
                child = np.cumsum(common_prefix_len <= prefix_len)
                node_ends = np.cumsum(np.bincount(node))[node]
                pending = _find_unconnected_rows(node, root)
                step = 1
                while len(pending := pending[pending + step < node_ends[pending]]):
                    a, b = pending, pending + step
                    is_candidate = (root[a] != root[b]) & (child[a] != child[b])
                    is_candidate &= sides[a] * sides[b] <= 0
                    is_candidate &= (
                        np.minimum(sizes[a] / sizes[b], sizes[b] / sizes[a])
                        >= threshold
                    )
                    a = a[is_candidate]
                    a = a[
                        (digits[a] == digits[a + step]).sum(axis=1, dtype=np.int32)
                        >= min_matches
                    ]
                    if len(a):
                        root = merge_roots(root, a, a + step)
                        pending = _find_unconnected_rows(node, root)
                    step += 1

            min_doc_ids = doc_ids.copy()
            np.minimum.at(min_doc_ids, root, doc_ids)
            is_connected = np.bincount(root)[root] > 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[is_connected],
                    "root": min_doc_ids[root][is_connected],
                }
            )


def _find_unconnected_rows(node: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Return the row indices of nodes that still span multiple connected components."""
    is_disconnected = np.zeros(node[-1] + 1, bool)
    is_disconnected[node[1:][(node[1:] == node[:-1]) & (root[1:] != root[:-1])]] = True
    return np.flatnonzero(is_disconnected[node])
