"""Near-duplicate detection via a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are counted and collapsed to one row, so they add no downstream cost.
2. An LSH forest clusters potentially similar texts into candidate groups.
3. Each group is verified on the actual shingles, one tile at a time. A tile emits each text's match
   count and a spanning forest, so pairs are never materialized. In a large group, texts close to
   the consensus shingle set are proven similar without pairwise comparison.

There are no false positives. A pair exactly at the threshold is found with the forest's ``recall``,
and recall increases with similarity. Words are split on ASCII whitespace, with A to Z lowercased.

* A text shorter than the shingle size forms a single shingle. Long texts are never truncated.
* Null text is treated as empty. A text with no words matches only its exact duplicates.
* The threshold is inclusive. A cluster's ``class_id`` is its minimum ``doc_id``.
* Repeated rows count as duplicates. Different texts sharing a ``doc_id`` are compared separately,
  but their clusters merge if that id represents both. Rows with a null id have no cluster or matches.
* Empty input returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from feedgauge.llm import ragged
from feedgauge.llm.lsh_forest import LshForest
from feedgauge.llm.tasks import SUB_BATCH_SIZE, make_arrow_udf, make_struct_array
from feedgauge.llm.tiles import cores_and_tiles, rebatch_by_tile
from feedgauge.llm.words import WHITESPACE_TRANSLATION, Words
from feedgauge.operators.components import connected_components, merge_roots
from feedgauge.operators.joins import Dimension, join_dimension
from feedgauge.runtime import materialize_table

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. Slice sizes bound task memory and do not affect results."""

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    slice_rows: int = 1024
    slice_shingles: int = 400_000


NEAR_COPIES = SimilarityConfig()


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents that meet the similarity threshold with it.
    ``class_id`` identifies its cluster, which is a connected component of the match graph.
    """
    hashed_docs = docs.select(docs["doc_id"].cast("bigint"), "text")
    hashed_docs = hashed_docs.withColumn(
        "digest", when(col("doc_id").isNotNull(), _hash_text("text"))
    )
    sketch_udf = make_arrow_udf(
        partial(_compute_signatures, similarity), "n_shingles bigint, signature binary"
    )
    sketches = hashed_docs.select(
        "doc_id", "digest", sketch_udf("text").alias("sketch")
    )
    fingerprints = materialize_table(sketches.select("doc_id", "digest", "sketch.*"))
    distinct_texts = materialize_table(
        fingerprints.dropna(subset="digest")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    candidates = similarity.forest.candidate_edges(
        distinct_texts.filter(col("n_shingles") > 0),
        similarity.threshold,
        similarity.slice_rows,
    )
    verified = materialize_table(
        _verify_candidates(
            hashed_docs, distinct_texts, connected_components(candidates), similarity
        )
    )
    clusters = connected_components(verified.select("doc_id", "root").distinct())
    matched = (
        verified.groupBy("doc_id", "digest")
        .agg(F.sum("partners").alias("partners"))
        .join(clusters.toDF("doc_id", "class_id"), "doc_id")
        .drop("doc_id")
    )
    assignments = distinct_texts.join(matched, "digest", "left").select(
        "digest",
        coalesce("class_id", "doc_id").alias("class_id"),
        (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    doc_digests = fingerprints.select("doc_id", "digest")
    return join_dimension(
        doc_digests, assignments.filter(col("n_links") > 0), ["digest"], ["doc_id"]
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per cluster, plus all rows with a null id."""
    duplicate_ids = materialize_table(
        jaccard_join(docs, similarity)
        .filter(col("n_links") > 0)
        .groupBy("doc_id")
        .agg(
            (F.max("class_id") == col("doc_id")).alias("stays"),
            count("*").alias("rows"),
        )
        .filter(~col("stays") | (col("rows") > 1))
    )
    keyed_docs = docs.select(docs["doc_id"].cast("bigint"), struct("*").alias("row"))
    unique_docs = (
        Dimension(duplicate_ids, ["doc_id"])
        .attach(keyed_docs, ["row.text"], "anti")
        .select("row.*")
    )
    repeated_ids = duplicate_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    docs_by_id = join_dimension(
        keyed_docs, repeated_ids, ["doc_id"], ["row.text"], "semi"
    ).groupBy("doc_id")
    return unique_docs.union(
        docs_by_id.agg(min_by("row", _hash_text("row.text")).alias("row")).select(
            "row.*"
        )
    )


def _hash_text(text: str) -> Column:
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    words = Words(texts, WHITESPACE_TRANSLATION)
    starts, lengths, offsets = words.windows(similarity.shingle_words)
    hashes = words.window_hashes(starts, lengths)
    row_indices = ragged.owners(offsets).view(np.uint64)
    row_bits = len(texts).bit_length()
    distinct_keys = _sorted_unique(hashes << row_bits | row_indices)
    n_shingles = np.bincount(
        distinct_keys.view(np.int64) & ((1 << row_bits) - 1), minlength=len(texts)
    )
    return make_struct_array(
        n_shingles=n_shingles, signature=similarity.forest.signatures(hashes, offsets)
    )


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    candidate_groups: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each matched text's match count (``partners``) and component ``root`` per tile or core."""
    shingle_fraction = col("n_shingles") / similarity.slice_shingles
    fill_ratio = least(
        greatest(shingle_fraction, lit(1 / similarity.slice_rows)), lit(1)
    ).alias("fill")
    members = texts.select("doc_id", "digest", "copies", fill_ratio)
    members = materialize_table(
        members.join(candidate_groups.toDF("doc_id", "group"), "doc_id")
    )
    slice_counts = members.groupBy("group").agg(ceil(F.sum("fill")).alias("n_slices"))
    members = join_dimension(members, slice_counts, ["group"], spread_by=["doc_id"])
    member_docs = join_dimension(
        docs, members, ["doc_id", "digest"], spread_by=["text"], how="inner"
    )

    cores, tiles = cores_and_tiles(
        member_docs.distinct(), partial(_is_core, similarity), "doc_id"
    )
    schema = "doc_id bigint, digest binary, root bigint, partners bigint"
    tile_matches = tiles.mapInArrow(partial(_verify_tiles, similarity), schema)
    return tile_matches.unionByName(cores.select(*tile_matches.columns))


def _is_core(
    similarity: SimilarityConfig, rows: pa.Table, examples: pa.Table
) -> np.ndarray:
    """Flag texts close enough to the consensus shingles that any two are guaranteed to match.

    The consensus is the n shingles found in a majority of ``examples``. If two texts lack a and b
    of them and add x and y others, their intersection is at least n - a - b and their union at most
    n + x + y. The pair therefore meets the threshold if (n - 2a) / (n + 2x) does for each text.
    """
    words = Words(
        pa.concat_arrays([*examples["text"].chunks, *rows["text"].chunks]),
        WHITESPACE_TRANSLATION,
    )
    starts, lengths, offsets = words.windows(similarity.shingle_words)
    shingles, row_indices = _incidence_pairs(
        words.window_codes(starts, lengths), offsets
    )
    is_consensus = 2 * np.bincount(shingles, row_indices < len(examples)) > len(
        examples
    )
    n_consensus = is_consensus.sum()
    overlap = np.bincount(row_indices, is_consensus[shingles])
    lower_bound = (n_consensus - 2 * (n_consensus - overlap)) / (
        n_consensus + 2 * (np.bincount(row_indices) - overlap)
    )
    return lower_bound[len(examples) :] >= similarity.threshold


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_tile(batches):
        tile_bytes = ragged.row_sums(ragged.row_sizes(batch["text"]), offsets)
        for tile_range in ragged.cut(tile_bytes, SUB_BATCH_SIZE):
            tile_offsets = offsets[tile_range.start : tile_range.stop + 1]
            yield _find_links(
                similarity,
                batch[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
            )


def _find_links(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> pa.RecordBatch:
    words = Words(rows["text"], WHITESPACE_TRANSLATION)
    starts, lengths, offsets = words.windows(similarity.shingle_words)
    codes = words.window_codes(starts, lengths)
    doc_ids, copies, sides = (
        rows[name].to_numpy() for name in ("doc_id", "copies", "side")
    )

    roots, match_counts = [], []
    for start, stop in zip(tile_offsets[:-1], tile_offsets[1:]):
        row_offsets = offsets[start : stop + 1]
        adjacency = (
            _jaccard_matrix(codes[row_offsets[0] : row_offsets[-1]], row_offsets)
            >= similarity.threshold
        )
        adjacency &= np.outer(sides[start:stop], sides[start:stop]) <= 0
        np.fill_diagonal(adjacency, False)
        roots.append(
            start
            + merge_roots(np.arange(stop - start), *np.nonzero(np.triu(adjacency)))
        )
        match_counts.append(adjacency @ copies[start:stop])
    match_counts = np.concatenate(match_counts)
    columns = {
        "doc_id": doc_ids,
        "digest": rows["digest"],
        "root": doc_ids[np.concatenate(roots)],
    }
    return pa.record_batch(columns | {"partners": match_counts}).filter(
        match_counts > 0
    )


def _jaccard_matrix(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity by multiplying the incidence matrix by its transpose."""
    n_rows = len(offsets) - 1
    shingles, row_indices = _incidence_pairs(codes, offsets)
    set_sizes = np.bincount(row_indices, minlength=n_rows).astype(np.int32)

    # Skip shingles that occur in only one text, since they cannot be in any intersection.
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    col_indices = np.cumsum(is_first[is_shared]) - 1
    row_indices = row_indices[is_shared]
    n_columns = col_indices.max(initial=-1) + 1
    block_width = _MATRIX_CELLS // n_rows + 1
    intersections = np.zeros((n_rows, n_rows), np.int32)
    for col_start in range(0, n_columns, block_width):
        block = slice(
            *np.searchsorted(col_indices, [col_start, col_start + block_width])
        )
        incidence = np.zeros(
            (n_rows, min(block_width, n_columns - col_start)), np.float32
        )
        incidence[row_indices[block], col_indices[block] - col_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _incidence_pairs(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle code, row index) pairs as two arrays."""
    return np.divmod(
        _sorted_unique(codes * len(offsets) + ragged.owners(offsets)), len(offsets)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )
