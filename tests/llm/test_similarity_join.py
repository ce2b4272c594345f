"""Tests for the Jaccard join against a brute-force all-pairs join, and for LSH forest recall."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from feedgauge.llm import lsh_forest, ragged, similarity_join, tiles
from feedgauge.llm.lsh_forest import LshForest
from feedgauge.llm.queries import near_duplicate_classes
from feedgauge.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    collect_all_rows,
    document,
    documents,
    make_edge_case_documents,
    make_prose,
    spaced_words,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows, collect_rows, settings


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def build_corpus():
    original = make_prose("original", 150)
    boilerplate = make_prose("boilerplate", 60)
    texts = [
        *(apply_random_edits(original, seed, seed % 6) for seed in range(90)),
        *(f"{boilerplate} {make_prose(seed, 5 + seed)}" for seed in range(40)),
        *(make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(25)),
        make_numbered_words(0, 14),
        make_numbered_words(0, 12),
        make_numbered_words(0, 9),
        original.upper().replace(" ", "\t "),
        "ONE",
        "tie tie tie tie tie",
        apply_random_edits(make_prose("long", 120_000), 1, 500),
    ]
    doc_ids = random.Random(3).sample(range(500), len(texts))
    return [*map(document, doc_ids, texts), *make_edge_case_documents()]


ROWS = build_corpus()


def brute_force_similarity_join(rows, shingle_size=5, threshold=0.8):
    keyed_rows = [
        (row[0], row[1] or "", spaced_words(row[1]))
        for row in rows
        if row[0] is not None
    ]
    inverted_index, sizes = defaultdict(list), []
    for row_index, (_, text, words) in enumerate(keyed_rows):
        shingles = {
            tuple(words[i : i + shingle_size]) or text
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(row_index)

    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (sizes[a] + sizes[b] - n) >= threshold
    ]
    cluster_ids = [doc_id for doc_id, *_ in keyed_rows]
    degrees = Counter(node for edge in edges for node in edge)
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    results = [
        (doc_id, cluster_ids[row_index], degrees[row_index])
        for row_index, (doc_id, *_) in enumerate(keyed_rows)
    ]
    return results + [(None, None, 0)] * (len(rows) - len(keyed_rows))


def test_matches_brute_force_on_clusters_chains_ties_and_edge_cases(spark):
    result_df = jaccard_join(with_clashing_columns(table(spark, "documents", ROWS)))
    assert_same_rows(collect_rows(result_df), brute_force_similarity_join(ROWS))


def test_tiled_join_matches_brute_force_without_broadcasts(spark, as_on_a_cluster):
    config = SimilarityConfig(shingle_words=3, threshold=0.7, slice_rows=16)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = collect_rows(jaccard_join(table(spark, "documents", ROWS), config))
    assert_same_rows(actual, brute_force_similarity_join(ROWS, 3, 0.7))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []

    def spy_cores_and_tiles(*args, **kwargs):
        cores, tiled_df = tiles.cores_and_tiles(*args, **kwargs)
        tiled_row_counts.append(tiled_df.count())
        return cores, tiled_df

    for module in (lsh_forest, similarity_join):
        monkeypatch.setattr(module, "cores_and_tiles", spy_cores_and_tiles)
    original = make_prose("original", 120)
    docs = documents(
        spark, [apply_random_edits(original, seed, 1) for seed in range(3000)]
    )
    result_df = jaccard_join(docs, SimilarityConfig(slice_rows=64))
    assert collect_rows(result_df) == [(doc_id, 0, 2999) for doc_id in range(3000)]
    n_forest_rows, n_verification_rows = tiled_row_counts
    assert n_forest_rows < 0.1 * 3000 * LshForest().trees and n_verification_rows == 0


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(
        collect_rows(near_duplicate_classes(spark, sample_dir)),
        brute_force_similarity_join(rows),
    )


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    representative_ids = {
        cluster_id for _, cluster_id, _ in brute_force_similarity_join(ROWS)
    }
    expected_rows = [row for row in dict.fromkeys(ROWS) if row[0] in representative_ids]
    docs, expected_df = (
        with_clashing_columns(table(spark, "documents", rows))
        for rows in (ROWS, expected_rows)
    )
    assert collect_all_rows(drop_near_duplicates(docs)) == collect_all_rows(expected_df)


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("recall", "prefix"), [(0.5, 8), (0.95, 5), (0.995, 3)])
def test_prefix_length_meets_target_recall_at_threshold(recall, prefix):
    forest = LshForest(trees=8, recall=recall)
    n_pairs = 3000
    assert forest.shortest_prefix(0.8) == prefix

    hashes = np.random.default_rng(5).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )
    shingle_sets = np.vstack([hashes[:, :90], hashes[:, 10:]])
    signatures = forest.signatures(
        shingle_sets.ravel(), np.arange(2 * n_pairs + 1) * 90
    )
    left, right = ragged.from_binary(signatures)[0].reshape(2, n_pairs, 2, 8, 8)
    matches = (left == right).all(axis=1)
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches[:, :, :prefix].all(axis=2).any(axis=1).mean() >= recall


def test_rejects_unattainable_recall():
    with pytest.raises(ValueError, match="trees"):
        LshForest(trees=2).shortest_prefix(0.5)
