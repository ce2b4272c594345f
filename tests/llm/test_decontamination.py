"""Tests for exact benchmark n-gram matching and removal of contaminated spans or documents."""

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm.decontamination import (
    NgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from feedgauge.llm.words import ALPHANUMERIC_TRANSLATION, Words
from tests.llm.support import (
    collect_all_rows,
    alphanumeric_words,
    document,
    documents,
    make_edge_case_documents,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

QUESTION = make_prose("question", 25)
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:16])),
    (3, "Tie, tie!"),
    (4, " ".join(make_prose("long", 120_000).split()[-10:])),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    document(1, f"{make_prose(1, 30)} {QUESTION.upper()} {make_prose(2, 30)}"),
    document(2, " -- ".join(QUESTION.split()[:10])),
    document(3, " ".join(QUESTION.split()[:9])),
    document(4, " ".join(QUESTION.split()[9:14])),
    document(5, "a nameless item"),
    *make_edge_case_documents(),
]


def brute_force_overlap(text):
    item_ids_by_ngram = {}
    for item_id, item_text in ITEMS:
        item_words = alphanumeric_words(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + 10]), set()
            ).add(item_id)
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_matches_brute_force_with_and_without_sharding(spark, shard_bytes):
    docs = table(spark, "documents", ROWS)
    benchmark = table(spark, "benchmark", ITEMS)
    result_df = find_contamination(
        with_clashing_columns(docs),
        with_clashing_columns(benchmark),
        shard_bytes=shard_bytes,
    )
    expected = [(row[0], *brute_force_overlap(row[1])) for row in ROWS]
    assert expected[:3] == [
        (1, 85, 25, ["10", "9"]),
        (2, 10, 10, ["10"]),
        (3, 9, 0, []),
    ]
    assert (2**62, 120_000, 10, ["4"]) in expected
    assert_same_rows(collect_rows(result_df.drop("spans")), expected)


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "window_hashes", lambda _, starts, __: np.zeros(len(starts), "u8")
    )
    index = NgramIndex(pa.array(["1", "2"]), pa.array(["a b c d", "x"]), window=3)
    starts, lengths, item_ids = index.occurrences(
        Words(pa.array(["a b d b c d", "y"]), ALPHANUMERIC_TRANSLATION)
    )
    assert (starts.tolist(), lengths.tolist(), item_ids.to_pylist()) == (
        [3],
        [3],
        [["1"], []],
    )


def test_span_removal_preserves_surrounding_text(spark):
    docs = with_clashing_columns(
        documents(spark, ["É: Red, FOX! then red fox", "red  hen ", None, ""])
    )
    benchmark = table(spark, "benchmark", [(1, "red fox")])
    cleaned_df = remove_contaminated_spans(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert collect_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(["É: ! then ", "red  hen ", None, ""])
    )
    spans = find_contamination(docs, benchmark).filter("doc_id = 0").first().spans
    assert list(map(tuple, spans)) == [(1, 2), (4, 2)]


def test_drop_contaminated_keeps_clean_documents_and_all_columns(spark):
    clean_rows = [row for row in ROWS if not brute_force_overlap(row[1])[1]]
    docs, expected_df = (
        with_clashing_columns(table(spark, "documents", rows))
        for rows in (ROWS, clean_rows)
    )
    assert collect_all_rows(
        drop_contaminated(docs, table(spark, "benchmark", ITEMS))
    ) == collect_all_rows(expected_df)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, "benchmark", ITEMS)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, ["a b"]), table(spark, "benchmark", [])
    )
    assert collect_rows(result_df) == [(0, 2, 0, [], [])]
