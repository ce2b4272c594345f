"""Tests that token files round-trip token IDs in order and that corruption is detected."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from feedgauge.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from feedgauge.llm.rans import FrequencyTable
from feedgauge.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    document,
    documents,
    make_edge_case_documents,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@settings(deadline=None, max_examples=40)
@given(
    counts=st.lists(st.integers(0, 10**12), min_size=1, max_size=9),
    size=st.integers(0, 3000),
)
def test_rans_round_trips_with_any_frequency_table(counts, size):
    frequency_table = FrequencyTable.from_counts(np.array(counts))
    symbols = np.random.default_rng(size).integers(len(counts), size=size)
    assert (
        frequency_table.decode(*frequency_table.encode(symbols), size).tolist()
        == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 300_000) % 50_000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert entropy_bytes < states.nbytes + words.nbytes < 1.03 * entropy_bytes


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_cases_round_trip_in_order(spark, as_on_a_cluster, tmp_path, end_id):
    rows = [
        *(document(37 * i % 101, make_prose(i, 60, "fr")) for i in range(101)),
        *make_edge_case_documents(),
    ]
    output_dir = f"{tmp_path}/50% of the tökens"
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    write_token_files(
        with_clashing_columns(table(spark, "documents", rows)),
        output_dir,
        tokenizer_path,
        end_id,
        500,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids_per_doc = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id]
        for row in rows
    ]
    expected = [
        (row[0], start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, start, token_ids in zip(
            rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]
    assert_same_rows(collect_rows(read_token_files(spark, output_dir)), expected)
    n_files = len(list(tmp_path.glob("*/*.rans")))
    assert (
        n_files > 3 and spark.read.parquet(f"{output_dir}/index").count() > 3 * n_files
    )


def test_detects_corruption_and_rejects_existing_output(spark, tmp_path):
    write_args = (
        documents(spark, [make_prose(1, 500)]),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
    )
    write_token_files(*write_args)
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)

    (token_file,) = tmp_path.glob("*.rans")
    original = token_file.read_bytes()
    # Simulate corruption: a modified frequency table, a modified block and a truncated file.
    for corrupted in (
        original[:99] + b"\xff" + original[100:],
        original[:-9] + bytes(9),
        original[:-1],
    ):
        token_file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="fails its checksum"):
            read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path("word_bpe_49k.json"),
            2,
        )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_split_across_files(spark, as_on_a_cluster, tmp_path, doc_id):
    docs = table(
        spark,
        "documents",
        [document(doc_id, make_prose(i, 20, "fr")) for i in range(120)],
    )
    write_token_files(
        docs, f"{tmp_path}/tokens", resolve_tokenizer_path(TOKENIZER_FILE), 2
    )

    stored_rows = collect_rows(
        read_token_files(spark, f"{tmp_path}/tokens"), "start", "doc_id", "ids"
    )
    _, doc_ids, token_ids = zip(*stored_rows)
    assert doc_ids == (doc_id,) * 120 and list(token_ids) == sorted(token_ids)
    assert len(list(tmp_path.glob("tokens/*.rans"))) > 3
