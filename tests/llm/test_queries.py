"""Tests for the queries against reference SQL and tokenizers, and for each pipeline stage."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedgauge.llm import queries, queries_sql
from feedgauge.llm.bpe import Vocabulary
from feedgauge.llm.tables import SCHEMAS, read_table
from feedgauge.runtime import materialize_table
from tests.llm.support import (
    document,
    make_junk_text,
    make_edge_case_documents,
    make_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_bpe import make_reference_encoder
from tests.support import assert_same_rows, read_rows, collect_rows
from tests.test_recovery import run_with_file_loss

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.quality_verdicts: queries_sql.REPETITION_METRICS,
    queries.license_report: queries_sql.LICENSE_PHRASE_POSITIONS,
    queries.archive_round_trip: queries_sql.ARCHIVE_ROUND_TRIP,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}
QUERIES_WITHOUT_SQL = (
    queries.bpe_round_trip,
    queries.token_file_round_trip,
    queries.near_duplicate_classes,
    queries.quality_scores,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def encode():
    return make_reference_encoder(
        Vocabulary.from_rank_file(queries.resolve_tokenizer_path(queries.RANK_FILE))
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = connection.sql(SQL_BY_QUERY[query])
    result_df = query(spark, small_dir)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(collect_rows(result_df, *expected.columns), expected.fetchall())


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_bpe_digests(spark, sample_dir, encode):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, sample_dir)), expected)


def test_token_file_checksums(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    ids_per_doc = [
        [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in rows
    ]
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for row, start, token_ids in zip(
            rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]
    assert_same_rows(
        collect_rows(queries.token_file_round_trip(spark, sample_dir)), expected
    )


def test_all_queries_handle_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: collect_rows(query(spark, corpus_dir)),
            [*QUERIES_WITHOUT_SQL, *SQL_BY_QUERY],
        )
    assert list(results) == [[]] * 11


def test_results_are_unchanged_after_shuffle_file_loss(spark, small_dir):
    def run_queries():
        with ThreadPoolExecutor(3) as pool:
            return list(
                pool.map(
                    lambda query: collect_rows(query(spark, small_dir)),
                    retry_sensitive_queries,
                )
            )

    retry_sensitive_queries = [
        queries.token_file_round_trip,
        queries.archive_round_trip,
        queries.near_duplicate_classes,
    ]
    recovered_run = run_with_file_loss(spark, run_queries)
    assert recovered_run.outcomes == run_queries()


def test_each_stage_drops_expected_documents(spark, tmp_path, encode):
    question = make_prose("question", 20)
    clean_rows = [
        document(doc_id, make_prose(doc_id, 30 + 2 * doc_id)) for doc_id in range(200)
    ]
    junk_rows = [
        document(doc_id, make_junk_text(doc_id, doc_id - 200))
        for doc_id in range(300, 380)
    ]
    injected_rows = [
        document(400, clean_rows[100][1]),
        document(401, clean_rows[150][1] + " one more"),
        document(
            402, f"{make_prose('before', 80)} {question} {make_prose('after', 80)}"
        ),
    ]
    edge_case_rows = make_edge_case_documents()
    corpus_dir = write_corpus(
        tmp_path,
        documents=clean_rows + junk_rows + injected_rows + edge_case_rows,
        labels=[
            (row[0], int(row[0] < 300), 0)
            for row in clean_rows + junk_rows
            if row[0] % 3
        ],
        benchmark=[(1, question)],
    )

    def collect_regular_ids(docs):
        return {doc_id for (doc_id,) in collect_rows(docs, "doc_id")} - {
            row[0] for row in edge_case_rows
        }

    docs, dropped_ids = (
        with_clashing_columns(read_table(spark, corpus_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_table(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(collect_regular_ids(docs) - collect_regular_ids(filtered_df))
        docs = filtered_df
    assert dropped_ids == [set(range(300, 380)), set(range(10)), {400, 401}, {402}]

    expected = [
        (doc_id, ids := encode(text), len(ids))
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    ]
    assert_same_rows(collect_rows(corpus_pipeline.run(spark, corpus_dir)), expected)
