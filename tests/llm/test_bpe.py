"""Tests that BPE encoding matches tiktoken and that token IDs decode to the original text."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

import corpus_pipeline
from feedgauge.llm.bpe import BytePairCodec, Vocabulary
from feedgauge.llm.chunks import ChunkEncoder, cut_into_chunks
from feedgauge.llm.pieces import SPLIT_PATTERN
from feedgauge.llm.queries import RANK_FILE, resolve_tokenizer_path
from tests.llm.support import (
    document,
    documents,
    make_edge_case_documents,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

BYTES = [bytes([byte]) for byte in range(256)]
TRICKY_TEXT = st.text(" \n\t.,'stl1Aé日я \u0085 　 \x1c€", max_size=24)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(resolve_tokenizer_path(RANK_FILE))


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def unpack_token_ids(packed):
    return [np.frombuffer(ids, np.int32).tolist() for ids in packed.to_pylist()]


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary):
    repetitive_texts = [
        "a" * 2001,
        "ab" * 1000,
        " " * 999 + "x",
        "=-" * 500 + "...." * 99,
        "ñ" * 777,
    ]
    rows = [
        *make_edge_case_documents(),
        *(document(*id_and_text) for id_and_text in enumerate(repetitive_texts)),
    ]
    codec = BytePairCodec(spark, vocabulary)
    encode = make_reference_encoder(vocabulary)
    encoded_df = codec.encode(with_clashing_columns(table(spark, "documents", rows)))
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        collect_rows(encoded_df.withColumn("decoded", codec.decode("ids"))), expected
    )
    assert codec.encode(documents(spark, [])).count() == 0


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    codec = BytePairCodec(spark, Vocabulary(BYTES))
    ids_df = make_df(spark, [(None,), ([],), ([104, 105],), ([256],)], "ids array<int>")
    assert collect_rows(ids_df.limit(3).select(codec.decode("ids"))) == [
        (b"",),
        (b"",),
        (b"hi",),
    ]
    with pytest.raises(PythonException, match="out of bounds"):
        ids_df.select(codec.decode("ids")).collect()


def test_encoding_scales_to_million_byte_word(vocabulary):
    (ids,) = unpack_token_ids(
        vocabulary.encode(pa.array([b"the" * 333_333], pa.large_binary()))
    )
    assert b"".join(vocabulary.tokens.take(ids).to_pylist()) == b"the" * 333_333
    assert ids[:50] == make_reference_encoder(vocabulary)("the" * 100)[:50]


@pytest.mark.parametrize("lead", "a1!\t")
def test_pretokenization_matches_tiktoken_across_code_points(lead):
    # The leading character merges with the next byte only when both are in the same pre-token.
    vocabulary = Vocabulary([*BYTES, *(lead.encode() + byte for byte in BYTES)])
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    text = "".join(f"{lead}{chr(code_point)}\n" for code_point in code_points)
    (actual,) = unpack_token_ids(vocabulary.encode(pa.array([text], pa.large_binary())))
    assert np.array_equal(actual, make_reference_encoder(vocabulary)(text))


@settings(deadline=None, max_examples=300)
@given(
    merges=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    words=st.lists(st.text("ab", max_size=20), max_size=8),
)
def test_arbitrary_merge_ranks_match_tiktoken(merges, words):
    vocabulary = Vocabulary([*BYTES, *(merge.encode() for merge in merges)])
    actual = vocabulary.encode(pa.array(words, pa.large_binary()))
    assert unpack_token_ids(actual) == list(
        map(make_reference_encoder(vocabulary), words)
    )


@settings(deadline=None, max_examples=1000)
@given(texts=st.lists(TRICKY_TEXT, max_size=4))
def test_chunking_preserves_pretoken_boundaries(texts):
    chunks, offsets = cut_into_chunks(pa.array(texts, pa.string()))
    pretokens = [
        regex.findall(SPLIT_PATTERN, chunk.decode()) for chunk in chunks.to_pylist()
    ]
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert sum(pretokens[start:stop], []) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("memo_bytes", [0, 8000, 1 << 20])
def test_token_ids_are_independent_of_block_and_cache_size(vocabulary, memo_bytes):
    texts = [make_prose(seed, 200, "fr") for seed in (1, 2, 1, 3)]
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]
    encoder = ChunkEncoder(vocabulary.encode, block_bytes=1, memo_bytes=memo_bytes)
    actual = [ids for _, packed in encoder(batches) for ids in unpack_token_ids(packed)]
    assert actual == list(map(make_reference_encoder(vocabulary), texts))


def test_merge_peak_memory_is_bounded():
    vocabulary = Vocabulary(
        [*BYTES, *(bytes([letter, letter + 1]) for letter in b"acegikmoqsuwy")]
    )
    word = b"abcdefghijklmnopqrstuvwxyz" * 100_000
    tracemalloc.start()
    try:
        packed = vocabulary.encode(pa.array([word], pa.large_binary()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert unpack_token_ids(packed) == [list(range(256, 269)) * 100_000]
    # Per input byte, the token list uses 17 bytes and the index uses 4; other overhead is small.
    assert peak_bytes / len(word) < 28


def test_encoder_deduplicates_chunks_within_block():
    text = "".join(f" {number:0100d}" for number in range(1000))
    allocated_bytes = []

    def record_allocation(chunks):
        allocated_bytes.append(pa.total_allocated_bytes())
        return chunks

    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]}) for doc_id in range(50)
    ]
    baseline_bytes = pa.total_allocated_bytes()
    actual = [
        packed[0].as_py() for _, packed in ChunkEncoder(record_allocation)(batches)
    ]
    assert actual == [text.encode()] * 50
    assert max(allocated_bytes) - baseline_bytes < 10 * len(text)


def test_pipeline_limits_encoder_batch_size(spark, vocabulary, tmp_path, monkeypatch):
    def chunk_with_size_check(texts):
        if texts.get_total_buffer_size() > 3_000_000:
            raise RuntimeError("texts pile up")
        return cut_into_chunks(texts)

    monkeypatch.setattr("feedgauge.llm.chunks.cut_into_chunks", chunk_with_size_check)
    text = make_prose(1, 15_000)
    docs = documents(spark, [text] * 60).coalesce(1)
    original_conf = spark.conf.getAll
    encoded_df = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert (
        collect_rows(encoded_df, "n_tokens")
        == [(len(make_reference_encoder(vocabulary)(text)),)] * 60
    )
    assert spark.conf.getAll == original_conf


def test_empty_and_null_texts_produce_no_tokens(vocabulary):
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["", None]})
    ((_, packed),) = ChunkEncoder(vocabulary.encode)([batch])
    assert unpack_token_ids(packed) == [[], []]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(BYTES[1:])
