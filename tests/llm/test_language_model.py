"""Tests for the hidden Markov model against brute-force path sums, and for held-out scoring."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from feedgauge.llm import ragged
from feedgauge.llm.hmm import HiddenMarkovModel
from feedgauge.llm.language_model import LanguageModel, TrainingConfig, Vocabulary
from feedgauge.llm.words import Words
from tests.llm.support import (
    document,
    documents,
    make_edge_case_documents,
    make_prose,
    spaced_words,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

SEQUENCES = [[0, 1, 3, 3, 2], [2], [1, 0, 1], [3, 3, 0, 2, 1, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = ragged.lengths_to_offsets(list(map(len, SEQUENCES)))
SMALL_MODEL = HiddenMarkovModel.from_counts(
    np.random.default_rng(1).random((3, 1 + 3 + 4))
)

TEXTS = [make_prose(seed, 150, ("en", "fr")[seed % 2]) for seed in range(200)] + [
    None,
    "",
    "y" * 99,
]
TRAINING = TrainingConfig(
    states=4, rounds=3, symbol_words=300, listed_words=500, sequence_tokens=64
)


def enumerate_state_paths(sequence, model=SMALL_MODEL):
    for path in product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transitions[transition] for transition in pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emissions[
            path, sequence
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert SMALL_MODEL.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_expected_counts_match_weighted_sum_over_all_paths():
    expected = np.zeros((3, 8))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(path)
            ]
            emissions = [(state, 4 + symbol) for state, symbol in zip(path, sequence)]
            for event in [(path[0], 0), *transitions, *emissions]:
                expected[event] += prob / likelihood
    actual = SMALL_MODEL.expected_counts(SYMBOLS, OFFSETS[:-1], np.diff(OFFSETS))
    assert actual == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(with_clashing_columns(documents(spark, TEXTS)), TRAINING)


def brute_force_scores(model, text):
    counts = Counter(
        token
        for training_text in TEXTS
        for token in [*spaced_words(training_text), " "]
    )
    words = model.vocabulary.listed_words[: model.vocabulary.n_symbol_words].to_pylist()
    symbol_ids = {" ": 0} | {
        word.decode(): symbol_id for symbol_id, word in enumerate(words, 2)
    }
    rare_counts = [count for token, count in counts.items() if token not in symbol_ids]
    rare_total, total = (
        sum(values) + 0.1 * (len(values) + 1)
        for values in (rare_counts, counts.values())
    )

    tokens = [*spaced_words(text), " "]
    state_probs = model.hmm.start
    score = 0
    for token in tokens:
        prob_given_symbol = (
            1 if token in symbol_ids else (counts[token] + 0.1) / rare_total
        )
        joint = (
            state_probs
            * model.hmm.emissions[:, symbol_ids.get(token, 1)]
            * prob_given_symbol
        )
        score += math.log10(joint.sum())
        state_probs = joint / joint.sum() @ model.hmm.transitions
    unigram_score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), unigram_score, score


def test_edge_case_scores_match_brute_force(spark, model):
    rows = [
        *make_edge_case_documents(),
        document(1, TEXTS[0]),
        document(2, "y" * 99 + " unseen THE"),
    ]
    assert len(model.vocabulary.listed_words) < model.vocabulary.n_distinct
    scored_df = model.score(with_clashing_columns(table(spark, "documents", rows)))
    assert_same_rows(
        collect_rows(scored_df),
        [(row[0], *brute_force_scores(model, row[1])) for row in rows],
    )
    assert model.score(documents(spark, [])).count() == 0


def test_model_penalizes_interleaved_languages(spark, model):
    english, french = (
        make_prose("held out", 200, lang).split() for lang in ("en", "fr")
    )
    interleaved = [word for pair in zip(english, french) for word in pair]
    scored_df = model.score(
        documents(spark, [" ".join(english + french), " ".join(interleaved)])
    )
    (_, unigram_score, concatenated_score), (
        _,
        interleaved_unigram_score,
        interleaved_score,
    ) = collect_rows(scored_df, "doc_id", "unigram_score", "score")
    assert unigram_score == pytest.approx(interleaved_unigram_score)
    assert concatenated_score > unigram_score + 30 and interleaved_score < unigram_score


def test_model_is_independent_of_partitioning_and_broadcast_size(spark, model):
    other_model = LanguageModel.fit(
        documents(spark, TEXTS).coalesce(1), replace(TRAINING, listed_words=9999)
    )
    assert other_model.hmm.emissions == pytest.approx(model.hmm.emissions, rel=1e-3)
    assert other_model.hmm.transitions == pytest.approx(model.hmm.transitions, rel=1e-3)


def test_large_vocabulary_has_separate_emissions_per_frequent_word(spark):
    words = [f"w{number:05}" for number in range(70_000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    config = TrainingConfig(states=2, rounds=1, listed_words=500)
    model = LanguageModel.fit(documents(spark, [*texts * 3, "once"]), config)
    assert model.vocabulary.n_symbol_words == len(words)
    assert model.vocabulary.listed_words.to_pylist() == [
        word.encode() for word in words
    ]

    hmm = model.hmm
    assert np.ptp(hmm.emissions[0, -100:] / hmm.emissions[1, -100:]) > 1
    likelihood = (
        hmm.start * hmm.emissions[:, -1] @ hmm.transitions @ hmm.emissions[:, 0]
    )
    scored_df = model.score(documents(spark, words[-1:]))
    assert scored_df.first().score == pytest.approx(math.log10(likelihood))


def test_training_task_holds_single_copy_of_model_and_counts(spark, monkeypatch):
    texts = [
        " ".join(f"w{row}-{position}" for position in range(100)) for row in range(500)
    ]
    docs = documents(spark, texts * 3)
    original_map_in_arrow = type(docs).mapInArrow
    peak_bytes = []

    def profiled_map_in_arrow(df, func, schema):
        batches = df.limit(1).toArrow().to_batches()
        tracemalloc.start()
        try:
            list(func(iter(batches)))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", profiled_map_in_arrow)
    model = LanguageModel.fit(docs, TrainingConfig(states=48, rounds=1))
    # Each emission uses 4 bytes for its probability and 8 bytes for its count.
    assert 12 < peak_bytes[-1] / model.hmm.emissions.size < 15


def test_limits_worker_batch_size_for_long_texts(spark, monkeypatch):
    def tokenize_with_size_check(texts, translation):
        if texts.get_total_buffer_size() > 10_000_000:
            raise RuntimeError("texts pile up")
        return Words(texts, translation)

    monkeypatch.setattr("feedgauge.llm.language_model.Words", tokenize_with_size_check)
    docs = documents(spark, [("y" * 999 + " ") * 100] * 150).coalesce(1)
    original_conf = spark.conf.getAll
    scored_df = LanguageModel.fit(docs, replace(TRAINING, rounds=1)).score(docs)
    assert collect_rows(scored_df, "n_tokens", "n_known") == [(101, 101)] * 150
    assert spark.conf.getAll == original_conf


def test_word_counts_are_exact_when_task_flushes_partial_counts(spark, monkeypatch):
    monkeypatch.setattr("feedgauge.llm.language_model._TEXT_BYTES", 2000)
    monkeypatch.setattr("feedgauge.llm.language_model._TALLIED_WORDS", 500)
    vocabulary = Vocabulary.of(documents(spark, TEXTS).coalesce(1), TRAINING)
    actual = {word.decode(): count for word, count in vocabulary.counts.collect()}
    assert actual == Counter(word for text in TEXTS for word in spaced_words(text))


def test_handles_empty_training_set(spark):
    model = LanguageModel.fit(documents(spark, []), replace(TRAINING, rounds=1))
    assert collect_rows(model.score(documents(spark, ["a b", None]))) == [
        (0, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]
