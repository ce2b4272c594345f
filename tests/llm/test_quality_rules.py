"""Tests for quality metrics against a pure Python reference, and for filtering prose and junk."""

import math
import re
import unicodedata
from collections import Counter
from dataclasses import replace

import pytest

from feedgauge.llm.quality_rules import (
    QualityThresholds,
    drop_low_quality,
    fit_language_profiles,
    evaluate_quality,
)
from tests.llm.support import (
    collect_all_rows,
    document,
    documents,
    make_junk_text,
    make_edge_case_documents,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

LANGUAGES = ("en", "fr", "en")
CLEAN_DOCUMENTS = [
    document(i, make_prose(i, 50 + 3 * i, LANGUAGES[i % 3]), LANGUAGES[i % 3])
    for i in range(150)
]
JUNK_DOCUMENTS = [
    document(200 + i, make_junk_text(i, 80 + 9 * i, LANGUAGES[i % 3]), LANGUAGES[i % 3])
    for i in range(16)
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        with_clashing_columns(
            table(spark, "documents", [*CLEAN_DOCUMENTS, *JUNK_DOCUMENTS, (None,) * 5])
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    basic_metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
    )
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return *basic_metrics, len(lines) - len(set(lines)), len(repeated_positions), failed


def test_edge_case_metrics_match_python_reference(spark, references):
    half_repeated = " ".join(f"w{i}" for i in [*range(15), *range(15), *range(20, 50)])
    texts = [
        "a b",
        "a b c",
        "a a a a",
        "x\n \nx\n \nx\r\nX\n#<|>",
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    rows = [
        *make_edge_case_documents(),
        *JUNK_DOCUMENTS,
        *(document(*id_and_text) for id_and_text in enumerate(texts)),
    ]
    quality_df = evaluate_quality(
        with_clashing_columns(table(spark, "documents", rows)), references
    )
    expected = [(row[0], *compute_expected_metrics(row[1] or "")) for row in rows]
    assert [row[-1] for row in expected[-2:]] == [False, True]
    assert_same_rows(collect_rows(quality_df, *quality_df.columns[:7]), expected)


def distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x) / 2
    )


def character_class(character):
    category = unicodedata.category(character)
    class_matches = [
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        character in " \t\n\x0b\x0c\r",
        category in ("Lu", "Lt"),
        character in "#*$%&|<>",
        category[0] == "P",
        category[0] == "N",
        True,
    ]
    return class_matches.index(True)


def test_profiles_and_distances_match_python_reference(spark, references):
    french_texts = [
        row[1] for row in CLEAN_DOCUMENTS + JUNK_DOCUMENTS if row[2] == "fr"
    ]
    counts = Counter(word for text in french_texts for word in split_words(text))
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]

    def compute_histograms(texts):
        class_counts = Counter(map(character_class, " ".join(texts) + " "))
        word_counts = Counter(
            w if w in top_words else None for text in texts for w in split_words(text)
        )
        return [class_counts[class_id] for class_id in range(7)], [
            word_counts[word] for word in [*top_words, None]
        ]

    text = make_prose("new", 90, "fr") + " № 42 ½ €\t#🙂 日本 ǅ"
    expected = [
        distance(doc_counts, [count / sum(corpus_counts) for count in corpus_counts])
        for doc_counts, corpus_counts in zip(
            compute_histograms([text]), compute_histograms(french_texts)
        )
    ]
    quality_df = evaluate_quality(
        table(spark, "documents", [document(1, text, "fr")]), references
    )
    assert_same_rows(
        collect_rows(quality_df, "character_distance", "word_distance"), [expected]
    )


def test_drops_junk_and_keeps_prose_with_all_columns(spark, references):
    mislabelled = document(300, make_prose(1, 300, "fr"), "en")
    rejected = [
        *JUNK_DOCUMENTS,
        mislabelled,
        document(301, make_prose(1, 49)),
        document(302, None),
    ]
    docs, expected_df = (
        table(spark, "documents", rows)
        for rows in (CLEAN_DOCUMENTS + rejected, CLEAN_DOCUMENTS)
    )
    filtered_df = drop_low_quality(with_clashing_columns(docs), references)
    assert collect_all_rows(filtered_df) == collect_all_rows(
        with_clashing_columns(expected_df)
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("covered", [0.15, 0.21])
def test_rejects_short_texts_without_common_words(spark, references, covered):
    (english_profile,) = (profile for profile in references if profile.lang == "en")
    *top_word_probs, _ = english_profile.word_shares
    rescaled_probs = [
        *(prob * covered / sum(top_word_probs) for prob in top_word_probs),
        1 - covered,
    ]
    # The gibberish and the French texts mislabelled as English are synthetic test data.
    gibberish = " ".join(
        f"zq{first}{second}x" for first in "abcde" for second in "fghijklmno"
    )
    texts = [
        make_prose(1, 60),
        make_prose(1, 60, "fr"),
        make_prose(2, 50, "fr"),
        gibberish,
    ]
    quality_df = evaluate_quality(
        documents(spark, texts), [replace(english_profile, word_shares=rescaled_probs)]
    )
    expected = [
        (0, False, True),
        (1, False, False),
        (2, False, False),
        (3, False, False),
    ]
    assert collect_rows(quality_df, "doc_id", "base_failed", "kept") == expected


def test_unknown_language_falls_back_to_nearest_profile(spark, references):
    rows = [
        document(1, make_prose(1, 200, "fr"), None),
        document(2, make_prose(2, 200), "xx"),
    ]
    rows += [document(3, "a b", None), document(4, make_junk_text(0, 200), "xx")]
    quality_df = evaluate_quality(table(spark, "documents", rows), references).filter(
        "doc_id < 4 OR kept"
    )
    expected = [(1, "fr", True), (2, "en", True), (3, None, False)]
    assert collect_rows(quality_df, "doc_id", "reference_lang", "kept") == expected


def test_keeps_prose_despite_duplicated_junk_and_rare_language(spark):
    clean_rows = [
        *CLEAN_DOCUMENTS,
        document(500, make_prose(1, 200).replace("e", "ä").replace("o", "y"), "fi"),
    ]
    junk_duplicates = [document(1000 + i, make_junk_text(3, 400)) for i in range(75)]
    docs = table(spark, "documents", clean_rows + junk_duplicates)
    assert (
        collect_rows(drop_low_quality(docs, fit_language_profiles(docs))) == clean_rows
    )


def test_applies_only_length_and_repetition_rules_without_profiles(spark):
    docs = documents(spark, [make_junk_text(0, 80), make_junk_text(3, 80), "a b c", ""])
    assert (
        fit_language_profiles(docs) == fit_language_profiles(documents(spark, [])) == []
    )
    quality_df = evaluate_quality(docs, [], QualityThresholds(min_words=3))
    assert collect_rows(quality_df, "doc_id", "kept", "word_distance") == [
        (0, True, None),
        (1, False, None),
        (2, True, None),
        (3, False, None),
    ]
    assert evaluate_quality(documents(spark, []), []).count() == 0
