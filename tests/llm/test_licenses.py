"""Tests for the suffix automaton against substring search, and license detection in edited text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from feedgauge.llm.licenses import ChainingConfig, LicenseIndex, scan_licenses
from feedgauge.llm.suffix_automaton import SuffixAutomaton
from feedgauge.llm.words import ALPHANUMERIC_TRANSLATION, Words
from tests.llm.support import (
    alphanumeric_words,
    document,
    documents,
    make_edge_case_documents,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = {
    template.label: template.text
    for template in COMMON_LICENSES
    if not template.is_phrase
}
INDEX = LicenseIndex(
    [LicenseTemplate(*label_and_text) for label_and_text in TEXTS.items()],
    ChainingConfig(),
)


def find_license_spans(*texts, index=INDEX):
    return index.spans(Words(pa.array(texts, pa.string()), ALPHANUMERIC_TRANSLATION))


@settings(deadline=None, max_examples=300)
@given(
    sequences=st.lists(st.text("abc", max_size=12), max_size=4),
    text=st.text("abcd", max_size=20),
)
def test_matching_statistics(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in sequence for sequence in [*sequences, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matching_statistics(text)] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


@settings(deadline=None, max_examples=200)
@given(
    phrases=st.lists(st.text("ab", min_size=1, max_size=4), max_size=4),
    texts=st.lists(st.text("abc", max_size=12), min_size=1, max_size=3),
)
def test_finds_all_phrase_occurrences(phrases, texts):
    templates = [
        LicenseTemplate(phrase, " ".join(phrase), is_phrase=True) for phrase in phrases
    ]
    spans_per_text = find_license_spans(
        *map(" ".join, texts), index=LicenseIndex(templates, ChainingConfig())
    )
    for text, spans in zip(texts, spans_per_text):
        expected = [
            (i, phrase)
            for phrase in phrases
            for i in range(len(text))
            if text.startswith(phrase, i)
        ]
        assert sorted((start, label) for start, _, _, label, _ in spans) == sorted(
            expected
        )


@pytest.mark.parametrize("label", TEXTS)
def test_distinguishes_similar_licenses_in_code_comments(label):
    comment_body = TEXTS[label].upper().replace("\n", "\n * ")
    (spans,) = find_license_spans(
        f"{make_prose(1, 30)} qq /* {comment_body} */ qq {make_prose(2, 30)}"
    )
    n_words = len(alphanumeric_words(TEXTS[label]))
    assert spans == [(31, n_words, list(TEXTS).index(label), label, 1.0)]


def test_chains_matches_across_substitutions_and_deletions():
    edited_text = (
        TEXTS["bsd-3-clause"]
        .replace("the copyright holder nor", "Invented Widgets of Nowhere, Inc. nor")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "INVENTED WIDGETS")
        .replace(", with or without modification,", "")
    )
    (((start, n_words, _, label, coverage),),) = find_license_spans(edited_text)
    assert (start, n_words, label) == (
        0,
        len(alphanumeric_words(edited_text)),
        "bsd-3-clause",
    )
    assert 0.9 < coverage < 0.97


def test_ignores_truncated_scattered_and_reordered_license_text():
    lines = TEXTS["mit"].strip().splitlines()
    texts = (
        " ".join(lines[:4]),
        f" {make_prose(1, 60)} ".join(lines),
        " ".join(reversed(lines)),
    )
    assert find_license_spans(*texts) == [[], [], []]


def test_adjacent_licenses_produce_separate_spans():
    (spans,) = find_license_spans(TEXTS["mit"] * 2 + TEXTS["isc"])
    assert [(span[3], span[4]) for span in spans] == [
        ("mit", 1.0),
        ("mit", 1.0),
        ("isc", 1.0),
    ]


def test_scan_handles_edge_cases_and_matches_at_end_of_long_text(spark):
    rows = make_edge_case_documents()
    expected = [(row[0], len(alphanumeric_words(row[1])), [], []) for row in rows]
    rows.append(document(1, make_prose(1, 100_000) + " CC-BY-NC. All rights reserved."))
    expected.append(
        (1, 100_006, [100_000, 100_003], ["cc-by-nc", "all-rights-reserved"])
    )
    result_df = scan_licenses(with_clashing_columns(table(spark, "documents", rows)))
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_words", "spans.first_word", "spans.label"),
        expected,
    )
    assert scan_licenses(documents(spark, [])).count() == 0
