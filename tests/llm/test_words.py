"""Compare vectorized tokenization and word windows with regex- and tuple-based references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import ragged
from feedgauge.llm.words import ALPHANUMERIC_TRANSLATION, WHITESPACE_TRANSLATION, Words
from tests.llm.support import alphanumeric_words, spaced_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "abcdefgh", "é", "\0", " ", "\n", "-", "_", "🙂"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


def is_same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@pytest.mark.parametrize(
    ("folding", "split"),
    [
        (WHITESPACE_TRANSLATION, spaced_words),
        (ALPHANUMERIC_TRANSLATION, alphanumeric_words),
    ],
    ids=["s", "a"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_words_and_windows_match_reference(folding, split, texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], folding)
    expected = [split(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.values.to_pylist()] == sum(expected, [])
    assert is_same_grouping(words.hashes.tolist(), sum(expected, []))

    expected_windows = [
        tuple(tokens[i : i + 3])
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    starts, lengths, _ = words.windows(3)
    assert is_same_grouping(
        words.window_hashes(starts, lengths).tolist(), expected_windows
    )
    assert is_same_grouping(
        words.window_codes(starts, lengths).tolist(), expected_windows
    )


def test_cut_chunks_rows_by_size_and_isolates_oversized_rows():
    chunks = ragged.cut(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
