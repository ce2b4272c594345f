"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from feedgauge.llm import ragged

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Two tokenisation modes: split on ASCII whitespace, or extract runs of ASCII letters, digits and
# non-ASCII characters.
WHITESPACE_TRANSLATION = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_TRANSLATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """An array of texts tokenised into words, with A-Z lowercased. A null text has no words.

    Words are indexed across all texts: those of text ``i`` run from ``offsets[i]`` up to
    ``offsets[i + 1]``. Word ``w`` is ``content[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.content, self.text_bounds = ragged.from_binary(texts)
        # Pad the buffer so that an 8-byte read is safe at any offset.
        self._folded = np.frombuffer(
            self.content.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        self._inside = self._folded != _SPACE
        continues_word = np.zeros_like(self._inside)
        np.logical_and(self._inside[1:], self._inside[:-1], out=continues_word[1:])
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word)
        self.ends = np.flatnonzero(self._inside[:-1] & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.owners(self.offsets)

    @cached_property
    def values(self) -> pa.Array:
        """The words as byte strings."""
        offsets = ragged.lengths_to_offsets(self.ends - self.starts)
        return ragged.to_binary(self._folded[self._inside], offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=1)
        word_lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(word_lengths, 8)]
        )
        hashes = splitmix64(
            first_chunks + word_lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )

        long_word_indices = np.flatnonzero(word_lengths > 8)
        n_extra_chunks = (word_lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        chunk_offsets = 8 * ragged.concat_ranges(1, n_extra_chunks)
        extra_chunks = uint64_view[self.starts[word_indices] + chunk_offsets]
        extra_chunks &= _BYTE_PREFIX_MASKS[
            np.minimum(word_lengths[word_indices] - chunk_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            splitmix64(
                extra_chunks
                - chunk_offsets.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
            ),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start indices, lengths and per-text offsets of sliding windows of ``size`` words.

        A text with at least one but fewer than ``size`` words produces a single window.
        """
        window_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        lengths = np.repeat(np.minimum(self.counts, size), window_counts)
        return (
            ragged.concat_ranges(self.offsets[:-1], window_counts),
            lengths,
            ragged.lengths_to_offsets(window_counts),
        )

    def window_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each window, independent of the window's position."""
        prefix_sums, inverse_powers = self._rolling_sums
        return splitmix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def window_codes(
        self, start_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Dictionary-encode the windows, so that identical word sequences share a 0-based code."""
        word_codes = self.values.dictionary_encode().indices.to_numpy()
        code_matrix = np.empty(
            (len(start_indices), lengths.max(initial=1)), word_codes.dtype
        )
        for position in range(code_matrix.shape[1]):
            code_matrix[:, position] = np.where(
                position < lengths,
                word_codes.take(start_indices + position, mode="clip"),
                -1,
            )
        window_keys = ragged.to_binary(
            code_matrix.ravel(),
            np.arange(len(start_indices) + 1) * code_matrix.shape[1],
        )
        return window_keys.dictionary_encode().indices.to_numpy().astype(np.int64)

    @cached_property
    def _rolling_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self), _HASH_MULTIPLIER, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )
