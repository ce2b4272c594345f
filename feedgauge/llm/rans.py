"""A static range asymmetric numeral systems (rANS) entropy coder (Duda, 2013).

Symbols are interleaved round-robin across lanes, each with its own 63-bit state. The lanes run in
lockstep and share one stream of 32-bit words (Giesen, 2014), so each step is vectorized.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_STATE_LOWER_BOUND = 1 << 31
_SYMBOLS_PER_LANE = 512
_SPARE_BITS = 4


class FrequencyTable:
    """Symbol frequencies for rANS coding. They must be positive and sum to a power of two."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.int64)
        self._total = int(self.frequencies.sum())
        if (
            self._total.bit_count() != 1
            or self._total > _STATE_LOWER_BOUND
            or not frequencies.all()
        ):
            raise ValueError(
                "frequencies must be positive and add up to a power of two"
            )
        self._bits = self._total.bit_length() - 1
        self._first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts into a frequency table. Symbols with a zero count remain encodable."""
        total = 1 << (len(counts).bit_length() + _SPARE_BITS)
        probabilities = counts / max(counts.sum(), 1)
        frequencies = 1 + (probabilities * (total - len(counts))).astype(np.int64)
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the decoder's initial lane states and the word stream."""
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            state += (
                state // frequency * (self._total - frequency)
                + self._first_slots[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by ``encode``."""
        states = states.astype(np.int64)
        symbols = np.empty(count, "<u4")
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (self._total - 1)
            lane_symbols = self._symbol_of_slot[slot].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state >>= self._bits
            state *= self.frequencies[lane_symbols]
            state += slot - self._first_slots[lane_symbols]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return symbols

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        n_symbols = len(self.frequencies)
        return np.repeat(
            np.arange(n_symbols, dtype=np.min_scalar_type(n_symbols)), self.frequencies
        )
