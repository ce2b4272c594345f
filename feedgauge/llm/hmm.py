"""Forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized over sequences.

State probabilities are normalized to sum to 1 after each symbol. The product of the scaling factors
is the exact likelihood, and the scaling prevents underflow for sequences of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from feedgauge.llm import ragged

_BLOCK_SYMBOLS = 1 << 19


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``start[i]``, ``transitions[i, j]`` (i to j) and ``emissions[i, symbol]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        order, positions, step_offsets = _pack_time_major(
            offsets[:-1], np.diff(offsets)
        )
        scales = np.empty(len(positions))
        for step, _, scale in self._forward(symbols[positions], step_offsets):
            scales[step] = scale
        sequence_idx = order[ragged.concat_ranges(0, np.diff(step_offsets))]
        return np.bincount(sequence_idx, np.log10(scales), len(order))

    def expected_counts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        add_to: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the Baum-Welch expected start, transition and emission counts, one row per state.

        If ``add_to`` is given, counts are accumulated into it in place, avoiding a second array.
        """
        n_states, n_symbols = self.emissions.shape
        counts = (
            np.zeros((n_states, 1 + n_states + n_symbols)) if add_to is None else add_to
        )
        by_length = np.argsort(lengths)
        for block in ragged.cut(lengths[by_length], _BLOCK_SYMBOLS):
            _, positions, step_offsets = _pack_time_major(
                starts[by_length[block]], lengths[by_length[block]]
            )
            # Restrict to this block's symbols so work arrays do not grow with the vocabulary.
            unique_symbols, local_symbols = _reindex_symbols(
                symbols[positions], n_symbols
            )
            block_model = replace(
                self, emissions=self.emissions.take(unique_symbols, axis=1)
            )
            event_idx = np.append(
                np.arange(1 + n_states), 1 + n_states + unique_symbols
            )
            for total, block_counts in zip(
                counts, block_model._forward_backward(local_symbols, step_offsets)
            ):
                total[event_idx] += block_counts
        return counts

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Build the maximum-likelihood model from counts in the ``expected_counts`` layout."""
        start, *matrices = np.hsplit(counts, [1, 1 + len(counts)])
        return cls(
            start[:, 0] / start.sum(),
            *(matrix / matrix.sum(1, keepdims=True) for matrix in matrices),
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, filtered state probabilities and scaling factors."""
        predicted = self.start[:, None]
        transitions_t = self.transitions.T.copy()
        for low, high in pairwise(step_offsets.tolist()):
            joint = self.emissions.take(symbols[low:high], axis=1)
            joint *= predicted[:, : high - low]
            scale = np.add.reduce(joint)
            joint /= scale
            yield slice(low, high), joint, scale
            predicted = transitions_t @ joint

    def _forward_backward(
        self, symbols: np.ndarray, step_offsets: np.ndarray
    ) -> np.ndarray:
        n_states, n_symbols = self.emissions.shape
        posterior = np.empty((n_states, len(symbols)), self.emissions.dtype)
        transition_weights = np.zeros((n_states, n_states))
        # Scaled likelihood of the remaining symbols given each next state, per active sequence.
        backward_message = np.empty((n_states, 0), self.emissions.dtype)
        for step, alpha, scale in reversed(list(self._forward(symbols, step_offsets))):
            active = slice(backward_message.shape[1])
            beta = self.transitions @ backward_message
            transition_weights += alpha[:, active] @ backward_message.T
            alpha[:, active] *= beta
            posterior[:, step] = alpha
            backward_message = self.emissions.take(symbols[step], axis=1)
            backward_message /= scale
            backward_message[:, active] *= beta
        emission_counts = [
            np.bincount(symbols, weights, n_symbols) for weights in posterior
        ]
        start_counts = posterior[:, : step_offsets[1]].sum(axis=1, keepdims=True)
        return np.hstack(
            [start_counts, transition_weights * self.transitions, emission_counts]
        )


def _reindex_symbols(
    symbols: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct symbols and the index of each input symbol among them."""
    is_present = np.zeros(n_symbols, bool)
    is_present[symbols] = True
    unique_symbols = np.flatnonzero(is_present)
    index_map = np.empty(n_symbols, np.intp)
    index_map[unique_symbols] = np.arange(len(unique_symbols))
    return unique_symbols, index_map.take(symbols)


def _pack_time_major(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sequences in time-major order, with the longest sequence first in each time step.

    Returns the sequence order, the input position of each packed symbol, and the time step offsets.
    """
    order = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = ragged.lengths_to_offsets(n_active)
    return (
        order,
        starts[order][ragged.concat_ranges(0, n_active)] + ragged.owners(step_offsets),
        step_offsets,
    )
