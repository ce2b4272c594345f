"""A generalized suffix automaton over token sequences (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every substring of the given token sequences, using linear space.

    Each state represents the substrings that share a set of end positions. ``longest[state]`` is
    the length of the longest one. ``link[state]`` is the suffix link, which points to the state of
    the longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions, state, length = self.moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Follow suffix links from ``state``, yielding states for suffixes of ``min_length`` or more."""
        while state and self.longest[state] >= min_length:
            yield state
            state = self.link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._state_after(last, token)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._state_after(last, token)
        return new_state

    def _state_after(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
