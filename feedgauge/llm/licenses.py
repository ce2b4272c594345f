"""Detect licenses in documents, tolerating filled-in names and changed words.

All templates are compiled into one word-level suffix automaton, which is broadcast. A single pass
over a document gives the longest match ending at each word. Long matches that occur in the same
order in the document and a template are chained, and a chain that covers enough of its template is
reported as a span of that license. Words are runs of letters, digits and non-ASCII characters, with
A to Z lower-cased, so formatting and comment markers are ignored. No shuffle is needed.

* A null or empty text has no words and no spans. Texts are never truncated.
* Every occurrence of a phrase is a span. Overlapping chains are resolved by most matched words,
  then highest coverage, then template order.
* Rows are scanned independently, including duplicates and rows with a null ``doc_id``.
* An empty table returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedgauge.llm import ragged
from feedgauge.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from feedgauge.llm.suffix_automaton import SuffixAutomaton
from feedgauge.llm.tasks import make_arrow_udf, share, make_struct_array
from feedgauge.llm.words import ALPHANUMERIC_TRANSLATION, Words

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, template: int, label: string, "
    "coverage: double>>"
)


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches into license spans.

    Matches of at least ``min_match`` words are chained if they are at most ``max_gap`` words apart.
    A chain must cover at least ``min_coverage`` of its template.
    """

    min_match: int = 4
    max_gap: int = 40
    min_coverage: float = 0.7


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words`` and its license ``spans``, sorted by position.

    Each span has a zero-based ``first_word``, ``n_words``, the index of its ``template`` in
    ``templates``, that template's ``label``, and ``coverage`` (fraction of template words matched).
    """
    broadcast_index = share(docs.sparkSession, LicenseIndex(templates, config))
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC_TRANSLATION)
        return make_struct_array(
            n_words=words.counts,
            spans=pa.array(broadcast_index.value.spans(words), spans_type),
        )

    matches = make_arrow_udf(scan_batch, f"n_words bigint, spans {_SPANS_TYPE}")("text")
    return docs.select("doc_id", matches.alias("found")).select("doc_id", "found.*")


class _MatchChain(NamedTuple):
    """A chain of matches totalling ``matched`` words.

    It runs from ``start`` to ``end`` in the document and ends at ``template_end`` in the template.
    """

    matched: int
    start: int
    end: int
    template_end: int


class LicenseIndex:
    """Suffix automaton over license templates, with the template positions of each state."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], config: ChainingConfig
    ) -> None:
        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC_TRANSLATION,
        )
        encoded = words.values.dictionary_encode()
        sequences = [
            encoded.indices[start:stop].to_pylist()
            for start, stop in pairwise(words.offsets)
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [template.label for template in templates]
        self._sizes = words.counts.tolist()
        self._chaining = config

        self._phrases = defaultdict(list)
        self._ends = defaultdict(list)
        self._shortest = config.min_match
        for template_id, (template, sequence) in enumerate(zip(templates, sequences)):
            for state, end in self._automaton.matching_statistics(sequence):
                if not template.is_phrase:
                    for suffix in self._automaton.suffix_states(
                        state, config.min_match
                    ):
                        self._ends[suffix].append((template_id, end))
                elif end == len(sequence):
                    self._phrases[state].append(template_id)
                    self._shortest = min(self._shortest, end)

    def spans(self, words: Words) -> list[list[tuple]]:
        """Return the license spans of each text."""
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        phrase_spans = defaultdict(list)
        matches = defaultdict(lambda: defaultdict(list))
        for text_idx, start, stop in self._runs_of_known_words(tokens, words):
            statistics = [
                *self._automaton.matching_statistics(tokens[start:stop].tolist()),
                (0, 0),
            ]
            first_end = start - int(words.offsets[text_idx]) + 1
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise(statistics), first_end
            ):
                if length >= self._shortest:
                    phrase_spans[text_idx] += self._phrases_ending(state, length, end)
                if next_length <= length >= self._chaining.min_match:
                    self._note_matches(state, length, end, matches[text_idx])

        spans_by_text = [[] for _ in words.counts]
        for text_idx, spans in phrase_spans.items():
            spans_by_text[text_idx] = sorted(
                spans + self._covered_spans(matches[text_idx])
            )
        return spans_by_text

    def _runs_of_known_words(self, tokens: np.ndarray, words: Words) -> list[list[int]]:
        """Return ``[text_idx, start, stop]`` for each in-vocabulary run long enough to match.

        An out-of-vocabulary word resets the automaton, so shorter runs can be skipped.
        """
        is_known = np.append(tokens >= 0, False)
        continues_run = is_known & np.append(False, is_known[:-1])
        continues_run[words.offsets] = False
        starts = np.flatnonzero(is_known & ~continues_run)
        stops = np.flatnonzero(is_known[:-1] & ~continues_run[1:]) + 1
        runs = np.column_stack([ragged.owners(words.offsets)[starts], starts, stops])
        return runs[stops - starts >= self._shortest].tolist()

    def _phrases_ending(self, state: int, length: int, end: int) -> list[tuple]:
        return [
            (
                end - self._sizes[template_id],
                self._sizes[template_id],
                template_id,
                self._labels[template_id],
                1.0,
            )
            for suffix in self._automaton.suffix_states(state, self._shortest)
            for template_id in self._phrases.get(suffix, ())
            if self._sizes[template_id] <= length
        ]

    def _note_matches(
        self, state: int, length: int, end: int, matches: dict[int, list]
    ) -> None:
        """Record a maximal match at every template position where a long enough suffix ends."""
        max_lengths = {}
        for suffix in self._automaton.suffix_states(state, self._chaining.min_match):
            for position in self._ends.get(suffix, ()):
                max_lengths.setdefault(
                    position, min(length, self._automaton.longest[suffix])
                )
        for (template_id, template_end), match_length in max_lengths.items():
            matches[template_id].append(
                _MatchChain(match_length, end - match_length, end, template_end)
            )

    def _covered_spans(self, matches: dict[int, list[_MatchChain]]) -> list[tuple]:
        candidates = sorted(
            (-chain.matched, -coverage, template_id, chain.start, chain.end)
            for template_id, template_matches in matches.items()
            for chain in self._chains(template_matches)
            if (coverage := chain.matched / self._sizes[template_id])
            >= self._chaining.min_coverage
        )
        spans, covered_positions = [], set()
        for _, negated_coverage, template_id, start, end in candidates:
            if covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                spans.append(
                    (
                        start,
                        end - start,
                        template_id,
                        self._labels[template_id],
                        -negated_coverage,
                    )
                )
        return spans

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match, given one template's matches in order."""
        chains, max_gap = [], self._chaining.max_gap
        for match in matches:
            best = match
            for previous in reversed(chains):
                if match.start - previous.end > max_gap:
                    break
                template_advance = match.template_end - previous.template_end
                gain = min(match.matched, match.end - previous.end, template_advance)
                can_extend = gain > 0 and template_advance - match.matched <= max_gap
                if can_extend and previous.matched + gain > best.matched:
                    best = match._replace(
                        matched=previous.matched + gain, start=previous.start
                    )
            chains.append(best)
        return chains
