"""Byte-level BPE encoding and decoding with vectorized merges.

Instead of encoding one word at a time, each task concatenates the distinct words in its block of
the corpus and applies the vocabulary's merges to all of them in rank order. An inverted index maps
each token pair to its positions, so a merge visits only those positions and their two neighbours.
No shuffle is needed, and the token ids match tiktoken's output without special tokens.

* Null or empty text encodes to no ids, and null or empty ids decode to empty bytes.
* Texts and words are never truncated. When identical pairs overlap, the leftmost is merged.
* Rows are encoded independently, so duplicates and a null ``doc_id`` need no special handling.
* Empty input returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from feedgauge.llm import ragged
from feedgauge.llm.chunks import ChunkEncoder, iter_string_batches
from feedgauge.llm.pieces import pretokenize
from feedgauge.llm.tasks import make_arrow_udf, release_memory, share

_NO_PAIR = -1
_SPLIT_BYTES = 1 << 12
_MERGE_BATCH_BYTES = 3 << 20
_INDEX_BATCH_SIZE = 1 << 17


class BytePairCodec:
    """BPE encoder and decoder that broadcasts its vocabulary once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._encoder = share(spark, ChunkEncoder(vocabulary.encode))
        self._tokens = share(spark, vocabulary.tokens)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and the token ``ids`` of each document."""
        encoder = self._encoder

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, packed_ids in encoder.value(batches):
                ids = ragged.to_lists(*ragged.from_binary(packed_ids, np.int32))
                yield pa.record_batch({"doc_id": doc_ids, "ids": ids})

        text_df = docs.select(docs["doc_id"].cast("bigint"), "text")
        return text_df.mapInArrow(encode_partition, "doc_id bigint, ids array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Out-of-vocabulary ids raise an error."""
        tokens = self._tokens

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return ragged.take_and_concat(tokens.value, *ragged.from_lists(id_lists))

        return make_arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each document, returning ``doc_id``, ``packed_ids`` and ``decoded``.

        The ids are packed as little-endian 32-bit integers. Both steps run in one Python worker,
        which uses half the memory of chaining ``encode`` and ``decode``.
        """
        encoder, tokens = self._encoder, self._tokens

        def round_trip_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, packed_ids in encoder.value(batches):
                ids, offsets = ragged.from_binary(packed_ids, np.int32)
                packed_ids = ragged.to_binary(
                    ids.astype("<i4", copy=False), offsets
                ).cast(pa.binary())
                decoded = ragged.take_and_concat(tokens.value, ids, offsets).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "packed_ids": packed_ids, "decoded": decoded}
                )

        text_df = docs.select(docs["doc_id"].cast("bigint"), "text")
        return text_df.mapInArrow(
            round_trip_partition, "doc_id bigint, packed_ids binary, decoded binary"
        )


class Vocabulary:
    """BPE tokens in rank order, including all 256 single bytes. A token's id is its rank."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        # Rank files do not list merges: any two tokens merge if their concatenation is a token.
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._merged = np.append(merged, _NO_PAIR).astype(np.int32)
        self.byte_pairs = self.merged(self.byte_ids[:, None], self.byte_ids[None, :])
        # Flags tokens that, once created, can enable a merge with a lower rank than their own.
        self.opens_earlier = np.zeros(len(tokens), bool)
        self.opens_earlier[
            np.concatenate([left[merged < left], right[merged < right]])
        ] = True

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or -1 if the pair cannot merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_PAIR
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids packed as 32-bit integers."""
        words, offsets = _dictionary_encode_words(texts)
        # Merging runs in NumPy, which cannot reuse the memory Arrow retains from its hash tables.
        release_memory()
        return ragged.take_and_concat(
            self._spell(words.dictionary), words.indices, offsets
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        """Encode words to packed token ids.

        A word in the vocabulary maps directly to its id, even if no merge sequence produces it.
        """
        batch_slices = ragged.cut(ragged.row_sizes(words), _MERGE_BATCH_BYTES)
        merged_batches = [
            _BpeMerger(self, words[batch_slice]).run() for batch_slice in batch_slices
        ]
        vocab_ids = pc.index_in(words, self.tokens)
        single_token_ids = ragged.to_binary(
            vocab_ids.fill_null(0).to_numpy(), np.arange(len(words) + 1)
        )
        merged_ids = pa.chunked_array(
            merged_batches, pa.large_binary()
        ).combine_chunks()
        return pc.if_else(vocab_ids.is_valid(), single_token_ids, merged_ids)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_arrays, word_counts = [], []
    for text_batch in iter_string_batches(texts, _SPLIT_BYTES):
        words_per_text = pretokenize(text_batch)
        word_counts += map(len, words_per_text)
        word_arrays.append(
            pa.array(list(chain.from_iterable(words_per_text)), pa.large_binary())
        )
    words = pa.chunked_array(word_arrays, pa.large_binary()).combine_chunks()
    return words.dictionary_encode(), ragged.lengths_to_offsets(word_counts)


class _BpeMerger:
    """Applies BPE merges to concatenated words held in a linked list, initially one token per byte."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self._bounds = ragged.from_binary(words)
        self._vocabulary = vocabulary
        self._token = vocabulary.byte_ids[data]
        self._next = np.arange(1, len(data) + 1, dtype=np.int32)
        self._previous = np.arange(-1, len(data), dtype=np.int32)
        self._begins_word = np.zeros(len(data) + 1, bool)
        self._begins_word[self._bounds] = True
        # Merge rank of the pair formed by the token at each position and the next token.
        self._rank = np.full(len(data), _NO_PAIR, np.int32)
        # Inverted index from rank to positions. Stale entries are filtered out using ``_rank``.
        self._places: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

        # Index in batches: sorting all pairs at once needs more memory than list and index combined.
        for start in range(0, len(data), _INDEX_BATCH_SIZE):
            positions = start + np.flatnonzero(
                ~self._begins_word[start + 1 :][:_INDEX_BATCH_SIZE]
            )
            self._post(
                positions, vocabulary.byte_pairs[data[positions], data[positions + 1]]
            )

    def run(self) -> pa.Array:
        """Apply all merges and return the packed token ids of each word."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._places.pop(rank), dtype=np.intp)
            positions = np.sort(positions[self._rank[positions] == rank])
            if len(positions):
                self._merge(self._mergeable_now(positions, rank), rank)
        remaining_positions = np.flatnonzero(self._token >= 0)
        return ragged.to_binary(
            self._token[remaining_positions],
            np.searchsorted(remaining_positions, self._bounds),
        )

    def _mergeable_now(self, positions: np.ndarray, rank: int) -> np.ndarray:
        if self._vocabulary.opens_earlier[rank] and self._would_open_earlier(
            positions, rank
        ):
            # A word's first merge may enable a lower-rank merge, so requeue its other positions.
            is_first = (
                np.diff(np.searchsorted(self._bounds, positions, "right"), prepend=0)
                > 0
            )
            self._post(positions[~is_first], self._rank[positions[~is_first]])
            return positions[is_first]
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _would_open_earlier(self, positions: np.ndarray, rank: int) -> bool:
        next_positions = self._next[self._next[positions]]
        new_token = np.array([rank])
        left = np.append(
            self._token[self._previous[positions[~self._begins_word[positions]]]], rank
        )
        right = self._token[next_positions[~self._begins_word[next_positions]]]
        candidate_ranks = np.append(
            self._vocabulary.merged(left, new_token),
            self._vocabulary.merged(new_token, right),
        )
        return bool(((candidate_ranks != _NO_PAIR) & (candidate_ranks < rank)).any())

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._token[positions], self._token[right_positions] = rank, -1
        self._rank[positions] = self._rank[right_positions] = _NO_PAIR
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )

        prev_positions = self._previous[positions]
        has_prev = ~self._begins_word[positions]
        has_prev[1:] &= prev_positions[1:] != positions[:-1]
        affected_positions = np.concatenate(
            [prev_positions[has_prev], positions[~self._begins_word[next_positions]]]
        )
        pairs = (
            self._token[affected_positions],
            self._token[self._next[affected_positions]],
        )
        self._post(affected_positions, self._vocabulary.merged(*pairs))

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank[positions] = ranks
        is_mergeable = ranks != _NO_PAIR
        entries = np.sort(
            ranks[is_mergeable].astype(np.int64) << 32 | positions[is_mergeable]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._due, rank)
            self._places[rank].append(positions[start:stop])
