"""Split texts into chunks that a byte-level tokenizer can encode independently.

Only about a tenth of the words in a block of the corpus are distinct, so each task deduplicates a
block's chunks, encodes each one once and reassembles the documents' token ids from the results.

Texts are split only where it does not change the pre-tokenizer's output: before a space that
precedes a word, and before a full stop, comma or newline that follows a letter or digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm import ragged
from feedgauge.llm.tasks import split_batches, release_memory

BLOCK_BYTES = 24 << 20
CACHE_BYTES = 24 << 20

_SUB_BATCH_BYTES = 2 << 20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_WHITESPACE_LEAD = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class ChunkEncoder:
    """Encodes documents using ``encode_fn``, which maps distinct chunks to packed token ids.

    A block is flushed once its dictionary-encoded chunks reach ``block_bytes``. Each worker process
    caches up to ``memo_bytes`` of results from earlier blocks. Neither limit affects the token ids.
    """

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.Array],
        block_bytes: int = BLOCK_BYTES,
        memo_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode = encode_fn
        self._block_bytes = block_bytes
        self._memo_bytes = memo_bytes
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def __call__(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Encode the ``text`` column, yielding batches of ``doc_id`` values and packed token ids."""
        block, buffered_bytes = [], 0
        for sub_batch in split_batches(batches, "text", _SUB_BATCH_BYTES):
            dict_array, offsets = _dictionary_encode_chunks(sub_batch["text"])
            # Copy the document ids so that the source batch can be freed.
            block.append((pa.concat_arrays([sub_batch["doc_id"]]), dict_array, offsets))
            buffered_bytes += dict_array.nbytes + offsets.nbytes
            if buffered_bytes >= self._block_bytes:
                yield from self._encode_block(block)
                block, buffered_bytes = [], 0
        if block:
            yield from self._encode_block(block)
        release_memory()

    def _encode_block(self, block: list[tuple]) -> Iterator[tuple[pa.Array, pa.Array]]:
        encoded_chunks = self._recall_or_encode(_unify_dictionaries(block))
        while block:
            doc_ids, chunk_indices, offsets = block.pop(0)
            yield doc_ids, ragged.take_and_concat(
                encoded_chunks, chunk_indices, offsets
            )

    def _recall_or_encode(self, chunks: pa.Array) -> pa.Array:
        hit_positions = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        release_memory()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[hit_positions[hit_positions >= 0]] = np.flatnonzero(
            hit_positions >= 0
        )
        uncached_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_chunks)
        )
        packed_ids = pa.concat_arrays([self._known_ids, self._encode(uncached_chunks)])
        if (
            self._known.nbytes + uncached_chunks.nbytes + packed_ids.nbytes
            <= self._memo_bytes
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached_chunks]),
                packed_ids,
            )
        return packed_ids.take(cache_indices)


def cut_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of binary chunks and return it with each text's offset."""
    data, text_offsets = ragged.from_binary(texts)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[1:]
    pre_delimiter_positions = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(",")) | (next_bytes == ord("\n"))
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_positions[_IS_NON_WHITESPACE_LEAD[next_bytes[space_positions]]]
    ] = True
    is_boundary[
        pre_delimiter_positions[_IS_ALPHANUMERIC[data[pre_delimiter_positions]]] + 1
    ] = True
    # Clear any boundary at a text's last byte, where the lookahead crossed into the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return ragged.to_binary(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def iter_string_batches(chunks: pa.Array, batch_bytes: int) -> Iterator[list[str]]:
    """Yield chunks as Python strings, ``batch_bytes`` at a time. Invalid UTF-8 becomes U+FFFD."""
    for batch_slice in ragged.cut(ragged.row_sizes(chunks), batch_bytes):
        values = chunks[batch_slice].to_numpy(zero_copy_only=False)
        yield [value.decode(errors="replace") for value in values]


def _dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    chunks, offsets = cut_into_chunks(texts)
    return chunks.dictionary_encode(), offsets


def _unify_dictionaries(block: list[tuple]) -> pa.Array:
    """Return a block's distinct chunks, replacing each sub-batch's chunks with indices in place."""
    release_memory()
    unified = pa.concat_arrays(
        [dict_array.dictionary for _, dict_array, _ in block]
    ).dictionary_encode()
    start = 0
    for i, (doc_ids, dict_array, offsets) in enumerate(block):
        block[i] = doc_ids, unified.indices[start:].take(dict_array.indices), offsets
        start += len(dict_array.dictionary)
    release_memory()
    return unified.dictionary
