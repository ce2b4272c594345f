"""Two disjoint feature views of a document: text content and page metadata.

Both are stored compactly; ``to_feature_matrices`` expands them into rows of one byte per feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    ifnull,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
)

from feedgauge.llm import ragged
from feedgauge.llm.words import WHITESPACE_TRANSLATION, Words

VIEWS = ("content", "metadata")
QUANTIZATION_LEVELS = 255

_WORD_BUCKETS = 256
_METADATA_BUCKETS = 512
_CONTENT_WIDTH = 256 + _WORD_BUCKETS + 2


def content_view(texts: pa.Array) -> pa.Array:
    """Encode the frequencies of byte values, word hash buckets and repeats, one byte per feature."""
    words = Words(texts, WHITESPACE_TRANSLATION)
    buckets = (words.hashes % _WORD_BUCKETS).view(np.int64)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    starts, lengths, offsets = words.windows(3)
    row_bits = len(texts).bit_length()
    trigram_keys = words.window_hashes(starts, lengths).view(
        np.int64
    ) << row_bits | ragged.owners(offsets)
    trigram_keys.sort()
    repeated_trigram_rows = trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] & (
        (1 << row_bits) - 1
    )

    byte_counts = _compute_row_histograms(words.content, words.text_bounds, 256)
    word_counts = np.column_stack(
        [
            _compute_row_histograms(buckets, words.offsets, _WORD_BUCKETS),
            np.bincount(words.owners[1:][is_adjacent_repeat], minlength=len(texts)),
            np.bincount(repeated_trigram_rows, minlength=len(texts)),
        ]
    )
    totals = np.maximum([np.diff(words.text_bounds), words.counts], 1)[:, :, None]
    # The square root gives the finest quantization steps to rare features, the most informative.
    scaled = (
        np.sqrt(np.hstack([byte_counts / totals[0], word_counts / totals[1]]))
        * QUANTIZATION_LEVELS
    )
    packed = scaled.round().astype(np.uint8).ravel()
    return ragged.to_binary(packed, np.arange(len(texts) + 1) * _CONTENT_WIDTH)


def build_metadata_view() -> Column:
    """Build hashed features from a page's ``source``, ``lang``, ``n_chars`` and text layout."""
    text = ifnull("text", lit(""))
    n_bytes = octet_length(text)
    n_lines, n_spaces = (
        n_bytes - octet_length(replace(text, lit(delimiter))) + 1 for delimiter in "\n "
    )
    features = {
        "source": col("source"),
        "language": col("lang"),
        "length": floor(log2("n_chars")),
        "lines": floor(log2(n_lines)),
        "bytes per line": floor(2 * log2(n_bytes / n_lines)),
        "bytes per space": floor(8 * log2(n_bytes / n_spaces)),
    }
    hashes = (F.hash(lit(name), feature) for name, feature in features.items())
    return array(*(pmod(feature_hash, _METADATA_BUCKETS) for feature_hash in hashes))


def to_feature_matrices(
    content: pa.Array, metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decode stored views into content (0 to ``QUANTIZATION_LEVELS``) and 0/1 metadata matrices."""
    buckets, offsets = ragged.from_lists(metadata)
    indicators = np.zeros((len(metadata), _METADATA_BUCKETS), np.uint8)
    indicators[ragged.owners(offsets), buckets] = 1
    return ragged.from_binary(content)[0].reshape(-1, _CONTENT_WIDTH), indicators


def _compute_row_histograms(
    values: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(offsets) - 1) * bins, np.diff(offsets))
    flat_indices += values
    return np.bincount(flat_indices, minlength=(len(offsets) - 1) * bins).reshape(
        -1, bins
    )
