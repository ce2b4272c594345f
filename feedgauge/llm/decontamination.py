"""Detect and remove benchmark contamination in training documents.

The word n-grams of the benchmark items are broadcast as a hash set. Each task hashes the n-grams of
its documents, looks them up, and verifies every match word by word, so hash collisions cause no
false positives. The corpus is never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. An n-gram is
``window`` consecutive words of an item; a shorter item forms a single n-gram.

* A null or empty document or item has no words. Texts are never truncated.
* Document rows are processed independently, including duplicates and rows with a null ``doc_id``.
* Duplicate items count once. An item with a null id still matches but is omitted from ``item_ids``.
* An empty benchmark matches nothing, and an empty corpus returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from feedgauge.llm import ragged
from feedgauge.llm.tasks import make_arrow_udf, share, make_struct_array
from feedgauge.llm.words import ALPHANUMERIC_TRANSLATION, Words
from feedgauge.runtime import materialize_table

WINDOW = 10
SHARD_BYTES = 16 << 20

_BYTES_PER_ITEM = 32
_SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint>>"
_MATCHES_SCHEMA = f"n_words bigint, n_hit bigint, items array<string>, spans {_SPANS_TYPE}, rest string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report each document's overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching n-gram), the sorted
    ``item_ids`` of those n-grams as strings, and the ``spans`` of matched words. A benchmark larger
    than ``shard_bytes`` is broadcast in shards, with one pass over the corpus per shard.
    """
    return _scan(docs.select("doc_id", "text"), benchmark, window, shard_bytes).select(
        "row.doc_id", "found.n_words", "found.n_hit", "item_ids", "found.spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram."""
    scanned_df = _scan(docs, benchmark, window, shard_bytes)
    return scanned_df.filter(col("found.n_hit") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return all documents, with each matched span (first to last word) removed from ``text``.

    Other columns and texts without matches are unchanged. The words on either side of a removed
    span become adjacent and are not rescanned.
    """
    clean_text = coalesce("found.rest", "row.text")
    scanned_df = _scan(docs, benchmark, window, shard_bytes)
    return scanned_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


class NgramIndex:
    """Hash index that maps each distinct benchmark n-gram to the items containing it."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = Words(texts, ALPHANUMERIC_TRANSLATION)
        starts, lengths, offsets = words.windows(window)
        codes = words.window_codes(starts, lengths)
        _, unique_idx, counts = np.unique(codes, return_index=True, return_counts=True)
        item_idx = ragged.owners(offsets)[np.argsort(codes, kind="stable")].astype(
            np.int32
        )
        hashes = words.window_hashes(starts[unique_idx], lengths[unique_idx])
        order = np.argsort(hashes)

        self._item_ids = item_ids
        self._words = words.values
        self._hashes = hashes[order]
        self._firsts = starts[unique_idx[order]].astype(np.int32)
        self._lengths = lengths[unique_idx[order]].astype(np.int32)
        self._items = ragged.to_lists(item_idx, ragged.lengths_to_offsets(counts)).take(
            order
        )
        self._distinct_lengths = np.unique(lengths).tolist()
        # This hash-prefix filter rejects most document n-grams before the binary search.
        self._shift = 64 - (len(hashes).bit_length() + 3)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the start and length of each n-gram match, and the matched item ids per text."""
        matches = [self._search(words, length) for length in self._distinct_lengths]
        starts, ngram_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *matches], axis=1
        )

        text_idx, matched_ngrams = np.unique([words.owners[starts], ngram_idx], axis=1)
        item_idx, offsets = ragged.from_lists(self._items.take(matched_ngrams))
        text_idx, item_idx = np.unique(
            [text_idx[ragged.owners(offsets)], item_idx], axis=1
        )
        item_offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
        return (
            starts,
            self._lengths[ngram_idx],
            ragged.to_lists(self._item_ids.take(item_idx), item_offsets),
        )

    def _search(self, words: Words, length: int) -> np.ndarray:
        starts = ragged.concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - length + 1, 0)
        )
        hashes = words.window_hashes(starts, length)
        is_candidate = self._occupied[(hashes >> self._shift).view(np.int64)]
        starts, hashes = starts[is_candidate], hashes[is_candidate]
        low, high = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        hits = np.stack(
            [np.repeat(starts, high - low), ragged.concat_ranges(low, high - low)]
        )

        hits = hits[:, self._lengths[hits[1]] == length]
        for position in range(length if hits.size else 0):
            expected = self._words.take(self._firsts[hits[1]] + position)
            is_equal = pc.equal(words.values.take(hits[0] + position), expected)
            hits = hits[:, is_equal.to_numpy(zero_copy_only=False)]
        return hits


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each ``row`` with its matches (``found``) and ``item_ids``, merged across shards."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    scanned_df = docs.select(struct("*").alias("row"))
    spans = array().cast(_SPANS_TYPE)
    item_ids = array().cast("array<string>")
    for shard_id, shard in enumerate(
        _iter_benchmark_shards(benchmark, window, shard_bytes)
    ):
        if shard_id:
            scanned_df = materialize_table(scanned_df)
            spans = col("found.spans")
            item_ids = col("item_ids")
        matches = _match_shard(docs.sparkSession, shard, col("row.text"), spans)
        merged_item_ids = sort_array(
            array_union("item_ids", array_compact("found.items"))
        )
        scanned_df = scanned_df.select(
            "row", matches.alias("found"), item_ids.alias("item_ids")
        )
        scanned_df = scanned_df.withColumn("item_ids", merged_item_ids)
    return scanned_df


def _iter_benchmark_shards(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[NgramIndex]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    n_shards = total_bytes // shard_bytes + 1
    for shard_id in range(n_shards):
        shard = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard_id
        ).toArrow()
        yield NgramIndex(*(column.combine_chunks() for column in shard.columns), window)


def _match_shard(
    spark: SparkSession, shard: NgramIndex, text: Column, prior_spans: Column
) -> Column:
    broadcast_index = share(spark, shard)

    def match_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC_TRANSLATION)
        starts, lengths, item_ids = broadcast_index.value.occurrences(words)
        hit_mask = np.zeros(len(words), bool)
        hit_mask[ragged.concat_ranges(starts, lengths)] = True
        starts, lengths = (
            field.to_numpy() for field in batch_spans.flatten().flatten()
        )
        starts = starts + np.repeat(words.offsets[:-1], ragged.row_sizes(batch_spans))
        hit_mask[ragged.concat_ranges(starts, lengths)] = True

        n_hit = ragged.row_sums(hit_mask, words.offsets)
        spans, clean_texts = _extract_spans_and_clean_text(words, hit_mask)
        return make_struct_array(
            n_words=words.counts,
            n_hit=n_hit,
            items=item_ids,
            spans=spans,
            rest=clean_texts,
        )

    return make_arrow_udf(match_batch, _MATCHES_SCHEMA)(text, prior_spans)


def _extract_spans_and_clean_text(
    words: Words, hit_mask: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's matched spans and the text with them removed (null if none matched)."""
    continues_span = np.concatenate([[False], hit_mask]) & np.concatenate(
        [hit_mask, [False]]
    )
    continues_span[words.offsets] = False
    first_words = np.flatnonzero(hit_mask & ~continues_span[:-1])
    last_words = np.flatnonzero(hit_mask & ~continues_span[1:])
    span_offsets = np.searchsorted(first_words, words.offsets)
    text_idx = ragged.owners(span_offsets)
    spans = make_struct_array(
        first_word=first_words - words.offsets[text_idx],
        n_words=last_words - first_words + 1,
    )

    clean_texts = [None] * len(words.counts)
    for i in np.unique(text_idx):
        span_slice = slice(span_offsets[i], span_offsets[i + 1])
        starts = [words.text_bounds[i], *words.ends[last_words[span_slice]]]
        ends = [*words.starts[first_words[span_slice]], words.text_bounds[i + 1]]
        clean_bytes = b"".join(
            words.content[start:end] for start, end in zip(starts, ends)
        )
        clean_texts[i] = clean_bytes.decode(errors="replace")
    return ragged.to_lists(spans, span_offsets), pa.array(clean_texts, pa.string())
