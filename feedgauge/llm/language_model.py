"""Score texts with a hidden Markov language model trained on the corpus.

Texts are tokenized on ASCII whitespace, with A to Z lower-cased and one end token appended. Every
word of up to 64 bytes that occurs at least ``min_symbol_count`` times gets its own symbol, so the
model grows with the corpus. All other words map to a shared "rare" symbol and are weighted within
it by smoothed frequency, so the model assigns a probability to every text.

Each Baum-Welch iteration is one pass over the training texts: tasks compute expected counts and
Spark sums them. The vocabulary remains a distributed table. Its most frequent words, including all
symbols, are broadcast with the model, and the rest are looked up with a join.

* A null or empty text consists of just the end token.
* Scoring treats a text of any length as one sequence. Training also uses every token, but starts a
  new sequence every ``sequence_tokens`` tokens to bound the memory of the backward pass.
* Rows are counted and scored independently, including duplicates and rows with a null ``doc_id``.
* Frequency ties are broken by byte order when selecting symbols.
* A model trained on no texts scores every text as 0. An empty table returns no rows.
* Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from feedgauge.llm import ragged
from feedgauge.llm.hmm import HiddenMarkovModel
from feedgauge.llm.tasks import (
    make_arrow_udf,
    batches_of,
    split_batches,
    release_memory,
    share,
    make_struct_array,
)
from feedgauge.llm.words import WHITESPACE_TRANSLATION, Words
from feedgauge.runtime import materialize_table

_END, _RARE, _FIRST_WORD = 0, 1, 2
_MAX_BROADCAST_WORD_LENGTH = 64
_TEXT_BYTES = 4 << 20
# Just under 2 * _TEXT_BYTES, so splitting a batch rarely leaves a tiny third chunk.
_BATCH_BYTES = 8_000_000
_TALLIED_WORDS = 1 << 20
_TOKENS_PER_TASK = 1 << 25
_EVENTS_PER_ROW = 256
_EVENTS_PER_BATCH = 64 * _EVENTS_PER_ROW
_PSEUDO_COUNT = 0.1
_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. The number of symbols is capped only if ``symbol_words`` is set.

    Non-symbol words are added to the broadcast up to ``listed_words``; this does not affect scores.
    """

    states: int = 8
    rounds: int = 5
    symbol_words: int | None = None
    min_symbol_count: int = 3
    smoothing: float = 0.1
    sequence_tokens: int = 1024
    listed_words: int = 250_000
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of each training ``word``, the top words by frequency, and corpus totals."""

    counts: DataFrame
    listed_words: pa.Array
    listed_counts: np.ndarray
    n_symbol_words: int
    n_texts: int
    n_words: int
    n_distinct: int

    @classmethod
    def of(cls, docs: DataFrame, config: TrainingConfig) -> Vocabulary:
        """Build the vocabulary by counting every word in ``docs``."""
        partial_counts_df = docs.select("text").mapInArrow(
            _count_words, "word binary, count bigint"
        )
        counts_df = _materialize_in_small_batches(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        symbol_count = count_if(
            _is_short_word() & (col("count") >= config.min_symbol_count)
        )
        n_distinct, n_words, n_symbols = counts_df.agg(
            count("*"), F.sum("count"), symbol_count
        ).first()
        if config.symbol_words is not None:
            n_symbols = min(n_symbols, config.symbol_words)
        top_words = _get_top_words(counts_df, max(config.listed_words, n_symbols))
        words, frequencies = (column.combine_chunks() for column in top_words.columns)
        frequencies = frequencies.to_numpy()
        words = words.cast(pa.large_binary())
        return cls(
            counts_df,
            words,
            frequencies,
            n_symbols,
            docs.count(),
            n_words or 0,
            n_distinct,
        )

    @property
    def symbol_counts(self) -> np.ndarray:
        """The number of occurrences of each symbol in the training texts."""
        word_counts = self.listed_counts[: self.n_symbol_words]
        return np.concatenate(
            [[self.n_texts, self.n_words - word_counts.sum()], word_counts]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model."""

    vocabulary: Vocabulary
    hmm: HiddenMarkovModel
    smoothing: float

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Train a model on the ``text`` column of ``docs``."""
        vocabulary = Vocabulary.of(docs, config)
        symbol_words = pa.concat_arrays(
            [vocabulary.listed_words[: vocabulary.n_symbol_words]]
        )
        symbol_dtype = np.min_scalar_type(len(symbol_words) + _FIRST_WORD)
        broadcast_words = share(docs.sparkSession, symbol_words)

        def encode_batch(texts: pa.Array) -> pa.Array:
            words = Words(texts, WHITESPACE_TRANSLATION)
            top_words = broadcast_words.value
            symbols, offsets = _encode_symbols(
                words, _lookup_word_ranks(words, top_words), len(top_words)
            )
            return ragged.to_binary(symbols.astype(symbol_dtype), offsets)

        symbols_col = make_arrow_udf(encode_batch, "binary", _TEXT_BYTES)("text").alias(
            "symbols"
        )
        # Each task emits counts for every symbol it sees, so use a few large partitions.
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, (vocabulary.n_words + vocabulary.n_texts) // _TOKENS_PER_TASK
        )
        sequences_df = _materialize_in_small_batches(docs.select(symbols_col)).coalesce(
            n_partitions
        )
        broadcast_words.destroy()
        counts = _initialize_counts(vocabulary.symbol_counts, symbol_words, config)
        for _ in range(config.rounds):
            _run_baum_welch_step(
                counts, sequences_df, symbol_dtype, config.sequence_tokens
            )
        return cls(vocabulary, HiddenMarkovModel.from_counts(counts), config.smoothing)

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.vocabulary.n_words + self.vocabulary.n_texts

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two scores.

        ``score`` is the text's log10 probability under the HMM, and ``unigram_score`` is its log10
        probability under a smoothed unigram model. Both map all unseen words to one extra token.
        """
        vocabulary = self.vocabulary
        smoothing = self.smoothing
        is_trained = vocabulary.n_texts > 0
        scanned_df = self._scan(docs)
        unlisted_stats_df = (
            scanned_df.select("row", explode("unlisted").alias("word"))
            .join(vocabulary.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") / smoothing + 1)).alias("found_gain"),
            )
        )
        # A token seen c times is c / smoothing + 1 times as likely as an unseen token.
        unseen_log_prob = -math.log10(
            self.train_tokens / smoothing + vocabulary.n_distinct + is_trained + 1
        )
        n_rare_words = vocabulary.n_distinct - vocabulary.n_symbol_words
        unseen_log_prob_given_rare = -math.log10(
            vocabulary.symbol_counts[_RARE] / smoothing + n_rare_words + 1
        )

        unlisted_gain = coalesce("found_gain", lit(0.0))
        total_gain = (
            col("gain") + unlisted_gain + math.log10(vocabulary.n_texts / smoothing + 1)
        )
        rare_log_prob = (
            col("n_rare") * unseen_log_prob_given_rare
            + col("rare_gain")
            + unlisted_gain
        )
        return scanned_df.join(unlisted_stats_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + coalesce("n_found", lit(0)) + int(is_trained)).alias(
                "n_known"
            ),
            (col("n_tokens") * unseen_log_prob + total_gain).alias("unigram_score"),
            (col("likelihood") + rare_log_prob if is_trained else lit(0.0)).alias(
                "score"
            ),
        )

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Run the forward algorithm and sum the score contributions of the broadcast words."""
        vocabulary = self.vocabulary
        n_symbol_words = self.vocabulary.n_symbol_words
        listed_gains = np.log10(
            np.append(vocabulary.listed_counts, 0) / self.smoothing + 1
        )
        broadcast_model = share(
            docs.sparkSession, (self.hmm, vocabulary.listed_words, listed_gains)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            hmm, top_words, gains = broadcast_model.value
            words = Words(texts, WHITESPACE_TRANSLATION)
            ranks = _lookup_word_ranks(words, top_words)
            gain = gains[ranks]
            is_rare = ranks >= n_symbol_words
            is_unlisted = ranks == len(top_words)
            n_unlisted = ragged.row_sums(is_unlisted, words.offsets)
            return make_struct_array(
                n_tokens=words.counts + 1,
                n_listed=words.counts - n_unlisted,
                n_rare=ragged.row_sums(is_rare, words.offsets),
                gain=ragged.row_sums(gain, words.offsets),
                rare_gain=ragged.row_sums(gain * is_rare, words.offsets),
                likelihood=hmm.log10_likelihoods(
                    *_encode_symbols(words, ranks, n_symbol_words)
                ),
                unlisted=ragged.to_lists(
                    words.values.filter(is_unlisted),
                    ragged.lengths_to_offsets(n_unlisted),
                ),
            )

        schema = (
            "n_tokens bigint, n_listed bigint, n_rare bigint, gain double, rare_gain double, "
            "likelihood double, unlisted array<binary>"
        )
        partial_scores_df = docs.select(
            "doc_id",
            make_arrow_udf(score_batch, schema, _TEXT_BYTES)("text").alias("found"),
        )
        scanned_df = _materialize_in_small_batches(
            partial_scores_df.select(
                "doc_id", "found.*", monotonically_increasing_id().alias("row")
            )
        )
        broadcast_model.destroy()
        return scanned_df


def _materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table, processing its texts in small Arrow batches."""
    with batches_of(df.sparkSession, _BATCH_BYTES):
        return materialize_table(df)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Array]) -> pa.Table:
        table = pa.table(pa.chunked_array(partial_counts).flatten(), ["word", "n"])
        by_word = table.group_by("word", use_threads=False)
        return by_word.aggregate([("n", "sum")]).rename_columns({"n_sum": "count"})

    buffered_counts = []
    for chunk in split_batches(batches, "text", _TEXT_BYTES):
        if sum(map(len, buffered_counts)) >= _TALLIED_WORDS:
            yield from merge_counts(buffered_counts).to_batches()
            buffered_counts.clear()
        buffered_counts.append(
            Words(chunk["text"], WHITESPACE_TRANSLATION).values.value_counts()
        )
    if buffered_counts:
        yield from merge_counts(buffered_counts).to_batches()
        buffered_counts.clear()
    release_memory()


def _is_short_word() -> Column:
    return length("word") <= _MAX_BROADCAST_WORD_LENGTH


def _get_top_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the top words by frequency, sorting only those at or above the cutoff count."""
    short_words_df = counts_df.filter(_is_short_word())
    histogram_df = (
        short_words_df.groupBy("count")
        .agg(count("*"))
        .orderBy(desc("count"))
        .limit(limit)
    )
    frequencies, n_words = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    min_count = frequencies[np.cumsum(n_words) >= limit].max(initial=0)
    top_words_df = short_words_df.filter(col("count") >= int(min_count))
    if n_words[frequencies >= min_count].sum() > limit:
        top_words_df = top_words_df.orderBy(desc("count"), "word").limit(limit)
    return top_words_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _lookup_word_ranks(words: Words, top_words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``top_words``, or ``len(top_words)`` if it is absent."""
    # Build the hash table from the batch's distinct words, far fewer than in a large vocabulary.
    encoded = words.values.dictionary_encode()
    dictionary_idx = pc.index_in(top_words, encoded.dictionary)
    ranks = np.full(len(encoded.dictionary), len(top_words))
    ranks[dictionary_idx.drop_null().to_numpy()] = np.flatnonzero(
        dictionary_idx.is_valid()
    )
    return ranks[encoded.indices.to_numpy()]


def _encode_symbols(
    words: Words, ranks: np.ndarray, n_symbol_words: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.where(ranks < n_symbol_words, ranks + _FIRST_WORD, _RARE)
    return np.insert(symbols, words.offsets[1:], _END), ragged.lengths_to_offsets(
        words.counts + 1
    )


def _initialize_counts(
    symbol_counts: np.ndarray, words: pa.Array, config: TrainingConfig
) -> np.ndarray:
    """Return initial counts that favour self-transitions and weight suffixes randomly per state.

    Suffixes correlate with language and part of speech, so states diverge within a few iterations.
    """
    content, offsets = ragged.from_binary(words)
    penultimate_bytes = np.where(
        np.diff(offsets) > 1, content[np.maximum(offsets[1:] - 2, 0)], 0
    )
    suffixes = np.append(
        [0, 0], penultimate_bytes.astype(np.intp) << 8 | content[offsets[1:] - 1]
    )
    suffix_weights = np.random.default_rng(config.seed).lognormal(
        size=(config.states, 1 << 16)
    )
    transitions = (
        _SELF_TRANSITION_PROB * np.eye(config.states)
        + (1 - _SELF_TRANSITION_PROB) / config.states
    )
    emissions = (symbol_counts + _PSEUDO_COUNT) * suffix_weights[:, suffixes]
    return np.hstack([np.ones((config.states, 1)), transitions, emissions])


def _run_baum_welch_step(
    counts: np.ndarray, sequences_df: DataFrame, symbol_dtype: np.dtype, max_length: int
) -> None:
    """Fit a model to ``counts``, then overwrite them in place with its expected counts."""
    broadcast_model = share(
        sequences_df.sparkSession,
        HiddenMarkovModel.from_counts(counts.astype(np.float32)),
    )
    shape = counts.shape
    state_cols = [f"state_{i}" for i in range(len(counts))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(shape)
        for batch in batches:
            symbols, offsets = ragged.from_binary(batch["symbols"], symbol_dtype)
            n_chunks = -(-np.diff(offsets) // max_length)
            starts = np.repeat(
                offsets[:-1], n_chunks
            ) + max_length * ragged.concat_ranges(0, n_chunks)
            lengths = np.diff(starts, append=offsets[-1])
            broadcast_model.value.expected_counts(
                symbols, starts, lengths, add_to=partition_counts
            )
        yield from _pack_event_counts(partition_counts, state_cols)
        release_memory()

    schema = ", ".join(
        ["block bigint, event array<int>", *(f"{s} array<float>" for s in state_cols)]
    )
    totals_df = (
        sequences_df.mapInArrow(count_partition, schema)
        .repartition("block")
        .select("block", inline(arrays_zip("event", *state_cols)))
        .groupBy("block", "event")
        .sum(*state_cols)
        .drop("block")
    )
    with batches_of(sequences_df.sparkSession, _BATCH_BYTES):
        totals = totals_df.toArrow()
    counts.fill(_PSEUDO_COUNT)
    for batch in totals.to_batches():
        events, *sums = (column.to_numpy() for column in batch.columns)
        counts[:, events] += sums
    broadcast_model.destroy()


def _pack_event_counts(
    counts: np.ndarray, state_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of observed events in batches that do not grow with the vocabulary."""
    for start in range(0, counts.shape[1], _EVENTS_PER_BATCH):
        events = start + np.flatnonzero(
            counts[:, start : start + _EVENTS_PER_BATCH].any(axis=0)
        )
        # Packing counts into arrays shuffles far fewer bytes than emitting one row per event.
        blocks, block_starts = np.unique(events // _EVENTS_PER_ROW, return_index=True)
        columns = [
            events.astype(np.int32),
            *(row[events].astype(np.float32) for row in counts),
        ]
        list_arrays = (
            ragged.to_lists(values, np.append(block_starts, len(events)))
            for values in columns
        )
        yield pa.record_batch(
            {"block": blocks, **dict(zip(["event", *state_cols], list_arrays))}
        )
