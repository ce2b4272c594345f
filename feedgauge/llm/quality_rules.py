"""Quality rules that compare each document with a reference profile of its language.

Each document has two histograms: characters by class, and words over the language's most frequent
words plus an "other" bin. It is rejected if the Jensen-Shannon distance of either from the profile
is too large, or if it is too short or repetitive. Short texts have more sampling noise, so the
thresholds are widened by the expected sampling error. That error is much smaller when the common
words are pooled, so their combined share is also checked against the word threshold, which catches
short texts that lack them. All rules are native Spark expressions, and evaluation needs no shuffle.

* A null or empty text has no words and is rejected. Texts are never truncated.
* Distances are null for a text below ``min_words``. A distance equal to its threshold passes.
* A null language uses the nearest profile. So does a language with too little text for its own,
  but then only the character distance applies. With no profiles, distances are null and ignored.
* Frequency ties between common words are broken in code-point order.
* Rows are evaluated independently, including duplicates and rows with no ``doc_id``. When fitting
  profiles, a text whose duplicates exceed 0.1% of all rows counts once, to avoid skewing them.
* An empty input returns no rows. Only ``doc_id``, ``text`` and ``lang`` are read.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    ifnull,
    isnull,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    rint,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedgauge.operators.ordering import top_k
from feedgauge.runtime import materialize_table

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Whitespace and a final catch-all class are implicit. The first matching class takes precedence.
_CHARACTER_CLASSES = {
    "letters without a capital form or in lower case": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "symbols": _SYMBOL_PATTERN,
    "punctuation": r"\p{P}",
    "digits": r"\p{N}",
}
_HOT_DUPLICATE_FRACTION = 0.001
_LOW_32_BITS_MASK = 2**32 - 1
_PROFILES_TYPE = (
    "array<struct<lang: string, character_shares: array<double>, common_words: array<string>, "
    "word_shares: array<double>>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Distances are the limits before adding sampling error."""

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.3
    word_distance: float = 0.25


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference histograms. The last ``word_shares`` entry covers all other words."""

    lang: str
    character_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = 20,
    min_words: int = 2000,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Fit profiles for the ``max_languages`` largest languages with at least ``min_words`` words."""
    # Keep empty tokens so that character counts can also be derived from the word counts.
    tokens_df = _with_duplicate_weights(docs).withColumn(
        "word", explode(split(_normalize_whitespace("text"), " "))
    )
    weighted_count = rint(F.sum("weight")).cast("bigint").alias("count")
    word_counts_df = materialize_table(
        tokens_df.groupBy("lang", "word").agg(weighted_count)
    )
    count = col("count")
    is_word = col("word") != ""
    class_indices = range(len(_CHARACTER_CLASSES) + 2)
    totals_df = (
        _with_character_counts(word_counts_df, col("word"), n_pieces=lit(1))
        .groupBy("lang")
        .agg(
            F.sum(when(is_word, count)).alias("n_words"),
            array(*(F.sum(col("characters")[i] * count) for i in class_indices)),
        )
        .filter(col("n_words") >= min_words)
    )
    top_words_df = top_k(
        word_counts_df.filter(is_word), ["lang"], [count.desc(), "word"], n_common_words
    )
    word_lists_df = top_words_df.groupBy("lang").agg(
        sort_array(collect_list(struct("word", "count")))
    )
    top_languages_df = (
        totals_df.join(word_lists_df, "lang")
        .orderBy(desc("n_words"), "lang")
        .limit(max_languages)
    )

    profiles = []
    for lang, n_words, character_counts, top_words in top_languages_df.collect():
        words, counts = map(list, zip(*top_words))
        word_shares = [count / n_words for count in [*counts, n_words - sum(counts)]]
        character_shares = [count / sum(character_counts) for count in character_counts]
        profiles.append(LanguageProfile(lang, character_shares, words, word_shares))
    return profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each ``doc_id`` with its quality metrics and a ``kept`` flag.

    * ``n_words``: words delimited by ASCII whitespace; ``word_chars``: their total code points.
    * ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: whether the text is too short or too repetitive.
    * ``character_distance`` and ``word_distance``: distances from the ``reference_lang`` profile.
    """
    evaluated_df = _evaluate_rules(
        docs.select("doc_id", "text", "lang"), profiles, thresholds
    )
    return evaluated_df.select("row.doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Keep the documents that pass all rules."""
    return (
        _evaluate_rules(docs, profiles, thresholds)
        .filter("verdict.kept")
        .select("row.*")
    )


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the distance (0 to 1) between a histogram summing to ``total`` and a distribution."""

    def bin_divergence(count: Column, q: Column) -> Column:
        p = count / total
        kl_terms = (
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return sum(kl_terms) / 2

    divergence = aggregate(
        zip_with(counts, shares, bin_divergence), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _with_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Weight the copies of each heavily duplicated text (under 1,000 such texts) to sum to 1."""
    texts_df = (
        docs.select("lang", "text")
        .dropna()
        .withColumn("hash", xxhash64("lang", "text"))
    )
    is_hot = col("count") > max(1, docs.count() * _HOT_DUPLICATE_FRACTION)
    hot_duplicates_df = broadcast(texts_df.groupBy("hash").count().filter(is_hot))
    return texts_df.join(hot_duplicates_df, "hash", "left").withColumn(
        "weight", 1 / ifnull("count", lit(1))
    )


def _evaluate_rules(
    docs: DataFrame, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> DataFrame:
    """Return each input ``row`` with its ``verdict`` struct."""
    df = docs.select(
        struct("*").alias("row"), _normalize_whitespace("text").alias("spaced")
    )
    df = df.withColumn("pieces", split("spaced", " "))
    df = _with_character_counts(df, col("spaced"), size("pieces"))
    df = _with_repeated_trigram_words(
        df.withColumn("words", array_remove("pieces", ""))
    )
    df = _with_profile_distances(df, profiles, thresholds.min_words)

    n_words = size("words").cast("bigint")
    n_chars = col("n_chars")
    class_counts = {
        name: col("characters")[i] for i, name in enumerate(_CHARACTER_CLASSES, 1)
    }
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    chars_failed = _exceeds_distance_limit(
        "characters", thresholds.character_distance, size("characters"), n_chars
    )
    words_failed = _exceeds_distance_limit(
        "words", thresholds.word_distance, col("nearest.bins"), n_words
    )
    words_failed |= _exceeds_distance_limit(
        "pooled_words", thresholds.word_distance, lit(2), n_words
    )
    word_rule_applies = col("row.lang").isNull() | (
        col("row.lang") == col("nearest.lang")
    )
    distance_failed = when(isnull("nearest"), False).otherwise(
        chars_failed | (words_failed & word_rule_applies)
    )
    non_whitespace_pattern = r"[^\x20\x09-\x0D]"
    lines = F.filter(
        split(ifnull("row.text", lit("")), "\n"),
        lambda x: x.rlike(non_whitespace_pattern),
    )
    verdict = struct(
        n_words.alias("n_words"),
        (n_chars - col("characters")[0]).cast("bigint").alias("word_chars"),
        class_counts["symbols"].cast("bigint").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~distance_failed).alias("kept"),
        col("nearest.lang").alias("reference_lang"),
        col("nearest.characters").alias("character_distance"),
        col("nearest.words").alias("word_distance"),
    )
    evaluated_df = _with_non_inlined_column(
        df.withColumn("lines", lines), "verdict", verdict
    )
    return evaluated_df.select("row", "verdict")


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimiser will not inline into filters or higher-order functions."""
    return df.withColumn(name, explode(array(value)))


def _normalize_whitespace(col_name: str) -> Column:
    return regexp_replace(ifnull(col_name, lit("")), r"[\x09-\x0D]", " ")


def _with_character_counts(
    df: DataFrame, normalized_text: Column, n_pieces: Column
) -> DataFrame:
    """Count characters per class by removing each class in turn. End of text counts as whitespace."""
    # This cheap pass strips most of the text, so the Unicode patterns scan only the remainder.
    remainder = regexp_replace(normalized_text, "[a-z ]+", "")
    df = df.withColumns({"rest": remainder, "n_chars": length(normalized_text) + 1})
    length_cols = [f"after_{i}" for i in range(len(_CHARACTER_CLASSES))]
    for name, pattern in zip(length_cols, _CHARACTER_CLASSES.values()):
        df = df.withColumn("rest", regexp_replace("rest", f"{pattern}+", ""))
        df = df.withColumn(name, length("rest"))
    lengths = [
        col("n_chars"),
        col("n_chars") - n_pieces,
        *map(col, length_cols),
        lit(0),
    ]
    counts = array(*(before - after for before, after in pairwise(lengths)))
    return _with_non_inlined_column(df, "characters", counts).drop("rest", *length_cols)


def _with_repeated_trigram_words(df: DataFrame) -> DataFrame:
    """Count words in repeated trigrams, finding candidates by hash and verifying them by text."""

    def build_trigram_key(first: Column, start: Column) -> Column:
        second, third = (
            shiftright(col("hashes")[start + offset], 16 * offset) for offset in (1, 2)
        )
        return shiftleft(first.bitwiseXOR(second).bitwiseXOR(third), 32) + start

    def resolve_trigram(key: Column) -> Column:
        start = key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        words = concat_ws(" ", *(col("words")[start + offset] for offset in range(3)))
        return struct(words.alias("words"), start.alias("start"))

    df = df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    keys = transform(
        F.slice("hashes", 1, greatest(size("words") - 2, lit(0))), build_trigram_key
    )
    df = _with_duplicate_items(df, "suspects", keys, lambda key: shiftright(key, 32))
    df = _with_duplicate_items(
        df, "repeats", transform("suspects", resolve_trigram), lambda x: x["words"]
    )
    covered_positions = transform(
        col("repeats.start"), lambda start: sequence(start, start + 2)
    )
    n_covered = size(array_distinct(flatten(covered_positions))).cast("bigint")
    return _with_non_inlined_column(df, "n_repeat_words", n_covered)


def _with_duplicate_items(
    df: DataFrame, name: str, items: Column, key_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add the items with a duplicate key. The key must sort first so duplicates are adjacent."""
    sorted_items = col("ordered")
    indices = sequence(lit(0), size(sorted_items))
    pair_starts = F.filter(
        indices,
        lambda i: key_fn(get(sorted_items, i)) == key_fn(get(sorted_items, i + 1)),
    )
    duplicate_indices = array_distinct(
        flatten(transform(pair_starts, lambda i: array(i, i + 1)))
    )
    df = df.withColumn("ordered", sort_array(items))
    return df.withColumn(name, transform(duplicate_indices, lambda i: sorted_items[i]))


def _with_profile_distances(
    df: DataFrame, profiles: Sequence[LanguageProfile], min_words: int
) -> DataFrame:
    """Add a ``nearest`` struct with each document's distances from its closest applicable profile."""
    profiles_array = from_json(
        lit(json.dumps(list(map(asdict, profiles)))), _PROFILES_TYPE
    )
    lang = col("row.lang")
    n_words = size("words")
    common_text = col("common")
    has_profile = ifnull(lang.isin([profile.lang for profile in profiles]), lit(False))
    all_common_words = sorted(
        {word for profile in profiles for word in profile.common_words}
    )

    def count_occurrences(word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))
        removed_bytes = octet_length(common_text) - octet_length(
            replace(common_text, padded_word)
        )
        return (removed_bytes / octet_length(padded_word)).cast("int")

    def count_words(profile: Column) -> Column:
        return profile.withField(
            "counts", transform(profile["common_words"], count_occurrences)
        )

    def compute_distances(profile: Column) -> Column:
        n_other = aggregate(profile["counts"], n_words, lambda acc, count: acc - count)
        word_counts = array_append(profile["counts"], n_other)
        character_args = col("characters"), col("n_chars"), profile["character_shares"]
        other_share = element_at(profile["word_shares"], -1)
        pooled_args = (
            array(n_words - n_other, n_other),
            n_words,
            array(1 - other_share, other_share),
        )
        return struct(
            jensen_shannon_distance(word_counts, n_words, profile["word_shares"]).alias(
                "words"
            ),
            jensen_shannon_distance(*character_args).alias("characters"),
            profile["lang"].alias("lang"),
            size(profile["word_shares"]).alias("bins"),
            jensen_shannon_distance(*pooled_args).alias("pooled_words"),
        )

    applicable_profiles = F.filter(
        profiles_array, lambda profile: ~has_profile | (profile["lang"] == lang)
    )
    nearest = array_min(
        transform(transform(applicable_profiles, count_words), compute_distances)
    )
    # Searching a single string is several times faster than searching an array of words.
    joined_words = array_join(
        F.filter("words", lambda word: word.isin(all_common_words)), "  "
    )
    df = df.withColumn("common", concat(lit(" "), joined_words, lit(" ")))
    return _with_non_inlined_column(
        df, "nearest", when(n_words >= max(min_words, 1), nearest)
    )


def _exceeds_distance_limit(
    field_name: str, limit: float, bins: Column, n: Column
) -> Column:
    """Check a distance, allowing for a sampling divergence of about (bins - 1) / (8 n ln 2)."""
    sampling_divergence = (bins - 1) / (8 * math.log(2) * n)
    return col("nearest")[field_name] > sqrt(limit**2 + sampling_divergence)
