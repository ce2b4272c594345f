"""Query entry points for the corpus operators, each taking a SparkSession and a table directory."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from feedgauge.llm import quality_rules, token_files, warc
from feedgauge.llm.bpe import BytePairCodec, Vocabulary
from feedgauge.llm.decontamination import find_contamination
from feedgauge.llm.language_model import LanguageModel
from feedgauge.llm.license_templates import COMMON_LICENSES
from feedgauge.llm.licenses import scan_licenses
from feedgauge.llm.quality_classifier import QualityClassifier
from feedgauge.llm.similarity_join import jaccard_join
from feedgauge.llm.tables import read_table
from feedgauge.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from feedgauge.runtime import make_scratch_path, repartition_small_scan

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of benchmark words and a digest of the matched item IDs."""
    contamination_df = find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    codec = BytePairCodec(
        spark,
        Vocabulary.from_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir)),
    )
    return codec.round_trip(_read_documents(spark, sf_dir)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the documents."""
    docs = _read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using profiles fitted on the corpus."""
    docs = _read_documents(spark, sf_dir)
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_language_profiles(docs)
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, highest template coverage and base phrase positions."""

    def concat_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    base_template_ids = [
        i for i, template in enumerate(COMMON_LICENSES) if template.text in BASE_PHRASES
    ]
    spans, base_spans = col("spans"), col("base")
    scanned_df = scan_licenses(_read_documents(spark, sf_dir)).withColumn(
        "base", F.filter(spans, lambda span: span["template"].isin(base_template_ids))
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def token_file_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, sf_dir), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    output_dir = make_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    return warc.resolve_revisits(warc.read_archives(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_join(_read_documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality probability from a classifier co-trained on the labels."""
    docs = _read_documents(spark, sf_dir)
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).score(docs)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict. Unmatched pages are allowed."""
    rules = pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    return evaluate_url_rules(
        read_table(spark, sf_dir, "pages"), spark.createDataFrame(rules)
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, sf_dir, "documents"))
