"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes the previous stage's output and the directory containing the corpus tables.
All stages return documents except the last, which returns ``doc_id``, ``ids`` and ``n_tokens``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from feedgauge.llm import quality_rules
from feedgauge.llm.bpe import BytePairCodec, Vocabulary
from feedgauge.llm.decontamination import drop_contaminated
from feedgauge.llm.quality_classifier import QualityClassifier
from feedgauge.llm.queries import RANK_FILE, resolve_tokenizer_path
from feedgauge.llm.similarity_join import drop_near_duplicates
from feedgauge.llm.tables import read_table
from feedgauge.llm.tasks import batches_of
from feedgauge.runtime import materialize_table, repartition_small_scan
from feedgauge.session import start_session
from feedgauge.sources.tables import save_table

_TOKENIZATION_BATCH_BYTES = 2 << 20


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained from the ``labels`` table."""
    docs = repartition_small_scan(docs)
    return QualityClassifier.fit(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_rejected(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language."""
    return quality_rules.drop_low_quality(
        docs, quality_rules.fit_language_profiles(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into byte-level BPE token ids."""
    codec = BytePairCodec(
        spark, Vocabulary.from_rank_file(resolve_tokenizer_path(RANK_FILE))
    )
    # The encoder buffers its own blocks, so large input batches would only add memory overhead.
    with batches_of(spark, _TOKENIZATION_BATCH_BYTES):
        encoded_df = materialize_table(codec.encode(docs))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH")
    args = parser.parse_args()
    save_table(run(start_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
