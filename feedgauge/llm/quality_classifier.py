"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses text content features and the other uses page metadata. In each round, both
score all unlabelled documents, and each one's most confident predictions become pseudo-labels for
the other. A quarter of the labels is held out from training and used to calibrate each view's
probabilities, then to fit the weight of each view in the final score.

The classifiers are fitted on a sample of at most ``max_labelled`` labelled documents plus the
pseudo-labelled ones. Feature extraction, pseudo-label selection and scoring use the whole corpus.

* Null text is treated as empty. A null ``source``, ``lang`` or ``n_chars`` is its own category.
* Texts are never truncated. A document whose score equals the threshold is kept.
* Null labels, labels for missing documents and conflicting labels are ignored.
* If only one class is labelled, it is predicted. With no labels, all rows score 0.5 and are kept.
* Rows are scored independently, so duplicates and a null ``doc_id`` need no special handling.
* An empty input returns no rows. Columns other than those named are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, posexplode, when, xxhash64

from feedgauge.llm.logistic import LogisticModel, probability
from feedgauge.llm.quality_views import (
    QUANTIZATION_LEVELS,
    VIEWS,
    content_view,
    to_feature_matrices,
    build_metadata_view,
)
from feedgauge.llm.tasks import make_arrow_udf, make_struct_array
from feedgauge.operators.ordering import top_k
from feedgauge.runtime import materialize_table

THRESHOLD = 0.5

_CALIBRATION_PENALTY = 1.0
_VIEW_PENALTIES = (0.01 * QUANTIZATION_LEVELS**2, 1.0)


@dataclass(frozen=True)
class CoTrainingConfig:
    """In round r, a view pseudo-labels up to r * ``per_round`` documents meeting ``confidence``."""

    rounds: int = 3
    per_round: int = 300
    confidence: float = 0.9
    max_labelled: int = 10_000


@dataclass(frozen=True)
class ViewClassifier:
    """A single view's classifier and the model that maps its margins to calibrated log-odds."""

    classifier: LogisticModel
    calibration: LogisticModel
    n_pseudo_labels: int

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.calibration(self.classifier(features)[:, None])


@dataclass(frozen=True)
class QualityClassifier:
    """The content and metadata classifiers and the model that combines their log-odds."""

    views: tuple[ViewClassifier, ViewClassifier]
    combination: LogisticModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``labels``, which map some ``doc_id`` values to ``quality`` 1 (good) or 0."""
        content = make_arrow_udf(content_view, "binary")("text")
        features_df = docs.select(
            "doc_id", content.alias("content"), build_metadata_view().alias("metadata")
        )
        sampled_labels_df = broadcast(_sample_labels(docs, labels, config.max_labelled))
        dataset_df = materialize_table(
            features_df.join(sampled_labels_df, "doc_id", "left")
        )

        labelled_df = (
            dataset_df.dropna(subset="label")
            .distinct()
            .orderBy(xxhash64("doc_id"), *VIEWS)
        )
        labelled = _LabelledExamples.of(
            labelled_df.limit(config.max_labelled).toArrow()
        )
        train, held_out = labelled.split()
        views = tuple(
            _fit_view(view_idx, train, held_out, 0) for view_idx in range(len(VIEWS))
        )

        unlabelled_df = dataset_df.filter(col("label").isNull()).drop("label")
        positive_rate = (labelled.labels.sum() + 1) / (len(labelled.labels) + 2)
        for round_idx in range(config.rounds):
            quota = (round_idx + 1) * config.per_round
            pseudo_labelled_by_view = _select_pseudo_labels(
                unlabelled_df, views, quota, positive_rate, config.confidence
            )
            views = tuple(
                _fit_view(
                    view_idx,
                    train + pseudo_labelled,
                    held_out,
                    len(pseudo_labelled.labels),
                )
                for view_idx, pseudo_labelled in enumerate(
                    reversed(pseudo_labelled_by_view)
                )
            )

        log_odds = np.column_stack(
            [view(matrix) for view, matrix in zip(views, held_out.features)]
        )
        return cls(
            views, LogisticModel.fit(log_odds, held_out.labels, _CALIBRATION_PENALTY)
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each ``doc_id`` with its probability of being good quality and a ``kept`` flag.

        ``score`` is the combined probability; ``content_score`` and ``metadata_score`` are per view.
        """
        scored_df = docs.select("doc_id", self._scores().alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored_df.withColumn("kept", col("score") >= threshold)

    def drop_rejected(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the documents whose score is at or above the threshold."""
        return docs.filter(self._scores()["score"] >= threshold)

    def _scores(self) -> Column:
        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            features = to_feature_matrices(content_view(texts), metadata)
            log_odds = np.column_stack(
                [view(matrix) for view, matrix in zip(self.views, features)]
            )
            content_scores, metadata_scores = probability(log_odds).T
            combined_scores = probability(self.combination(log_odds))
            return make_struct_array(
                score=combined_scores,
                content_score=content_scores,
                metadata_score=metadata_scores,
            )

        schema = "score double, content_score double, metadata_score double"
        return make_arrow_udf(score_batch, schema)("text", build_metadata_view())


@dataclass(frozen=True)
class _LabelledExamples:
    """Labelled documents, with one feature matrix per view."""

    features: tuple[np.ndarray, ...]
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _LabelledExamples:
        features = to_feature_matrices(
            *(table[name].combine_chunks() for name in VIEWS)
        )
        return cls(features, table["label"].to_numpy().astype(bool))

    def __getitem__(self, rows: np.ndarray) -> _LabelledExamples:
        return _LabelledExamples(
            tuple(matrix[rows] for matrix in self.features), self.labels[rows]
        )

    def __add__(self, other: _LabelledExamples) -> _LabelledExamples:
        features = tuple(map(np.vstack, zip(self.features, other.features)))
        return _LabelledExamples(features, np.append(self.labels, other.labels))

    def split(self) -> tuple[_LabelledExamples, _LabelledExamples]:
        """Hold out every fourth example per class. A class's only example goes in both splits."""
        class_rank = np.where(
            self.labels, np.cumsum(self.labels), np.cumsum(~self.labels)
        )
        is_singleton = (
            np.where(self.labels, self.labels.sum(), (~self.labels).sum()) == 1
        )
        return self[(class_rank % 4 != 1) | is_singleton], self[class_rank % 4 == 1]


def _sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    is_positive = col("quality").cast("boolean")
    return (
        labels.groupBy("doc_id")
        .agg(
            when(F.min(is_positive) == F.max(is_positive), F.min(is_positive)).alias(
                "label"
            )
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )


def _fit_view(
    view_idx: int,
    train: _LabelledExamples,
    held_out: _LabelledExamples,
    n_pseudo_labels: int,
) -> ViewClassifier:
    classifier = LogisticModel.fit(
        train.features[view_idx], train.labels, _VIEW_PENALTIES[view_idx]
    )
    margins = classifier(held_out.features[view_idx])[:, None]
    calibration = LogisticModel.fit(margins, held_out.labels, _CALIBRATION_PENALTY)
    return ViewClassifier(classifier, calibration, n_pseudo_labels)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    views: tuple[ViewClassifier, ViewClassifier],
    quota: int,
    positive_rate: float,
    min_confidence: float,
) -> list[_LabelledExamples]:
    """Select each view's most confident predictions, stratified by class, from scratch each round."""

    def predict_log_odds(content: pa.Array, metadata: pa.Array) -> pa.Array:
        log_odds = (
            view(matrix)
            for view, matrix in zip(views, to_feature_matrices(content, metadata))
        )
        return make_struct_array(**dict(zip(VIEWS, log_odds)))

    scored_df = unlabelled_df.withColumn(
        "judged",
        make_arrow_udf(predict_log_odds, ", ".join(f"{name} double" for name in VIEWS))(
            *VIEWS
        ),
    )
    view_predictions = posexplode(array(*(col("judged")[name] for name in VIEWS)))
    abs_log_odds = F.abs("log_odds")
    confident_df = (
        scored_df.select(
            "doc_id", *VIEWS, view_predictions.alias("teacher", "log_odds")
        )
        .filter(abs_log_odds >= math.log(min_confidence / (1 - min_confidence)))
        .withColumn("label", col("log_odds") > 0)
    )
    n_positive = math.ceil(quota * positive_rate)
    n_negative = math.ceil(quota * (1 - positive_rate))
    ranked_df = top_k(
        confident_df,
        ["teacher", "label"],
        [abs_log_odds.desc(), "doc_id"],
        max(n_positive, n_negative),
    )
    selected = ranked_df.filter(
        col("rank") <= when(col("label"), n_positive).otherwise(n_negative)
    ).toArrow()
    selected = selected.sort_by([("label", "ascending"), ("rank", "ascending")])
    examples = _LabelledExamples.of(selected)
    teacher_views = selected["teacher"].to_numpy()
    return [examples[teacher_views == view_idx] for view_idx in range(len(VIEWS))]
