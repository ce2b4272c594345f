"""Training and scoring for the virality model and the theme classifier.

Each job writes ``model``, ``predictions`` and ``quality`` under its output directory. Every post
gets a prediction; quality metrics are computed on the holdout set only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    ln,
    log1p,
    regexp_extract_all,
    struct,
    substr,
    upper,
    when,
)
from pyspark.sql.types import StructType

from feedgauge.functions.aggregates import most_frequent_value, true_fraction
from feedgauge.functions.text import WORD_PATTERN, fingerprint
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.regression import compute_roc_auc
from feedgauge.operators.top_sums import top_sums
from feedgauge.plans.transform import (
    add_time_of_day,
    has_analysed_theme,
    canonical_theme,
)
from feedgauge.runtime import materialize, materialize_table, repartition_small_scan
from feedgauge.settings import UNCAPPED_RULES, AnalysisRules
from feedgauge.sources.tables import read_parquet, save_table

HOLDOUT_MODULUS = 5

# Features available before a post is published.
_DRAFT_FEATURE_COLUMNS = (
    "theme",
    "followers",
    "text_length",
    "nbr_hashtags",
    "day_of_week",
    "time_of_day",
)
_VIRALITY_HASH_BUCKETS = 2**12
_HASHTAG_COUNT_CAP = 10

# Weights are rounded up to integer millionths, so none becomes zero and sums are order-independent.
_THEME_WEIGHTS_SCHEMA = "term string, theme string, weight bigint"
# Added to every text. Its zero-weight row holds the majority theme, used when no other term matches.
_BIAS_TERM = ""


def score_virality(posts: DataFrame, model_path: str) -> DataFrame:
    """Add the ``score`` from a saved virality model to prepared posts, which may be drafts."""
    scored = PipelineModel.load(model_path).transform(
        posts.withColumns(_build_virality_features())
    )
    return scored.select(
        *posts.columns, vector_to_array("probability")[1].alias("score")
    )


def run_virality_model(enriched: DataFrame, output: str) -> DataFrame:
    """Fit a logistic regression on pre-publication features and score every post."""
    split_columns = (_is_held_out().alias("held_out"), _text_fingerprint())
    examples = materialize(
        add_time_of_day(enriched).select(
            "id", "is_viral", *_DRAFT_FEATURE_COLUMNS, *split_columns
        )
    )
    features = _build_virality_features()
    label = {"label": col("is_viral").cast("double")}
    training = _select_training_rows(examples).withColumns(features | label)
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_VIRALITY_HASH_BUCKETS,
        ),
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(training).write().overwrite().save(f"{output}/model")

    scored = score_virality(examples, f"{output}/model")
    scored = save_table(
        scored.select("id", "is_viral", "held_out", "score", "followers"),
        f"{output}/predictions",
    )
    save_table(_evaluate_virality_model(scored.filter("held_out")), f"{output}/quality")
    return scored.drop("followers")


def predict_themes(posts: DataFrame, model_path: str) -> DataFrame:
    """Add the ``predicted_theme`` from a saved theme model, which uses only ``text``."""
    return posts.join(
        _predict_top_theme(posts.select("id", _extract_terms()), model_path), "id"
    )


def run_theme_classifier(
    posts: DataFrame, output: str, rules: AnalysisRules = UNCAPPED_RULES
) -> DataFrame:
    """Train a theme classifier on words and hashtags, and predict a theme for every post.

    The model is a table of weights, so it scales to any number of terms and themes. It uses
    complement naive Bayes (Rennie et al., ICML 2003), which is not biased towards the majority
    class, and keeps all positive weights. Each post gets the theme with the highest total weight.
    """
    theme = when(has_analysed_theme(rules), canonical_theme(rules))
    is_held_out = theme.isNotNull() & _is_held_out()
    texts = posts.select(
        "id", theme.alias("theme"), is_held_out.alias("held_out"), "text"
    )
    # Tokenization dominates the cost, so materialize it once for both training and prediction.
    examples = materialize_table(
        repartition_small_scan(texts)
        .select("*", _text_fingerprint(), _extract_terms())
        .drop("text")
    )
    training = _select_training_rows(examples.filter(col("theme").isNotNull()))
    save_table(_fit_theme_weights(training), f"{output}/model")

    predicted_themes = _predict_top_theme(examples, f"{output}/model")
    predictions = examples.select("id", "theme", "held_out").join(
        predicted_themes, "id"
    )
    predictions = save_table(predictions, f"{output}/predictions")
    save_table(
        _evaluate_theme_model(predictions.filter("held_out")), f"{output}/quality"
    )
    return predictions


def _is_held_out() -> Column:
    return col("id") % HOLDOUT_MODULUS == 0


def _text_fingerprint() -> Column:
    return fingerprint(col("text")).alias("text_key")


def _select_training_rows(examples: DataFrame) -> DataFrame:
    """Exclude holdout posts and any duplicates of their text to prevent data leakage."""
    holdout_keys = examples.filter("held_out").select("text_key").distinct()
    candidates = examples.filter(~col("held_out"))
    training = join_dimension(
        candidates, holdout_keys, ["text_key"], spread_by=["id"], how="left_anti"
    )
    if training.isEmpty():
        raise ValueError("there are no posts to learn from")
    return training


def _build_virality_features() -> dict[str, Column]:
    """Build the feature columns; the hasher treats strings and booleans as categorical."""
    followers = greatest("followers", lit(0))
    return {
        "theme": col("theme"),
        "time_of_day": col("time_of_day"),
        "weekday": col("day_of_week").cast("string"),
        "hashtag_band": least("nbr_hashtags", lit(_HASHTAG_COUNT_CAP)).cast("string"),
        "log_followers": log1p(followers),
        "followers_unknown": followers == 0,
        "log_length": ln("text_length"),
        "text_unknown": col("text_length") == 1,
    }


def _evaluate_virality_model(holdout: DataFrame) -> DataFrame:
    # Rounding bounds the number of distinct scores and has a negligible effect on AUC.
    score_columns = {
        "auc": F.round("score", 3),
        "auc_followers_only": F.round(asinh("followers"), 2),
    }
    summary_stats = struct(
        count("*").alias("n_held_out"),
        true_fraction("is_viral").alias("viral_rate"),
        avg("score").alias("mean_score"),
    )
    auc_metrics = compute_roc_auc(holdout, "is_viral", score_columns)
    return auc_metrics.withColumn("rates", holdout.agg(summary_stats).scalar()).select(
        "rates.*", *score_columns
    )


def _extract_terms() -> Column:
    """Extract uppercased words and hashtags; unlike lowercasing, this makes ``ß`` match ``SS``."""
    tokens = regexp_extract_all(
        upper(ifnull("text", lit(""))), lit(f"#?{WORD_PATTERN}"), 0
    )
    return array_union(tokens, array(lit(_BIAS_TERM))).alias("terms")


def _fit_theme_weights(training: DataFrame) -> DataFrame:
    """Weight each (term, theme) pair by how much rarer the term is in other themes than overall."""
    occurrences = training.select(explode("terms").alias("term"), "theme")
    counts = materialize_table(occurrences.groupBy("term", "theme").count())
    total_count = counts.agg(F.sum("count")).first()[0]
    theme_priors = counts.groupBy("theme").agg(
        (F.sum("count") / (total_count + 1)).alias("usual")
    )
    term_totals = counts.groupBy("term").agg(F.sum("count").alias("uses"))

    prior = col("usual")
    smoothed_share = (col("count") + col("usual")) / (col("uses") + 1)
    weight = log1p(-prior) - log1p(-smoothed_share)
    positive_weights = (
        join_dimension(
            counts.join(term_totals, "term"),
            theme_priors,
            ["theme"],
            spread_by=["term"],
        )
        .filter((weight > 0) & (col("term") != _BIAS_TERM))
        .select("term", "theme", ceil(weight * 1e6).alias("weight"))
    )
    bias_term_counts = counts.filter(col("term") == _BIAS_TERM).groupBy("term")
    return positive_weights.union(
        bias_term_counts.agg(most_frequent_value("theme", "count"), lit(0))
    )


def _predict_top_theme(posts: DataFrame, model_path: str) -> DataFrame:
    weights = read_parquet(
        posts.sparkSession, model_path, StructType.fromDDL(_THEME_WEIGHTS_SCHEMA)
    )
    # Prefix themes with a space so they never equal a term: top_sums excludes items that match a cue.
    prefixed_theme = concat(lit(" "), "theme").alias("item")
    term_weights = weights.filter(col("weight") > 0).select(
        col("term").alias("cue"), prefixed_theme, "weight"
    )
    post_terms = posts.select(
        col("id").alias("question"), explode("terms").alias("cue")
    )
    top_themes = top_sums(post_terms, term_weights, k=1).select(
        col("question").alias("id"), "item"
    )
    fallback_theme = weights.filter(col("term") == _BIAS_TERM).select("theme").scalar()
    predicted_theme = coalesce(substr("item", lit(2)), fallback_theme).alias(
        "predicted_theme"
    )
    return (
        posts.select("id").join(top_themes, "id", "left").select("id", predicted_theme)
    )


def _evaluate_theme_model(holdout: DataFrame) -> DataFrame:
    theme_counts = holdout.groupBy("theme").agg(
        count("*").alias("posts"),
        count_if(col("predicted_theme") == col("theme")).alias("right"),
    )
    return theme_counts.agg(
        coalesce(F.sum("posts"), lit(0)).alias("n_held_out"),
        (F.sum("right") / F.sum("posts")).alias("accuracy"),
        (F.max("posts") / F.sum("posts")).alias("accuracy_of_commonest"),
    )
