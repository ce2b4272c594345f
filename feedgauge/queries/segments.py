"""Nearest-neighbour and clustering queries over standardized post features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import profiling
from feedgauge.plans import hashtags, segment_model, segmentation, transform
from feedgauge.plans.segmentation import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    FeatureSpace,
)
from feedgauge.queries.inputs import stored_posts
from feedgauge.runtime import make_scratch_path
from feedgauge.settings import CAPPED_RULES
from feedgauge.sources.tables import read_input


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering matrix: each post's one-hot encoded features and their z-scores."""
    feature_space = _build_feature_space(spark, data_dir)
    return feature_space.encoder.cells(feature_space.inputs, "id")


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post followed by its four exact nearest neighbours."""
    return segmentation.build_neighborhoods(_build_feature_space(spark, data_dir))


def approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find four approximate nearest neighbours per post by searching fewer blocks."""
    return segmentation.find_similar_posts(_build_feature_space(spark, data_dir))


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ascending distances to the fourth nearest neighbour, used to choose a radius."""
    return segmentation.compute_k_distance_curve(_build_feature_space(spark, data_dir))


def choose_density_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a DBSCAN radius and neighbourhood size from the knee of the k-distance curve."""
    return segmentation.suggest_density_parameters(
        _build_feature_space(spark, data_dir)
    )


def density_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and core, border and noise posts for each of five radii."""
    return segmentation.sweep_density_radii(_build_feature_space(spark, data_dir))


def segment_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job, saving each post with its features and cluster label."""
    enriched = transform.enrich_posts(stored_posts(spark, data_dir), CAPPED_RULES)
    return segmentation.run_segmentation(enriched, make_scratch_path(spark, "segments"))


def approx_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approximate cluster labels, allowing a 10% tolerance on the radius."""
    return segmentation.approximate_clusters(_build_feature_space(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each cluster, including noise."""
    return segmentation.compute_cluster_sizes(
        segmentation.cluster_points(_build_feature_space(spark, data_dir))
    )


def noise_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier posts that belong to no cluster."""
    noise = segmentation.filter_by_cluster(
        segmentation.segment(_build_feature_space(spark, data_dir))
    )
    return noise.select(
        "id", "theme", *NUMERIC_COLUMNS, "is_viral", "engagement_category"
    )


def cluster_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature by cluster."""
    clustered = segmentation.segment(_build_feature_space(spark, data_dir))
    return profiling.describe_numbers(
        clustered, [*NUMERIC_COLUMNS, "day_of_week"], keys=["cluster"]
    )


def cluster_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's most frequent theme, time of day, virality and engagement category."""
    clustered = segmentation.segment(_build_feature_space(spark, data_dir))
    return profiling.describe_categories(
        clustered, CATEGORICAL_COLUMNS, keys=["cluster"]
    )


def segment_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive hashtags per cluster, to help name the segments."""
    enriched = transform.enrich_posts(stored_posts(spark, data_dir), CAPPED_RULES)
    clustered = segmentation.cluster_points(FeatureSpace.of(enriched))
    posts = segmentation.join_clusters(enriched.select("id", "hashtags"), clustered)
    return hashtags.rank_distinctive_hashtags(posts, "cluster")


def cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each post onto the first two principal components, with its cluster label."""
    return segmentation.project_clusters(_build_feature_space(spark, data_dir))


def cluster_neighbor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's non-linear, neighbour-preserving embedding and cluster label."""
    return segmentation.embed_clusters(_build_feature_space(spark, data_dir))


def assign_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a segmentation model on the stored posts, then assign raw posts to segments."""
    model_path = make_scratch_path(spark, "segment-model")
    segment_model.run_segment_fit(
        stored_posts(spark, data_dir), model_path, CAPPED_RULES
    )
    return segment_model.assign_segments(
        read_input(spark, data_dir, "raw_posts"), model_path
    )


def _build_feature_space(spark: SparkSession, data_dir: str) -> FeatureSpace:
    return FeatureSpace.of(
        transform.enrich_posts(stored_posts(spark, data_dir), CAPPED_RULES)
    )
