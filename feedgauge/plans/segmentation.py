"""The segmentation job: DBSCAN clustering of posts on their scaled features."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    pmod,
    struct,
    to_json,
    try_divide,
)

from feedgauge.operators.encoding import FeatureEncoder
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import number_rows, rank_rows
from feedgauge.operators.spatial.dbscan import NOISE, dbscan
from feedgauge.operators.spatial.layout import compute_neighbor_embedding
from feedgauge.operators.spatial.metric import DistanceMetric
from feedgauge.operators.spatial.neighbors import (
    find_nearest_neighbors,
    build_neighbor_lists,
)
from feedgauge.operators.spatial.projection import compute_pca_projection
from feedgauge.plans.transform import add_time_of_day
from feedgauge.runtime import materialize, run_concurrently
from feedgauge.settings import DEFAULT_DENSITY, DensityParams
from feedgauge.sources.tables import save_table

FEATURE_COLUMNS = (
    "likes",
    "comments",
    "shares",
    "theme",
    "followers",
    "text_length",
    "day_of_week",
    "time_of_day",
    "nbr_hashtags",
    "is_viral",
    "engagement_category",
)
NUMERIC_COLUMNS = (
    "likes",
    "comments",
    "shares",
    "followers",
    "text_length",
    "nbr_hashtags",
)
CATEGORICAL_COLUMNS = ("theme", "time_of_day", "is_viral", "engagement_category")
ONE_HOT_COLUMNS = ("theme", "day_of_week", "time_of_day", "engagement_category")

NUM_NEIGHBORS = 4
EPS_SWEEP_VALUES = (3.0, 3.5, 4.0, 4.5, 5.0)


@dataclass(frozen=True)
class FeatureSpace:
    """Unscaled post features (``inputs``) and the ``encoder`` fitted to them."""

    inputs: DataFrame
    encoder: FeatureEncoder

    @classmethod
    def of(cls, enriched: DataFrame, save_at: str | None = None) -> FeatureSpace:
        """Select the feature columns and fit an encoder to them.

        The features are read many times, so they are materialised without the post text.
        """
        inputs = add_time_of_day(enriched).select("id", *FEATURE_COLUMNS)
        inputs = save_table(inputs, save_at) if save_at else materialize(inputs)
        return cls(
            inputs,
            FeatureEncoder.fit(inputs, ("is_viral", *NUMERIC_COLUMNS), ONE_HOT_COLUMNS),
        )

    @property
    def metric(self) -> DistanceMetric:
        """The distance metric for the encoded points."""
        return self.encoder.metric

    def points(self) -> DataFrame:
        """Return each post's ``id`` and scaled feature ``vector``."""
        return self.encoder.points(self.inputs, "id")


def cluster_points(
    space: FeatureSpace, density: DensityParams = DEFAULT_DENSITY
) -> DataFrame:
    """Run DBSCAN and return each post's ``id``, ``cluster`` and ``is_core`` flag."""
    return dbscan(
        space.points(), [density.eps], density.min_samples, metric=space.metric
    )


def segment(space: FeatureSpace, density: DensityParams = DEFAULT_DENSITY) -> DataFrame:
    """Return each post's unscaled features with its ``cluster``."""
    return join_clusters(space.inputs, cluster_points(space, density))


def join_clusters(posts: DataFrame, clustered: DataFrame) -> DataFrame:
    """Join the ``cluster`` label to each post on ``id``."""
    return posts.join(clustered.select("id", "cluster"), "id")


def run_segmentation(
    enriched: DataFrame, output: str, density: DensityParams = DEFAULT_DENSITY
) -> DataFrame:
    """Write the tables ``inputs`` and ``clustered`` under ``output``, and return the latter."""
    space = FeatureSpace.of(enriched, save_at=f"{output}/inputs")
    return save_table(segment(space, density), f"{output}/clustered")


def approximate_clusters(
    space: FeatureSpace,
    density: DensityParams = DEFAULT_DENSITY,
    tolerance: float = 0.1,
) -> DataFrame:
    """Approximate DBSCAN by clustering grid cells and assigning each post its cell's ``cluster``.

    Snapping to the grid changes any distance by at most ``tolerance * eps``, so the result lies
    between the exact clusterings at ``(1 - tolerance) * eps`` and ``(1 + tolerance) * eps`` (Gan and
    Tao, SIGMOD 2015). The cell count, and hence the clustering cost, plateaus as posts are added.
    """
    cell_size = tolerance * density.eps / math.sqrt(len(NUMERIC_COLUMNS))
    snapped_columns = {}
    for scale in space.encoder.scales:
        if scale.column in NUMERIC_COLUMNS:
            # Rounding an integer down to a multiple of step changes it by at most step - 1.
            step = math.floor(cell_size * scale.deviation) + 1
            value = col(scale.column)
            snapped_columns[scale.column] = value - pmod(value, lit(step))
    posts = space.inputs.withColumns(snapped_columns).withColumn(
        "cell", to_json(struct(*FEATURE_COLUMNS))
    )

    cells = materialize(
        posts.groupBy("cell", *FEATURE_COLUMNS).agg(
            F.min("id").alias("id"), count("*").alias("weight")
        )
    )
    points = space.encoder.points(cells, "id", "weight")
    clustered = dbscan(points, [density.eps], density.min_samples, metric=space.metric)
    labelled_cells = join_clusters(cells, clustered)
    labelled_posts = join_dimension(
        posts, labelled_cells.select("cell", "cluster"), ["cell"], spread_by=["id"]
    )
    return labelled_posts.select("id", "cluster")


def compute_cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Return each cluster's post count, share of all posts and rank by size."""
    ranked = rank_rows(clustered.groupBy("cluster").count(), [desc("count"), "cluster"])
    share = col("count") / ranked.agg(F.sum("count")).scalar()
    return ranked.select("cluster", "count", share.alias("share"), "rank")


def filter_by_cluster(clustered: DataFrame, cluster: int = NOISE) -> DataFrame:
    """Return the posts in ``cluster``, which defaults to the noise points (outliers)."""
    return clustered.filter(col("cluster") == cluster).drop("cluster")


def project_clusters(
    space: FeatureSpace, density: DensityParams = DEFAULT_DENSITY
) -> DataFrame:
    """Return each post's 2D PCA coordinates and ``cluster``."""
    return _embed_and_cluster(
        space, density, lambda: compute_pca_projection(space.points(), space.metric)
    )


def embed_clusters(
    space: FeatureSpace, density: DensityParams = DEFAULT_DENSITY
) -> DataFrame:
    """Return each post's coordinates in a neighbour-preserving embedding, and its ``cluster``."""
    return _embed_and_cluster(
        space,
        density,
        lambda: compute_neighbor_embedding(space.points(), metric=space.metric),
    )


def sweep_density_radii(
    space: FeatureSpace,
    radii: Sequence[float] = EPS_SWEEP_VALUES,
    min_samples: int = DEFAULT_DENSITY.min_samples,
) -> DataFrame:
    """Count the clusters and the core, border and noise points for each ``eps`` in ``radii``."""
    is_core = col("is_core")
    is_noise = col("cluster") == NOISE
    counts = (
        dbscan(space.points(), radii, min_samples, metric=space.metric)
        .groupBy("eps")
        .agg(
            count_if(is_core).alias("n_core"),
            count_if(~is_core & ~is_noise).alias("n_border"),
            count_if(is_noise).alias("n_noise"),
            (F.max("cluster") + 1).cast("bigint").alias("n_clusters"),
        )
    )
    eps_column = explode(lit(sorted(set(map(float, radii))))).alias("eps")
    eps_df = counts.sparkSession.range(1, numPartitions=1).select(eps_column)
    return eps_df.join(counts, "eps", "left").fillna(0)


def build_neighborhoods(space: FeatureSpace, others: int = NUM_NEIGHBORS) -> DataFrame:
    """Return each post itself at rank 1, followed by its ``others`` nearest neighbours."""
    self_matches = space.inputs.select(
        "id",
        lit(1).alias("rank"),
        col("id").alias("neighbor_id"),
        lit(0.0).alias("distance"),
    )
    neighbors = find_nearest_neighbors(space.points(), others, metric=space.metric)
    return self_matches.unionByName(neighbors.withColumn("rank", col("rank") + 1))


def find_similar_posts(
    space: FeatureSpace, others: int = NUM_NEIGHBORS, approx_factor: float = 2.0
) -> DataFrame:
    """Return ``others`` approximate nearest neighbours for each post.

    Each distance is at most ``approx_factor`` times that of the exact neighbour at the same rank.
    """
    return find_nearest_neighbors(
        space.points(), others, approx_factor, metric=space.metric
    )


def compute_k_distance_curve(space: FeatureSpace, k: int = NUM_NEIGHBORS) -> DataFrame:
    """Rank posts by the distance to their k-th nearest neighbour, excluding the post itself."""
    kth_distance = get("neighbors", k - 1)["distance"].alias("distance")
    distances = materialize(
        build_neighbor_lists(space.points(), k, metric=space.metric).select(
            "id", kth_distance
        )
    )
    curve = number_rows(distances.dropna(), [], ["distance", "id"], "position")
    return curve.select("position", "id", "distance")


def suggest_density_parameters(
    space: FeatureSpace, min_samples: int | None = None
) -> DataFrame:
    """Suggest ``eps`` and ``min_samples``, and report the resulting share of core points.

    ``min_samples`` defaults to the number of dimensions plus one. ``eps`` is the knee of the
    matching k-distance curve, the point farthest below its chord (Satopaa et al., 2011).
    The chord ends at the 99th percentile to limit the influence of outliers. ``eps`` is null if
    there are fewer posts than ``min_samples`` or nearly all posts have identical features.
    """
    dimensions = space.encoder.dimensions
    min_samples = min_samples or dimensions + 1
    curve = compute_k_distance_curve(space, min_samples - 1)
    n_points = curve.count()
    position = col("position")
    distance = col("distance")
    trimmed_curve = curve.filter((position <= 0.99 * n_points) & (distance > 0))
    slope = try_divide(
        F.max(distance) - F.min(distance), F.max(position) - F.min(position)
    )
    chord_gap = position * (trimmed_curve.agg(slope).first()[0] or 0.0) - distance
    knee = trimmed_curve.agg(F.max(struct(chord_gap, distance))["distance"]).first()[0]

    eps = lit(knee).cast("double")
    return curve.agg(
        eps.alias("eps"),
        lit(min_samples).alias("min_samples"),
        lit(dimensions).alias("n_features"),
        lit(space.inputs.count()).cast("bigint").alias("n_posts"),
        avg((distance <= eps).cast("int")).alias("core_share"),
    )


def _embed_and_cluster(
    space: FeatureSpace, density: DensityParams, embed_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run the independent embedding and clustering jobs concurrently, and join their results."""
    jobs = (embed_fn, lambda: cluster_points(space, density))
    return join_clusters(
        *run_concurrently(space.inputs.sparkSession, lambda job: job(), jobs)
    )
