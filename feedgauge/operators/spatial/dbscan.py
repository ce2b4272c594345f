"""Exact density-based clustering (DBSCAN; Ester et al., KDD 1996).

With a useful radius, each point has a fixed fraction of all points as neighbours, so enumerating
the pairs would be quadratic. This implementation avoids that:

1. Neighbours are counted within each block, which is enough to identify most points as core. Only
   the remaining points also count neighbours in nearby blocks.
2. The core points of a block are split into connected components, called *local clusters*. Each
   final cluster is a union of local clusters.
3. Core points probe the local clusters not yet known to share their cluster. A small sample runs
   first and merges nearly everything, leaving little for the full pass to test.
4. Non-core points probe the local clusters too. They have few neighbours by definition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from feedgauge.operators.components import connected_components
from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import number_rows
from feedgauge.operators.spatial import blocks
from feedgauge.operators.spatial.arrays import to_lists, to_matrix, within_radius
from feedgauge.operators.spatial.blocks import DEFAULT_SIZES, SizeLimits
from feedgauge.operators.spatial.metric import EUCLIDEAN_METRIC, DistanceMetric
from feedgauge.runtime import materialize, materialize_table

NOISE = -1
_NO_CLUSTER = 2**31 - 1
_MAX_LABEL = 2**63 - 1
_POINT_SCHEMA = "id bigint, node bigint, eps double, vector array<double>, block bigint"


def dbscan(
    points: DataFrame,
    radii: Sequence[float],
    min_samples: int,
    sizes: SizeLimits = DEFAULT_SIZES,
    metric: DistanceMetric = EUCLIDEAN_METRIC,
) -> DataFrame:
    """Cluster the points once per radius.

    A point is core if at least ``min_samples`` points, itself included, lie within the radius. An
    optional ``weight`` column lets a row represent several points. Clusters are numbered from 0 by
    their smallest core ``id``. A non-core point gets the lowest cluster in range, or else ``NOISE``.

    Returns ``eps``, ``id``, ``is_core`` and ``cluster``, plus the ``vector`` and ``block`` that
    ``assign_to_clusters`` requires for the core points.
    """
    radii = sorted({float(radius) for radius in radii})
    if not radii or radii[0] <= 0 or min_samples < 1:
        raise ValueError(
            f"radii and min_samples must be positive, not {radii} and {min_samples}"
        )
    weight = col("weight") if "weight" in points.columns else lit(1)
    points = points.select("id", "vector", weight.cast("bigint").alias("weight"))
    num_points = points.count()

    local_counts = _count_local_neighbours(points, num_points, radii, sizes, metric)
    cross_block_counts = _count_cross_block_neighbours(
        local_counts, min_samples, sizes, metric
    )
    nodes = materialize(
        _split_into_local_clusters(
            local_counts, cross_block_counts, min_samples, metric
        )
    )
    local_clusters, adjacency = _merge_local_clusters(nodes, num_points, sizes, metric)

    clusters = _assign_cluster_ids(local_clusters)
    border_points = (
        adjacency.filter(~col("is_core"))
        .join(clusters, "block")
        .groupBy(col("label").alias("block"))
        .agg(F.min("cluster").alias("cluster"))
    )
    return join_dimension(
        nodes, clusters.unionByName(border_points), ["block"], spread_by=["node"]
    ).select(
        "eps",
        "id",
        "is_core",
        coalesce("cluster", lit(NOISE)).alias("cluster"),
        F.slice("vector", 1, F.size("vector") - 1).alias("vector"),
        "block",
    )


def assign_to_clusters(
    points: DataFrame,
    core_points: DataFrame,
    eps: float,
    sizes: SizeLimits = DEFAULT_SIZES,
    metric: DistanceMetric = EUCLIDEAN_METRIC,
) -> DataFrame:
    """Assign each new point the lowest ``cluster`` of the core points within ``eps``, or ``NOISE``.

    ``core_points`` holds the core rows of one ``dbscan`` result. The columns of ``points`` other
    than ``vector`` form its key. Samples of the core points are searched first; once a point has a
    cluster, it probes only the blocks of lower-numbered clusters.
    """
    keys = [column for column in points.columns if column != "vector"]
    assigned = points.withColumn("best", lit(_NO_CLUSTER))
    schema = assigned.select(*keys, col("best").alias("found")).schema.toNullable()

    def match_probes(local_cluster: pa.Table, probes: pa.Table) -> pa.Table:
        in_range = _filter_probes_in_range(local_cluster, probes, metric).select(keys)
        return in_range.append_column(
            "found", pa.repeat(local_cluster["cluster"][0], len(in_range))
        )

    for core_sample in _iter_progressive_samples(
        core_points.select("id", "vector", "block", "cluster"), sizes, metric
    ):
        assigned = materialize_table(assigned)
        probes = blocks.to_probes(
            assigned, *keys, reach=lit(float(eps)), skip=(col("best"), lit(_NO_CLUSTER))
        )
        boxes = blocks.compute_bounding_boxes(core_sample, "cluster")
        routed = blocks.route_probes(probes, boxes, "cluster", sizes, metric)
        matches = blocks.visit(
            core_sample.drop("id"), routed, match_probes, schema, sizes
        )
        min_clusters = matches.groupBy(*keys).agg(F.min("found").alias("found"))
        assigned = assigned.join(min_clusters, keys, "left").withColumn(
            "best", least("best", "found")
        )
        assigned = assigned.drop("found")

    cluster = when(col("best") < _NO_CLUSTER, col("best")).otherwise(NOISE)
    return assigned.select(*keys, cluster.alias("cluster"))


def _count_local_neighbours(
    points: DataFrame,
    num_points: int,
    radii: Sequence[float],
    sizes: SizeLimits,
    metric: DistanceMetric,
) -> DataFrame:
    """Create one *node* per point and radius, with its weighted in-block neighbour count as ``near``.

    An extra coordinate keeps the nodes of different radii out of range of each other, so that all
    the clusterings share the same Spark jobs.
    """
    layer_spacing = 2 * max(radii)

    def count_neighbours(block: pa.Table, offset: int) -> pa.Table:
        vectors = to_matrix(block["vector"])
        size = len(block)
        expanded_vectors = metric.spelled_out(block, block)
        return pa.concat_tables(
            pa.table(
                {
                    "id": block["id"],
                    "node": layer * num_points + offset + np.arange(size),
                    "eps": np.full(size, eps),
                    "vector": to_lists(
                        np.column_stack([vectors, np.full(size, layer * layer_spacing)])
                    ),
                    "block": np.full(size, layer * num_points + offset),
                    "weight": block["weight"],
                    "near": _sum_neighbour_weights(
                        within_radius(*expanded_vectors, eps), block
                    ),
                }
            )
            for layer, eps in enumerate(radii)
        )

    schema = f"{_POINT_SCHEMA}, weight bigint, near bigint"
    nodes = blocks.partition_into_blocks(
        points, num_points, count_neighbours, schema, sizes, metric
    )
    return materialize(nodes)


def _count_cross_block_neighbours(
    nodes: DataFrame, min_samples: int, sizes: SizeLimits, metric: DistanceMetric
) -> DataFrame:
    """Sum neighbour weights in other blocks as ``farther``, for nodes not yet known to be core."""

    def count_neighbours(block: pa.Table, probes: pa.Table) -> pa.Table:
        neighbour_weights = _sum_neighbour_weights(
            _neighbour_mask(block, probes, metric), block
        )
        counts = pa.table(
            {
                "block": probes["home"],
                "node": probes["node"],
                "farther": neighbour_weights,
            }
        )
        return counts.filter(neighbour_weights > 0)

    source_block = col("block")
    unresolved_probes = blocks.to_probes(
        nodes.filter(col("near") < min_samples),
        "node",
        source_block.alias("home"),
        reach=col("eps"),
        skip=(source_block, source_block),
    )
    routed = blocks.route_probes(
        unresolved_probes, blocks.compute_bounding_boxes(nodes), "block", sizes, metric
    )
    members = nodes.select("block", "vector", "weight")
    schema = "block bigint, node bigint, farther bigint"
    counts = blocks.visit(members, routed, count_neighbours, schema, sizes)
    return counts.groupBy("block", "node").agg(F.sum("farther").alias("farther"))


def _split_into_local_clusters(
    nodes: DataFrame,
    cross_block_counts: DataFrame,
    min_samples: int,
    metric: DistanceMetric,
) -> DataFrame:
    """Add ``is_core`` and make each local cluster a block, identified by its lowest node id.

    Each non-core node becomes a block of its own.
    """

    def split_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        (vectors, _), eps = metric.spelled_out(block, block), block["eps"][0].as_py()
        labels, neighbour_weights = (
            block[column].to_numpy().copy() for column in ("node", "near")
        )
        neighbour_weights[
            labels.searchsorted(block_counts["node"].to_numpy())
        ] += block_counts["farther"].to_numpy()
        is_core = neighbour_weights >= min_samples

        unvisited = np.flatnonzero(is_core)
        while len(unvisited):
            label = labels[unvisited[0]]
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                is_reached = within_radius(
                    vectors[frontier], vectors[unvisited], eps
                ).any(axis=0)
                frontier = unvisited[is_reached]
                unvisited = unvisited[~is_reached]
                labels[frontier] = label
        passthrough_cols = {
            column: block[column] for column in ("id", "node", "eps", "vector")
        }
        return pa.table(passthrough_cols | {"block": labels, "is_core": is_core})

    # This stage is CPU-heavy for its data size, so stop Spark from coalescing partitions by size.
    num_partitions = max(nodes.rdd.getNumPartitions(), 1)
    grouped_nodes, grouped_counts = (
        side.toDF(*side.columns).repartition(num_partitions, "block").groupBy("block")
        for side in (nodes, cross_block_counts)
    )
    return grouped_nodes.cogroup(grouped_counts).applyInArrow(
        split_block, f"{_POINT_SCHEMA}, is_core boolean"
    )


def _merge_local_clusters(
    nodes: DataFrame, num_points: int, sizes: SizeLimits, metric: DistanceMetric
) -> tuple[DataFrame, DataFrame]:
    """Return the local clusters with their merged ``label``, and the full pass's adjacency pairs."""
    block = col("block")
    label = col("label")
    core_nodes = nodes.filter("is_core")
    local_clusters = materialize(
        blocks.compute_bounding_boxes(core_nodes, "eps", "id").withColumn(
            "label", block
        )
    )
    labelled = nodes.withColumn("label", block)
    for fraction in sizes.sample_shares(num_points):
        sample = labelled.filter(col("is_core") & blocks.in_sample("id", fraction))
        adjacency = _find_adjacent_clusters(
            sample, label, core_nodes, local_clusters, sizes, metric
        )
        local_clusters = materialize_table(_merge(local_clusters, adjacency))
        labelled = join_dimension(
            nodes, local_clusters.select(block, label), ["block"], spread_by=["node"]
        )
        labelled = labelled.withColumn("label", coalesce(label, block))

    # All core points probe in the full pass, so each edge need only be found from the higher label.
    skip_to = when(col("is_core"), _MAX_LABEL).otherwise(label)
    adjacency = materialize(
        _find_adjacent_clusters(
            labelled, skip_to, core_nodes, local_clusters, sizes, metric
        )
    )
    return (
        materialize(
            _merge(local_clusters.drop("low", "high"), adjacency.filter("is_core"))
        ),
        adjacency,
    )


def _find_adjacent_clusters(
    nodes: DataFrame,
    skip_to: Column,
    core_nodes: DataFrame,
    local_clusters: DataFrame,
    sizes: SizeLimits,
    metric: DistanceMetric,
) -> DataFrame:
    """Pair each node's ``label`` with the ``block`` of every local cluster within its radius.

    A node skips local clusters with labels from its own up to ``skip_to``. A non-core node uses
    its own block id as its label.
    """

    def find_edges(local_cluster: pa.Table, probes: pa.Table) -> pa.Table:
        columns = ["label", "is_core", "block"]
        return (
            _filter_probes_in_range(local_cluster, probes, metric)
            .group_by(columns, use_threads=False)
            .aggregate([])
        )

    skip = (col("label"), skip_to)
    probes = blocks.to_probes(nodes, "label", "is_core", reach=col("eps"), skip=skip)
    routed = blocks.route_probes(probes, local_clusters, "label", sizes, metric)
    schema = "label bigint, is_core boolean, block bigint"
    return blocks.visit(
        core_nodes.select("block", "vector"), routed, find_edges, schema, sizes
    )


def _merge(local_clusters: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Relabel each local cluster with the minimum label in its connected component."""
    edges = local_clusters.select("block", "label").union(
        adjacency.select("block", "label")
    )
    return local_clusters.drop("label").join(
        connected_components(edges).toDF("block", "label"), "block"
    )


def _assign_cluster_ids(local_clusters: DataFrame) -> DataFrame:
    """Return the final ``cluster`` id of each local cluster."""
    min_core_ids = local_clusters.groupBy("eps", "label").agg(F.min("id").alias("id"))
    cluster_ids = number_rows(min_core_ids, ["eps"], ["id"], "cluster")
    cluster_ids = cluster_ids.select("label", col("cluster").cast("int"))
    return join_dimension(
        local_clusters, cluster_ids, ["label"], spread_by=["block"]
    ).select("block", "cluster")


def _iter_progressive_samples(
    core_points: DataFrame, sizes: SizeLimits, metric: DistanceMetric
) -> Iterator[DataFrame]:
    """Yield increasingly large samples of the core points in single-cluster blocks, then the full set."""

    def split_by_cluster(block: pa.Table, offset: int) -> pa.Table:
        _, cluster_indices = np.unique(block["cluster"].to_numpy(), return_inverse=True)
        return block.append_column("block", pa.array(offset + cluster_indices))

    schema = "id bigint, vector array<double>, cluster int, block bigint"
    for fraction in sizes.sample_shares(core_points.count()):
        sample = core_points.filter(blocks.in_sample("id", fraction)).drop("block")
        yield materialize(
            blocks.partition_into_blocks(
                sample, sample.count(), split_by_cluster, schema, sizes, metric
            )
        )
    yield core_points


def _neighbour_mask(
    block: pa.Table, probes: pa.Table, metric: DistanceMetric
) -> np.ndarray:
    """Return a mask of the (probe, block point) pairs within the search radius.

    All probes of a block belong to the same clustering, so they share one radius.
    """
    radius = probes["reach"][0].as_py()
    return within_radius(*metric.spelled_out(probes, block), radius)


def _sum_neighbour_weights(neighbour_mask: np.ndarray, block: pa.Table) -> np.ndarray:
    return np.einsum("ij,j->i", neighbour_mask, block["weight"].to_numpy())


def _filter_probes_in_range(
    block: pa.Table, probes: pa.Table, metric: DistanceMetric
) -> pa.Table:
    return probes.filter(_neighbour_mask(block, probes, metric).any(axis=1))
