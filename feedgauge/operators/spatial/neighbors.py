"""Distributed k-nearest-neighbour search for every point."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    posexplode,
    sort_array,
    struct,
)

from feedgauge.operators.ordering import top_k
from feedgauge.operators.spatial import blocks
from feedgauge.operators.spatial.arrays import nearest, to_lists
from feedgauge.operators.spatial.blocks import DEFAULT_SIZES, SizeLimits
from feedgauge.operators.spatial.metric import EUCLIDEAN_METRIC, DistanceMetric
from feedgauge.runtime import materialize, materialize_table

_LOCAL_KNN_SCHEMA = (
    "id bigint, vector array<double>, block bigint, "
    "neighbor_id array<bigint>, distance array<double>, bound double"
)
# Number of neighbour entries that use about as much task memory as one point.
_NEIGHBORS_PER_POINT = 8


def find_nearest_neighbors(
    points: DataFrame,
    k: int,
    slack: float = 1.0,
    sizes: SizeLimits = DEFAULT_SIZES,
    metric: DistanceMetric = EUCLIDEAN_METRIC,
) -> DataFrame:
    """Explode ``build_neighbor_lists`` into ``id``, ``rank``, ``neighbor_id``, ``distance`` rows."""
    neighbor_lists = build_neighbor_lists(points, k, slack, sizes, metric)
    exploded = neighbor_lists.select(
        "id", posexplode("neighbors").alias("index", "neighbor")
    )
    rank = (col("index") + 1).alias("rank")
    return exploded.select("id", rank, "neighbor.neighbor_id", "neighbor.distance")


def build_neighbor_lists(
    points: DataFrame,
    k: int,
    slack: float = 1.0,
    sizes: SizeLimits = DEFAULT_SIZES,
    metric: DistanceMetric = EUCLIDEAN_METRIC,
) -> DataFrame:
    """Return each point's ``id``, ``block`` and ``k`` nearest ``neighbors``, sorted by distance.

    The distance to a point's k-th neighbour within its own block bounds the search radius: only
    blocks within that radius can contain a closer neighbour. With the default ``slack`` the result
    is exact. A larger value divides the radius by ``slack``, so each returned distance is at most
    ``slack`` times the true distance at that rank (Arya et al., JACM 1998).
    """
    if k < 1 or slack < 1:
        raise ValueError(f"k and slack must be at least 1, not {k} and {slack}")

    def search_own_block(block: pa.Table, block_id: int) -> pa.Table:
        indices, distances = nearest(
            *metric.spelled_out(block, block), k, same_rows=True
        )
        return pa.table(
            {
                "id": block["id"],
                "vector": block["vector"],
                "block": np.full(len(block), block_id),
                "neighbor_id": to_lists(block["id"].to_numpy()[indices]),
                "distance": to_lists(distances),
                "bound": (
                    distances.max(axis=1)
                    if len(block) > k
                    else np.full(len(block), np.inf)
                ),
            }
        )

    def search_other_block(block: pa.Table, probes: pa.Table) -> pa.Table:
        indices, distances = nearest(*metric.spelled_out(probes, block), k)
        rows, columns = np.nonzero(distances < probes["bound"].to_numpy()[:, None])
        return pa.table(
            {
                "id": probes["id"].take(rows),
                "neighbor_id": block["id"].to_numpy()[indices[rows, columns]],
                "distance": distances[rows, columns],
            }
        )

    points, n_points = points.select("id", "vector"), points.count()
    local_knn = materialize(
        blocks.partition_into_blocks(
            points, n_points, search_own_block, _LOCAL_KNN_SCHEMA, sizes, metric
        )
    )
    probes = blocks.to_probes(
        local_knn.filter(col("bound") > 0),
        "id",
        "bound",
        reach=col("bound") / slack,
        skip=(col("block"), col("block")),
    )
    routed_probes = blocks.route_probes(
        probes, blocks.compute_bounding_boxes(local_knn), "block", sizes, metric
    )
    remote_matches = blocks.visit(
        local_knn.select("id", "vector", "block"),
        routed_probes,
        search_other_block,
        "id bigint, neighbor_id bigint, distance double",
        sizes,
    )
    remote_matches = materialize_table(remote_matches)
    workload = (
        n_points * min(k, sizes.block_rows) + remote_matches.count()
    ) // _NEIGHBORS_PER_POINT
    local_knn, remote_matches = (
        blocks.repartition_by_workload(df, ["id"], workload, sizes)
        for df in (local_knn, remote_matches)
    )
    neighbor_cols = ["distance", "neighbor_id"]
    remote_knn = (
        top_k(remote_matches, ["id"], neighbor_cols, k)
        .groupBy("id")
        .agg(collect_list(struct(*neighbor_cols)).alias("nearer"))
    )
    candidates = concat(arrays_zip(*neighbor_cols), coalesce("nearer", array()))
    k_nearest = F.slice(sort_array(candidates), 1, k)
    return local_knn.join(remote_knn, "id", "left").select(
        "id", "block", k_nearest.alias("neighbors")
    )
