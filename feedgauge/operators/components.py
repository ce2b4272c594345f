"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from feedgauge.operators.joins import Dimension, join_dimension
from feedgauge.runtime import materialize, materialize_table

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is replaced by
    the node with the lowest hash among itself and its neighbours. Each step removes a constant
    fraction of the nodes, regardless of the graph's diameter. Once at most ``edges_per_task``
    edges remain, they are processed in a single task.
    """
    return _compute_components(
        materialize(edges_df.toDF("node", "other")), edges_per_task, step=0
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` in memory and return each node's smallest connected node.

    This is a vectorised union-find: it links each root to its smallest neighbouring root and
    applies path compression until no edge connects two trees.
    """
    roots, left, right = roots.copy(), roots[left], roots[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _compute_components(
    edges_df: DataFrame, edges_per_task: int, step: int
) -> DataFrame:
    if edges_df.count() <= edges_per_task:
        schema = edges_df.withColumnRenamed("other", "component").schema
        return edges_df.coalesce(1).mapInArrow(_label_small_graph, schema)

    representatives_df = materialize(_choose_representatives(edges_df, step))
    components_df = _compute_components(
        materialize_table(_contract_edges(edges_df, representatives_df)),
        edges_per_task,
        step + 1,
    )
    node_groups_df = join_dimension(
        representatives_df,
        components_df.toDF("proxy", "group"),
        ["proxy"],
        spread_by=["node"],
    )
    node_groups_df = materialize_table(
        node_groups_df.select("node", coalesce("group", "proxy").alias("group"))
    )
    labels_df = node_groups_df.groupBy("group").agg(F.min("node").alias("component"))
    return join_dimension(
        node_groups_df, labels_df, ["group"], spread_by=["node"]
    ).select("node", "component")


def _choose_representatives(edges_df: DataFrame, step: int) -> DataFrame:
    def hash_endpoint(endpoint: str) -> Column:
        return struct(xxhash64(lit(step), endpoint), col(endpoint).alias("proxy"))

    min_hash_node = F.min(least(hash_endpoint("node"), hash_endpoint("other")))
    bidirectional_df = edges_df.union(edges_df.select("other", "node"))
    return bidirectional_df.groupBy("node").agg(min_hash_node["proxy"].alias("proxy"))


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, then drop self-loops and duplicate edges."""
    lookup = Dimension(representatives_df, ["node"])
    reversed_df = (
        lookup.attach(edges_df, spread_by=["other"]).select("other", "proxy").distinct()
    )
    endpoints = ("proxy", "other")
    return (
        lookup.attach(reversed_df.toDF("node", "other"), spread_by=["other"])
        .filter(col("proxy") != col("other"))
        .select(least(*endpoints).alias("node"), greatest(*endpoints).alias("other"))
        .distinct()
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = pa.Table.from_batches(edge_batches).columns
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    left, right = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    roots = merge_roots(np.arange(len(nodes)), left, right)
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
