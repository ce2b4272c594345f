"""A non-linear 2D embedding that preserves nearest neighbours.

Points are initialised on an even grid, ordered by their first two principal components. Each
iteration moves every point towards its neighbours in the exact k-nearest-neighbour graph. As in
t-SNE (van der Maaten and Hinton, JMLR 2008), attraction decays with distance in the embedding, so
clusters contract locally and leave gaps between them. The kernel bandwidth shrinks with every
iteration: clusters form first, then the positions within them are refined.

The graph is partitioned into *tiles* of consecutive blocks, so most edges stay within one tile.
Each iteration is one shuffle of serialised messages: a tile sends its positions and velocities to
itself, and sends each other tile the positions of the points that have an edge into that tile.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, row_number, stack

from feedgauge.operators.ordering import number_rows
from feedgauge.operators.spatial.arrays import squared_norms
from feedgauge.operators.spatial.blocks import DEFAULT_SIZES, ProbeFunction, SizeLimits
from feedgauge.operators.spatial.metric import EUCLIDEAN_METRIC, DistanceMetric
from feedgauge.operators.spatial.neighbors import build_neighbor_lists
from feedgauge.operators.spatial.projection import compute_pca_projection
from feedgauge.runtime import materialize_table, get_shuffle_partitions

NUM_NEIGHBORS = 10
NUM_ITERATIONS = 16

# Attraction is weak when only one of two points has the other among its nearest neighbours.
_NON_MUTUAL_EDGE_WEIGHT = 0.03
# Initial kernel bandwidth: the distance, in grid spacings, at which attraction is halved.
_INITIAL_STEP_SIZE = 10
_STEP_SIZE_DECAY = 0.9
_MOMENTUM = 0.5

_BLOCKS_PER_TILE = 8
_EDGES_PER_TASK = 1 << 21
_CHECKPOINT_INTERVAL = 4
_MESSAGE_SCHEMA = "tile bigint, sender bigint, numbers binary"
# Sender ID for a tile's message to itself. It sorts before all other senders.
_SELF_SENDER_ID = -1


def compute_neighbor_embedding(
    points: DataFrame,
    sizes: SizeLimits = DEFAULT_SIZES,
    metric: DistanceMetric = EUCLIDEAN_METRIC,
    steps: int = NUM_ITERATIONS,
) -> DataFrame:
    """Return each point's ``id`` and coordinates ``dim1``, ``dim2``, roughly in [-0.5, 0.5]."""
    n_points = points.count()
    grid_size = math.isqrt(n_points) + 1
    positions = _initialize_grid_layout(
        compute_pca_projection(points, metric), grid_size
    )
    if n_points > 1:
        neighbor_lists = build_neighbor_lists(points, NUM_NEIGHBORS, 1.0, sizes, metric)
        neighbor_lists = materialize_table(
            neighbor_lists.select("id", "block", "neighbors.neighbor_id")
        )
        tile = floor(F.min("block") / (_BLOCKS_PER_TILE * sizes.block_rows)).alias(
            "tile"
        )
        nodes = materialize_table(
            positions.join(neighbor_lists.groupBy("id").agg(tile), "id")
        )
        positions = _optimize_layout(
            nodes,
            materialize_table(_build_tile_graphs(nodes, neighbor_lists, n_points)),
            steps,
        )
    dim1, dim2 = (col(axis) / grid_size - 0.5 for axis in "xy")
    return positions.select("id", dim1.alias("dim1"), dim2.alias("dim2"))


def _initialize_grid_layout(projected: DataFrame, grid_size: int) -> DataFrame:
    """Place points on a square grid column by column, with about sqrt(n) points per column."""
    ranked = number_rows(projected, [], ["dim1", "id"], "node")
    ranked = ranked.withColumn("x", col("node") / grid_size)
    grid_row = row_number().over(Window.partitionBy(floor("x")).orderBy("dim2", "id"))
    return ranked.select("id", "node", "x", (grid_row - 0.5).alias("y"))


def _build_tile_graphs(
    nodes: DataFrame, neighbor_lists: DataFrame, n_points: int
) -> DataFrame:
    """Return one row per ``tile`` with the serialised ``graph`` of edges incident to its nodes."""
    neighbor_nodes = nodes.select("id", "tile", "node").toDF(
        "neighbor_id", "other_tile", "other"
    )
    src_cols = ("tile", "node")
    dst_cols = ("other_tile", "other")
    n_partitions = max(
        get_shuffle_partitions(nodes),
        math.ceil(2 * NUM_NEIGHBORS * n_points / _EDGES_PER_TASK),
    )
    return (
        neighbor_lists.join(nodes, "id")
        .select(*src_cols, explode("neighbor_id").alias("neighbor_id"))
        .join(neighbor_nodes, "neighbor_id")
        .select(
            stack(lit(2), *src_cols, *dst_cols, *dst_cols, *src_cols).alias(
                *src_cols, *dst_cols
            )
        )
        .repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(_serialize_tile_graph, "tile bigint, graph binary")
    )


def _serialize_tile_graph(edges: pa.Table) -> pa.Table:
    """Serialise a tile's edges, indexing nodes in message order: by sender, then by ``node``."""
    src_tile, src_node, dst_tile, dst_node = (
        column.to_numpy() for column in edges.columns
    )
    senders = np.concatenate([src_tile, dst_tile])
    senders[senders == src_tile[0]] = _SELF_SENDER_ID
    _, first_idx, inverse = np.unique(
        np.append(src_node, dst_node), return_index=True, return_inverse=True
    )
    order = senders[first_idx].argsort(kind="stable")
    n_nodes = len(first_idx)
    src_idx, dst_idx = order.argsort()[inverse].reshape(2, -1)

    edge_keys, edge_counts = np.unique(src_idx * n_nodes + dst_idx, return_counts=True)
    src_idx, dst_idx = np.divmod(edge_keys, n_nodes)
    dst_owners = senders[first_idx[order]][dst_idx]
    receivers, send_idx = np.divmod(
        np.unique((dst_owners * n_nodes + src_idx)[dst_owners != _SELF_SENDER_ID]),
        n_nodes,
    )

    arrays = (np.bincount(src_idx), dst_idx, edge_counts, receivers, send_idx)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, *(a.astype(np.min_scalar_type(a.max(initial=0))) for a in arrays)
    )
    return pa.table({"tile": src_tile[:1], "graph": [buffer.getvalue()]})


def _optimize_layout(nodes: DataFrame, graphs: DataFrame, steps: int) -> DataFrame:
    """Run ``steps`` iterations and return each node's ``id`` with its final ``x`` and ``y``."""

    def build_initial_messages(graph: pa.Table, tile_nodes: pa.Table) -> pa.Table:
        positions = np.column_stack(
            tile_nodes.sort_by("node").select(["x", "y"]).columns
        )
        return _TileGraph(graph).messages(positions, np.zeros_like(positions))

    def decode_positions(tile_nodes: pa.Table, inbox: pa.Table) -> pa.Table:
        positions, _ = np.frombuffer(inbox["numbers"][0].as_py()).reshape(2, -1, 2)
        return pa.table(
            {
                "id": tile_nodes.sort_by("node")["id"],
                "x": positions[:, 0],
                "y": positions[:, 1],
            }
        )

    messages = _cogroup_by_tile(
        graphs, nodes.drop("id"), build_initial_messages, _MESSAGE_SCHEMA
    )
    for step in range(steps):
        messages = _run_layout_step(
            graphs, messages, _INITIAL_STEP_SIZE * _STEP_SIZE_DECAY**step
        )
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            messages = materialize_table(messages)
    states = messages.filter(col("sender") == _SELF_SENDER_ID)
    schema = "id bigint, x double, y double"
    return _cogroup_by_tile(nodes.drop("x", "y"), states, decode_positions, schema)


def _run_layout_step(
    graphs: DataFrame, messages: DataFrame, bandwidth: float
) -> DataFrame:
    def update_positions(graph: pa.Table, inbox: pa.Table) -> pa.Table:
        tile = _TileGraph(graph)
        local_state, *remote_positions = map(
            np.frombuffer, inbox.sort_by("sender")["numbers"].to_pylist()
        )
        positions, velocities = local_state.reshape(2, -1, 2)
        all_positions = np.concatenate([positions.ravel(), *remote_positions]).reshape(
            -1, 2
        )
        deltas = all_positions[tile.ends] - positions[tile.starts]
        weights = tile.strengths / (bandwidth**2 + squared_norms(deltas))
        forces = np.column_stack(
            [np.bincount(tile.starts, weights * delta) for delta in deltas.T]
        )
        velocities = (
            _MOMENTUM * velocities + forces / np.bincount(tile.starts, weights)[:, None]
        )
        return tile.messages(positions + velocities, velocities)

    return _cogroup_by_tile(graphs, messages, update_positions, _MESSAGE_SCHEMA)


def _cogroup_by_tile(
    left: DataFrame, right: DataFrame, func: ProbeFunction, schema: str
) -> DataFrame:
    return (
        left.groupBy("tile").cogroup(right.groupBy("tile")).applyInArrow(func, schema)
    )


class _TileGraph:
    """A tile's edges and message routing table, decoded from ``_serialize_tile_graph`` output."""

    def __init__(self, graph: pa.Table) -> None:
        arrays = np.load(io.BytesIO(graph["graph"][0].as_py()))
        degrees, self.ends, edge_counts, self._receivers, self._sent = arrays.values()
        self.starts = np.repeat(np.arange(len(degrees)), degrees)
        self.strengths = np.where(edge_counts > 1, 1.0, _NON_MUTUAL_EDGE_WEIGHT)
        self._name = graph["tile"][0].as_py()

    def messages(self, positions: np.ndarray, velocities: np.ndarray) -> pa.Table:
        """Build outgoing messages: full state for this tile, required positions for the others."""
        receivers, offsets = np.unique(self._receivers, return_index=True)
        payloads = [
            np.stack([positions, velocities]),
            *np.split(positions[self._sent], offsets)[1:],
        ]
        return pa.table(
            {
                "tile": [self._name, *receivers.tolist()],
                "sender": [_SELF_SENDER_ID, *[self._name] * len(receivers)],
                "numbers": [payload.tobytes() for payload in payloads],
            }
        )
