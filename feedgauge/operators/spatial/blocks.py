"""The spatial join that neighbour search and clustering are built on.

1. ``partition_into_blocks`` sorts the points along a space-filling curve and splits them into
   compact blocks. Blocks are split by row position, so they stay small even if most points coincide.
2. Most queries are resolved within the point's own block. An unresolved point becomes a *probe*,
   and ``route_probes`` replicates it to the blocks whose bounding box is within its search radius.
3. ``visit`` cogroups each block with its probes.

No step cross-joins all points or all blocks, and no task holds more than one region of points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    reduce,
    sequence,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from feedgauge.operators.joins import Dimension
from feedgauge.operators.ordering import number_rows
from feedgauge.operators.spatial.arrays import to_lists, to_matrix
from feedgauge.operators.spatial.geometry import (
    BoundingBoxes,
    compute_z_order_keys,
    iter_kd_tree_leaves,
)
from feedgauge.operators.spatial.metric import EUCLIDEAN_METRIC, DistanceMetric
from feedgauge.runtime import materialize, materialize_table, get_shuffle_partitions

_MIN_REGIONS = 8
_PROBES_PER_CALL = 1024
# A sampling pass is only worth its fixed cost if the full dataset is this many times larger.
_MIN_SAVING = 8

BlockFunction = Callable[[pa.Table, int], pa.Table]
ProbeFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class SizeLimits:
    """Limits on the work per block and per task. Exact results do not depend on them.

    Attributes:
        block_rows: Points per block, which are compared pairwise.
        region_rows: Points that one task holds while splitting them into blocks.
        visit_rows: Probes that one task processes against one block.
        broadcast_boxes: Maximum bounding boxes to broadcast; above this, routing uses shuffles.
        first_sample: Sample size for the first pass of a search that can terminate early.
        sample_growth: Factor by which the sample grows with each further pass.
        task_rows: Points and probes that one task sorts, on average.
    """

    block_rows: int = 1024
    region_rows: int = 65_536
    visit_rows: int = 16_384
    broadcast_boxes: int = 16_384
    first_sample: int = 4096
    sample_growth: int = 256
    task_rows: int = 131_072

    def sample_shares(self, count: int) -> Iterator[float]:
        """Yield increasing sample fractions of ``count`` points to try before the full pass."""
        sample_size = self.first_sample
        while _MIN_SAVING * sample_size < count:
            yield sample_size / count
            sample_size *= self.sample_growth


DEFAULT_SIZES = SizeLimits()


def in_sample(key: str, fraction: float) -> Column:
    """Return a predicate that deterministically samples a fraction of rows by hashing ``key``."""
    return pmod(xxhash64(key), lit(2**52)) < fraction * 2**52


def repartition_by_workload(
    df: DataFrame, keys: Sequence[str], rows: int, sizes: SizeLimits
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to a workload of ``rows`` points.

    Spark sizes tasks by their compressed input, and never exceeds the configured number of
    shuffle partitions.
    """
    if rows <= sizes.task_rows:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(rows / sizes.task_rows), cores), *keys)


def partition_into_blocks(
    points: DataFrame,
    count: int,
    block_func: BlockFunction,
    schema: str,
    sizes: SizeLimits,
    metric: DistanceMetric = EUCLIDEAN_METRIC,
) -> DataFrame:
    """Partition ``count`` points into blocks and apply ``block_func`` to each.

    ``block_func`` receives a block's rows and the number of points in all earlier blocks, which
    can serve as the block id. The partitioning depends only on the points and ``sizes``.
    """

    def process_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("position")
        offset = region["position"][0].as_py()
        region = region.drop_columns(["position", "region"])
        results = []
        for indices in iter_kd_tree_leaves(
            to_matrix(region["vector"]), sizes.block_rows
        ):
            results.append(block_func(region.take(indices), offset))
            offset += len(indices)
        return pa.concat_tables(results)

    @arrow_udf("binary")
    def z_order_key(vectors: pa.Array) -> pa.Array:
        return compute_z_order_keys(vectors, metric)

    keyed = points.withColumn("curve", z_order_key("vector"))
    numbered = number_rows(keyed, [], ["curve", "id"], "position").drop("curve")
    min_regions = min(_MIN_REGIONS, count // sizes.block_rows)
    num_regions = max(math.ceil(count / sizes.region_rows), min_regions, 1)
    region = (col("position") / max(count, 1) * num_regions).cast("int")
    # Assign regions to partitions round-robin; hashing so few keys would cause skew.
    num_partitions = min(
        num_regions,
        max(get_shuffle_partitions(points), math.ceil(count / sizes.task_rows)),
    )
    partitioned = numbered.withColumn("region", region).repartitionById(
        num_partitions, col("region")
    )
    return partitioned.groupBy("region").applyInArrow(process_region, schema)


def compute_bounding_boxes(members: DataFrame, *min_cols: str) -> DataFrame:
    """Compute each block's ``low`` and ``high`` corners, and its minimum of each of ``min_cols``."""

    def compute_partial_boxes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("block")
            _, starts = np.unique(sorted_batch["block"], return_index=True)
            vectors = to_matrix(sorted_batch["vector"])
            yield pa.record_batch(
                {
                    name: np.minimum.reduceat(sorted_batch[name], starts)
                    for name in ("block", *min_cols)
                }
                | {"low": to_lists(np.minimum.reduceat(vectors, starts))}
                | {"high": to_lists(np.maximum.reduceat(vectors, starts))}
            )

    def reduce_corners(corner_col: str, reduce_func: Callable[..., Column]) -> Column:
        def merge(acc: Column, corner: Column) -> Column:
            return zip_with(acc, corner, lambda x, y: reduce_func(x, y))

        corners = collect_list(corner_col)
        return reduce(corners, corners[0], merge).alias(corner_col)

    schema = _extend_schema(
        members.select("block", *min_cols), low="array<double>", high="array<double>"
    )
    partial_boxes = members.select("block", *min_cols, "vector").mapInArrow(
        compute_partial_boxes, schema
    )
    return partial_boxes.groupBy("block").agg(
        reduce_corners("low", least),
        reduce_corners("high", greatest),
        *(F.min(name).alias(name) for name in min_cols),
    )


def to_probes(
    points: DataFrame,
    *payload: Column | str,
    reach: Column,
    skip: tuple[Column, Column],
) -> DataFrame:
    """Build probes for ``route_probes`` that ignore boxes whose tag is in the ``skip`` range."""
    skip_from, skip_to = (bound.cast("bigint") for bound in skip)
    return points.select(
        *payload,
        "vector",
        reach.alias("reach"),
        skip_from.alias("skip_from"),
        skip_to.alias("skip_to"),
    )


def route_probes(
    probes: DataFrame,
    boxes: DataFrame,
    tag_col: str,
    sizes: SizeLimits,
    metric: DistanceMetric,
) -> DataFrame:
    """Replicate each probe to every block whose box is within ``reach`` and whose tag is not skipped."""
    tag_bounds = [
        col(tag_col).cast("bigint").alias(name) for name in ("tag_from", "tag_to")
    ]
    return _route_directly(
        probes, boxes.select("block", "low", "high", *tag_bounds), sizes, metric
    )


def visit(
    members: DataFrame,
    probes: DataFrame,
    meet: ProbeFunction,
    schema: StructType | str,
    sizes: SizeLimits,
) -> DataFrame:
    """Cogroup each block's members with the probes routed to it, and call ``meet`` per probe batch.

    Blocks without probes are not shuffled. Blocks with very many are replicated and their probes
    salted, to spread the load over several tasks.
    """

    def process_block(block: pa.Table, block_probes: pa.Table) -> pa.Table:
        starts = range(0, len(block_probes), _PROBES_PER_CALL)
        results = [
            meet(block, block_probes.slice(start, _PROBES_PER_CALL)) for start in starts
        ]
        return pa.concat_tables(results or [pa.table({})])

    probes = materialize(
        probes.withColumn("copy", xxhash64(monotonically_increasing_id()))
    )
    num_replicas = ceil(F.count("*") / sizes.visit_rows).alias("copies")
    replica_counts = Dimension(probes.groupBy("block").agg(num_replicas), ["block"])
    salted_probes = replica_counts.attach(probes, ["copy"], "inner").withColumn(
        "copy", pmod("copy", "copies")
    )
    replicated_members = replica_counts.attach(members, ["block"], "inner").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    keys = ["block", "copy"]
    row_count = probes.select().union(members.select()).count()
    # Both sides derive from the same points. Re-aliasing the columns avoids self-join ambiguity.
    grouped_members, grouped_probes = (
        repartition_by_workload(
            side.toDF(*side.columns), keys, row_count, sizes
        ).groupBy(*keys)
        for side in (replicated_members, salted_probes)
    )
    return grouped_members.cogroup(grouped_probes).applyInArrow(process_block, schema)


def _route_directly(
    probes: DataFrame, boxes: DataFrame, sizes: SizeLimits, metric: DistanceMetric
) -> DataFrame:
    collected_boxes = boxes.limit(sizes.broadcast_boxes + 1).toArrow()
    if len(collected_boxes) > sizes.broadcast_boxes:
        return _route_through_groups(probes, boxes, sizes, metric)
    # A broadcast value is serialized without its class definition, so use a plain tuple of arrays.
    boxes_broadcast = probes.sparkSession.sparkContext.broadcast(
        tuple(BoundingBoxes.of(collected_boxes))
    )
    min_tag = pc.min(collected_boxes["tag_from"]).as_py()
    max_tag = pc.max(collected_boxes["tag_to"]).as_py()
    has_unskipped_tags = (col("skip_from") > min_tag) | (col("skip_to") < max_tag)

    @arrow_udf("array<bigint>")
    def find_blocks_in_range(probe_batch: pa.Array) -> pa.Array:
        return BoundingBoxes(*boxes_broadcast.value).in_reach_of(
            pa.Table.from_struct_array(probe_batch), metric
        )

    probe_struct = struct("vector", "reach", "skip_from", "skip_to")
    return probes.filter(has_unskipped_tags).withColumn(
        "block", explode(find_blocks_in_range(probe_struct))
    )


def _route_through_groups(
    probes: DataFrame, boxes: DataFrame, sizes: SizeLimits, metric: DistanceMetric
) -> DataFrame:
    """Route probes to groups of boxes first and then to their children, as in a packed R-tree."""
    children = materialize_table(_group_boxes(materialize(boxes), sizes))
    corners = children.select("block", explode(array("low", "high")).alias("vector"))
    tag_ranges = children.groupBy("block").agg(
        F.min("tag_from").alias("tag_from"), F.max("tag_to").alias("tag_to")
    )
    routed_to_groups = _route_directly(
        probes, compute_bounding_boxes(corners).join(tag_ranges, "block"), sizes, metric
    )
    probe_cols = probes.columns

    def route_to_children(group: pa.Table, probe_batch: pa.Table) -> pa.Table:
        child_boxes = BoundingBoxes.of(
            group.drop_columns("block").rename_columns({"child": "block"})
        )
        return probe_batch.select(probe_cols).append_column(
            "block", child_boxes.in_reach_of(probe_batch, metric)
        )

    routed = visit(
        children,
        routed_to_groups,
        route_to_children,
        _extend_schema(probes, block="array<bigint>"),
        sizes,
    )
    return materialize_table(routed).withColumn("block", explode("block"))


def _group_boxes(boxes: DataFrame, sizes: SizeLimits) -> DataFrame:
    """Group consecutive boxes, making each one the ``child`` of a parent ``block``.

    Probes cannot skip a group with mixed tags, so boxes are grouped per tag as long as there are
    at most half as many tags as boxes.
    """
    num_boxes, num_tags = boxes.agg(F.count("*"), count_distinct("tag_from")).first()
    keys = ["tag_from"] if 2 * num_tags <= num_boxes else []
    group_size = max(
        min(math.ceil(num_boxes / sizes.broadcast_boxes), sizes.block_rows), 2
    )
    group_window = Window.partitionBy(*keys, floor(col("position") / group_size))
    numbered = number_rows(
        boxes.withColumnRenamed("block", "child"), keys, ["child"], "position"
    )
    return numbered.withColumn("block", F.min("child").over(group_window)).drop(
        "position"
    )


def _extend_schema(df: DataFrame, **dtypes: str) -> StructType:
    new_cols = {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    return df.withColumns(new_cols).schema.toNullable()
