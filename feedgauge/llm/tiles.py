"""Tiled all-pairs comparison within groups of any size.

Each group is hash-partitioned into size-bounded slices, and each pair of slices forms a tile that
fits in one task. Most groups have a single slice and therefore a single tile. Larger groups are
first compared against a small sample of their members. Members close to the sample's consensus form
the *core* and match each other without pairwise comparison. Every other pair is compared in exactly
one tile. A group of near-duplicates thus takes linear time; only non-core members add pairwise cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import top_k
from feedgauge.runtime import materialize_table, get_shuffle_partitions

_TILE_KEYS = ("group", "low_slice", "high_slice")
_CORE_SAMPLE_SIZE = 5

CorePredicate = Callable[[pa.Table, pa.Table], np.ndarray]


def cores_and_tiles(
    members: DataFrame, is_core: CorePredicate, order: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the core members, and all members replicated to their tiles and sorted within each.

    ``members`` needs the columns ``doc_id``, ``copies`` (duplicate count), ``fill`` (fraction of a
    slice the member occupies), ``group`` and ``n_slices`` (the group's slice count). ``is_core``
    tests a batch of members against their group's sample. For core members, ``root`` is the core's
    minimum id and ``partners`` is the total ``copies`` of its other members. Within a tile, ``side``
    is -1 or 1 to distinguish the two slices, or 0 when a slice is paired with itself.
    """
    members = materialize_table(members)
    in_core = col("core")
    n_non_core_slices = col("n_open")
    n_slices = col("n_slices")
    defaults = {"core": False, "n_open": 1, "root": None, "core_copies": None}
    flagged = members.filter(n_slices == 1).withColumns(
        {k: lit(v) for k, v in defaults.items()}
    )
    if not (large_groups := members.filter(n_slices > 1)).isEmpty():
        flagged = flagged.unionByName(_mark_core_rows(large_groups, is_core))
    cores = flagged.filter(in_core).withColumn(
        "partners", col("core_copies") - col("copies")
    )

    # Non-core slices are numbered first and pair with every slice. Core slices come last.
    slice_id = when(
        in_core, n_non_core_slices + _slice(n_slices - n_non_core_slices)
    ).otherwise(_slice(n_non_core_slices))
    paired_slice_id = explode(
        sequence(lit(0), when(in_core, n_non_core_slices).otherwise(n_slices) - 1)
    )
    replicated = flagged.filter(n_non_core_slices > 0).withColumn(
        "met", paired_slice_id
    )
    replicated = replicated.select(
        *members.drop("fill", "n_slices").columns,
        least(slice_id, "met").alias("low_slice"),
        greatest(slice_id, "met").alias("high_slice"),
        signum(slice_id - col("met")).cast("tinyint").alias("side"),
    )
    # Tile cost is not proportional to byte size, so fix the partition count to prevent AQE coalescing.
    tiles = replicated.repartition(
        get_shuffle_partitions(replicated), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, order)
    return cores.filter(col("partners") > 0), tiles


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition so that no tile spans batches, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
        tile_starts = np.append(
            0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        )
        pending = [rows[tile_starts[-1] :]]
        if len(tile_starts) > 1:
            yield rows[: tile_starts[-1]], tile_starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _mark_core_rows(large_groups: DataFrame, is_core: CorePredicate) -> DataFrame:
    def add_core_flag(rows: pa.Table, samples: pa.Table) -> pa.Table:
        return rows.append_column("core", pa.array(is_core(rows, samples), pa.bool_()))

    sliced = large_groups.withColumn("slice", _slice(col("n_slices"))).drop("n_slices")
    samples = top_k(
        large_groups, ["group"], [xxhash64(*large_groups.columns)], _CORE_SAMPLE_SIZE
    )
    samples = materialize_table(samples).withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )
    cogrouped = sliced.groupBy("group", "slice").cogroup(
        samples.groupBy("group", "slice")
    )
    schema = sliced.withColumn("core", lit(True)).schema.toNullable()
    flagged = materialize_table(
        cogrouped.applyInArrow(add_core_flag, schema).drop("slice")
    )
    in_core = col("core")

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("fill")).otherwise(0)))

    group_stats = flagged.groupBy("group").agg(
        count_slices(~in_core).alias("n_open"),
        (count_slices(~in_core) + count_slices(in_core)).alias("n_slices"),
        F.min(when(in_core, col("doc_id"))).alias("root"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    return join_dimension(flagged, group_stats, ["group"], spread_by=["doc_id"])


def _slice(n_slices: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_slices)
