"""Spark runtime helpers for shared scratch storage, materialization and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 12
_MAX_BYTES_PER_TASK = 4 << 30
_MAX_PARTITIONS = 2**31 - 1

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run as threads in one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def prepare_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint dir if needed.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedgauge-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{prepare_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    prepare_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table, allowing column pruning and predicate pushdown.

    Iterative jobs also need this instead of ``materialize``. A checkpoint inherits its plan's size
    estimate and joins multiply the estimates, so after a few iterations they have millions of
    digits and query planning stalls. A table reports its actual size.

    The table is written to a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "table")
    df.write.mode("errorifexists").parquet(path, compression=compression)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count, or the default parallelism if higher."""
    spark = df.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Large inputs already have enough partitions and are never shuffled. Neither are streams.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan before a sketch or top-k whose partial results are merged in a single task.

    Each task reads at most a few gigabytes, which limits the cost of retries and stragglers.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.coalesce(
        min(
            max(get_shuffle_partitions(df), size_bytes // _MAX_BYTES_PER_TASK),
            _MAX_PARTITIONS,
        )
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs do not leave cores idle.

    The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
