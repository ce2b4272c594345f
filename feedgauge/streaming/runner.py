"""Helpers to read a landing directory as a stream and process all available data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.operators.arrivals import not_yet_stored
from feedgauge.runtime import materialize
from feedgauge.sources.commits import CommitLog


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path``, with at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], object], checkpoint: str
) -> None:
    """Call ``process_batch`` on each micro-batch of the available data, then stop.

    A failed batch raises and is replayed on the next run.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_new_records(
    log: CommitLog, batch_df: DataFrame, keys: Sequence[str]
) -> None:
    """Append one row for each key that is not already in the table.

    Deduplicating against the target table handles both duplicate deliveries and batches
    replayed after a failure, without unbounded streaming state.
    """
    new_records = batch_df.dropDuplicates(list(keys))
    if commits := log.commits():
        new_records = not_yet_stored(materialize(new_records), log.read(commits), keys)
    log.append(new_records)
