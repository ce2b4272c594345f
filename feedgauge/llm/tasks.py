"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedgauge.llm import ragged

# Sized so that the intermediate arrays for one sub-batch of text fit in the CPU cache.
SUB_BATCH_SIZE = 1 << 19
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    sub_batch_size: int = SUB_BATCH_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of the same length.

    ``func`` is called on sub-batches whose first argument has at most ``sub_batch_size`` bytes or
    elements. Rows are never split, so an oversized row is passed on its own.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_sub_batches(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in ragged.cut(ragged.row_sizes(columns[0]), sub_batch_size)
        ]
        release_memory()
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF in each filter on its result.
    return arrow_udf(apply_in_sub_batches, spark_type).asNondeterministic()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SUB_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` has at most ``size`` bytes or elements."""
    for batch in batches:
        for row_slice in ragged.cut(ragged.row_sizes(batch[column]), size):
            yield batch[row_slice]


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``size`` bytes.

    The executor and its Python worker each hold multiple copies of a batch, all off-heap.
    """
    previous_size = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        if previous_size is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_size)


def release_memory() -> None:
    """Return unused Arrow pool memory to the OS. Idle workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class, so the class need not be installed on executors."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object) -> None:
        # Pickle array buffers out-of-band to avoid an extra copy on both the sender and receiver.
        self._buffers = []
        self._pickled = cloudpickle.dumps(value, buffer_callback=self._buffers.append)

    def __reduce__(self) -> tuple:
        return partial(cloudpickle.loads, buffers=self._buffers), (self._pickled,)
