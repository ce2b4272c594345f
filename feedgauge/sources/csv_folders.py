"""Read and write partitioned CSV tables made up of many small files.

On local or mounted file systems, Hadoop spawns a process for every file and directory it creates,
and Spark commits and lists them all on the driver. To avoid that overhead, tasks write, list and
read those files directly. Other file systems use Spark's built-in writer and reader.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    ifnull,
    lit,
    make_valid_utf8,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedgauge.runtime import get_shuffle_partitions
from feedgauge.sources import files, folders
from feedgauge.sources.csv_files import csv_writer, read_csv

_BATCH_CHARACTERS = 1 << 20
_LONGEST_FIELD = 2**31 - 1


def with_partition_columns(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` with the given partition columns appended as strings."""
    return StructType([*schema, *(StructField(name, StringType()) for name in names)])


def list_partition_values(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Return the existing values of the top-level partition column ``key``."""
    values = [name.partition("=")[2] for name in folders.find(spark, path, f"{key}=*")]
    return spark.createDataFrame(pa.table({key: pa.array(values, pa.string())}))


def write_partitioned_csv(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write rows to ``<key>=<value>/...`` directories, which must not contain CSV files yet.

    ``rows`` must be sorted by ``keys`` within each partition, and key values must be path-safe.
    """
    uri = files.resolve_uri(rows.sparkSession, path)
    if _is_mounted(uri):
        data_columns = [name for name in rows.columns if name not in keys]
        partition_dir = concat_ws("/", *(concat(lit(f"{key}="), key) for key in keys))
        record = concat_ws(
            ",", *(_format_csv_field(col(name).cast("string")) for name in data_columns)
        )
        line = make_valid_utf8(concat(record, lit("\n"))).cast("binary")
        write_partition = partial(_write_files, uri, ",".join(data_columns) + "\n")
        lines_df = rows.select(partition_dir.alias("folder"), line.alias("line"))
        lines_df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
            "append"
        ).save()
        # The data is already written, so Spark's writer only needs to add the success marker.
        rows = rows.limit(0)
    csv_writer(rows).partitionBy(*keys).mode("append").save(path)


def read_partitioned_csv(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read the string columns of ``schema`` and the first partition key.

    Empty strings are read as null.
    """
    uri = files.resolve_uri(spark, path)
    first_key = keys[0]
    if not (_is_mounted(uri) and folders.find(spark, path, f"{first_key}=*")):
        return read_csv(spark, path, with_partition_columns(schema, *keys)).select(
            *schema.names, first_key
        )
    partitions_df = list_partition_values(spark, path, first_key)
    output_schema = with_partition_columns(schema, first_key)
    return (
        partitions_df.repartition(get_shuffle_partitions(partitions_df), first_key)
        .mapInArrow(
            partial(_list_files, f"{uri}/{first_key}="), "value string, file string"
        )
        .repartition(get_shuffle_partitions(partitions_df), "file")
        .mapInArrow(partial(_read_files, output_schema.names), output_schema)
    )


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _format_csv_field(value: Column) -> Column:
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    needs_quotes = (value == "") | value.rlike('[",\r\n]')
    return when(needs_quotes, quoted).otherwise(ifnull(value, lit("")))


def _write_files(
    uri: str, header: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # File names are deterministic, so a retried task does not duplicate rows.
    file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
    file_count = 0
    for partition_dir, partition_rows in groupby(
        files.iter_rows(batches), itemgetter(0)
    ):
        with files.create(f"{uri}/{partition_dir}", file_name) as stream:
            stream.write(header.encode())
            for _, line in partition_rows:
                stream.write(line)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _list_files(
    prefix: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_values = (value for (value,) in files.iter_rows(batches))
    partition_files = (
        (value, file)
        for value in partition_values
        for file in files.list_data_files(prefix + value)
    )
    return _to_record_batches(["value", "file"], partition_files)


def _read_files(
    names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_LONGEST_FIELD)
    rows = (
        (*record, value)
        for value, file in files.iter_rows(batches)
        for record in _read_records(file)
    )
    return _to_record_batches(names, rows)


def _read_records(uri: str) -> Iterator[list[str]]:
    with io.TextIOWrapper(
        files.open_file(uri), "utf-8", "replace", newline=""
    ) as stream:
        records = filter(None, csv.reader(stream))
        next(records, None)
        yield from records


def _to_record_batches(
    names: list[str], rows: Iterator[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    def take_batch() -> Iterator[Sequence[str]]:
        num_chars = 0
        while num_chars < _BATCH_CHARACTERS and (row := next(rows, None)):
            num_chars += len(row) + sum(map(len, row))
            yield row

    while columns := list(zip(*take_batch(), strict=True)):
        arrays = [
            pa.array([text or None for text in column], pa.string())
            for column in columns
        ]
        yield pa.record_batch(arrays, names)
