"""An archive with one CSV file per search, named by its theme and capture minute."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    replace,
    when,
)

from feedgauge.functions.aggregates import concat_ordered
from feedgauge.functions.names import escape_name, unescape_name
from feedgauge.operators.ordering import number_rows
from feedgauge.runtime import materialize, get_shuffle_partitions
from feedgauge.schemas import POST_FIELDS, THEME_FILE
from feedgauge.sources import files
from feedgauge.sources.batch_exports import overwrite_partitions
from feedgauge.sources.csv_files import read_csv
from feedgauge.sources.csv_folders import with_partition_columns

_HEADER = ",".join(["", *POST_FIELDS]) + "\n"
_EMPTY_FILE_CONTENT = '""\n'
_FILE_KEYS = ("run", "name")
_CHUNK_RECORDS = 1000
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ThemeArchive:
    """CSV files stored as ``<path>/run=<batch>/<theme>_HH_mm_dd_MM_yyyy.csv``, with escaped names.

    Each batch partition also contains text manifests that list its CSV files.
    """

    spark: SparkSession
    path: str

    def write(
        self, searches: DataFrame, posts: DataFrame, order_by: tuple[str, ...]
    ) -> None:
        """Overwrite the partitions of the batches in ``searches``, which has one row per file.

        Both inputs need ``batch`` and ``file_name`` columns. Posts are numbered and serialized into
        chunks in parallel. Each file is a single output stream, so one task writes all its chunks.
        """
        path_cols = {
            "run": escape_name(col("batch")),
            "name": escape_name(col("file_name")),
        }
        manifest = materialize(searches.withColumns(path_cols).select(*_FILE_KEYS))
        manifest_writer = (
            manifest.repartition("run").write.format("text").partitionBy("run")
        )
        overwrite_partitions(self.spark, manifest_writer, self.path)

        fields = concat_ws(
            ",", *(_quote_field(col(name)) for name in POST_FIELDS)
        ).alias("fields")
        records = posts.withColumns(path_cols).select(*_FILE_KEYS, *order_by, fields)
        # A manifest row has a null start, so it sorts before the chunks of its file.
        chunks = (
            _chunk_records(number_rows(records, _FILE_KEYS, order_by, "index"))
            .unionByName(manifest, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(posts), *_FILE_KEYS)
            .sortWithinPartitions(*_FILE_KEYS, "start")
            .select(*_FILE_KEYS, "page")
        )
        write_partition = partial(
            _write_files, files.resolve_uri(self.spark, self.path)
        )
        chunks.mapInArrow(write_partition, "name string").write.format("noop").mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        """Return each record with its ``batch`` and ``file_name``, plus one row per empty file."""

        def select_with_source(df: DataFrame, *columns: Column | str) -> DataFrame:
            name = unescape_name(col("_metadata.file_name")).alias("file_name")
            return df.select(unescape_name(col("run")).alias("batch"), name, *columns)

        read_options = {"pathGlobFilter": "*.csv"}
        records = read_csv(
            self.spark,
            self.path,
            with_partition_columns(THEME_FILE, "run"),
            **read_options,
        )
        lines = self.spark.read.schema("value string, run string").text(
            self.path, **read_options
        )
        empty_files = lines.filter(
            col("_metadata.file_size") == len(_EMPTY_FILE_CONTENT)
        )
        posts = select_with_source(
            records, col("row_index").cast("bigint"), *POST_FIELDS
        )
        return posts.unionByName(
            select_with_source(empty_files), allowMissingColumns=True
        )


def _quote_field(field: Column) -> Column:
    escaped = replace(field, lit('"'), lit('""'))
    return when(field != "", concat(lit('"'), escaped, lit('"'))).otherwise("")


def _chunk_records(indexed_df: DataFrame) -> DataFrame:
    """Concatenate consecutive records into chunks of at most ``_CHUNK_BYTES`` plus one record."""
    line = concat(col("index").cast("string"), lit(","), "fields", lit("\n")).alias(
        "line"
    )
    block = floor(col("index") / _CHUNK_RECORDS).alias("block")
    end_offset = F.sum(octet_length("line")).over(
        Window.partitionBy(*_FILE_KEYS, "block").orderBy("index")
    )
    return (
        indexed_df.select(*_FILE_KEYS, "index", block, line)
        .withColumn("part", floor(end_offset / _CHUNK_BYTES))
        .groupBy(*_FILE_KEYS, "block", "part")
        .agg(
            F.min("index").alias("start"),
            concat_ordered("line", "index", "").alias("page"),
        )
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (run, name), file_rows in groupby(
        files.iter_rows(batches), lambda row: row[:2]
    ):
        chunks = (chunk for _, _, chunk in file_rows if chunk)
        first_chunk = next(chunks, None)
        with files.create(f"{folder}/run={run}", name) as stream:
            for chunk in (
                chain([_HEADER, first_chunk], chunks)
                if first_chunk
                else [_EMPTY_FILE_CONTENT]
            ):
                stream.write(chunk.encode())
        yield pa.record_batch({"name": [name]})
