"""File exports of collected posts, partitioned by collection run.

Writing a batch overwrites that batch's partitions and leaves all other batches unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, md5, when
from pyspark.sql.types import StructType

from feedgauge.functions.names import escape_name, unescape_name
from feedgauge.operators.ordering import sort_within_slices, with_row_number
from feedgauge.runtime import materialize, run_concurrently, get_shuffle_partitions
from feedgauge.schemas import RUN_FILE, THEME_FILE
from feedgauge.sources import folders
from feedgauge.sources.csv_folders import (
    write_partitioned_csv,
    list_partition_values,
    read_partitioned_csv,
)

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"
_NO_THEME = "_none"
_PARTITION_COLUMNS = {"runs": ("run",), "themes": ("run", "search")}

# Only batches with more rows than this are split across tasks, and therefore across files.
_SPLIT_THRESHOLD_ROWS = 2_000

# Stop Hadoop from writing a hidden checksum file next to every small file on local file systems.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class BatchExports:
    """Reader and writer for the three collection outputs under ``path``.

    * ``runs/run=<batch>``: CSV with all posts of a batch.
    * ``themes/run=<batch>/search=<theme>``: CSV with one theme's posts and a row index.
    * ``parquet/run=<batch>``: the posts with all their columns, for the load job.
    """

    spark: SparkSession
    path: str

    def replace(self, posts: DataFrame, batches: DataFrame) -> None:
        """Overwrite each ``batch`` in ``batches`` with its rows in ``posts``, in all three outputs.

        No partition is created for a batch without posts. An existing one is truncated.
        """
        self._empty(
            batches.select("batch").subtract(posts.select("batch")), posts.schema
        )
        run_concurrently(
            self.spark, lambda write: write(posts), [self.write_csv, self.write_parquet]
        )

    def write_csv(self, posts: DataFrame) -> None:
        """Write both CSV layouts. ``posts`` must be unique on ``batch`` and ``row_pos``."""
        partition_columns = (
            _encode_run_column().alias("run"),
            _search().alias("search"),
        )
        keyed_df = posts.select(*partition_columns, "row_pos", *RUN_FILE.names)
        # Opening many small files is the main cost, so partitions are not coalesced by size.
        row_bucket = floor(col("row_pos") / _SPLIT_THRESHOLD_ROWS)
        partitioned_df = keyed_df.repartitionByRange(
            get_shuffle_partitions(posts), "run", row_bucket
        )
        sorted_df = sort_within_slices(partitioned_df, ["run", "search"], ["row_pos"])

        runs_df = sorted_df.sortWithinPartitions("run", "row_pos").select(
            "run", *RUN_FILE.names
        )
        themes_df = (
            with_row_number(sorted_df, ["run", "search"], "row_index")
            .sortWithinPartitions("run", "search", "row_index")
            .select("run", "search", *THEME_FILE.names)
        )
        layouts = {"runs": runs_df, "themes": themes_df}

        def write_layout(layout: str) -> None:
            self._clear(sorted_df, layout)
            write_partitioned_csv(
                layouts[layout], f"{self.path}/{layout}", _PARTITION_COLUMNS[layout]
            )

        run_concurrently(self.spark, write_layout, layouts)

    def read_runs(self) -> DataFrame:
        """Read the per-batch CSV output, with each row's ``batch``."""
        df = read_partitioned_csv(
            self.spark, f"{self.path}/runs", RUN_FILE, _PARTITION_COLUMNS["runs"]
        )
        return df.select(_decode_batch_column(), *RUN_FILE.names)

    def read_themes(self) -> DataFrame:
        """Read the per-theme CSV output, with each row's ``batch`` and ``row_index``."""
        df = read_partitioned_csv(
            self.spark, f"{self.path}/themes", THEME_FILE, _PARTITION_COLUMNS["themes"]
        )
        return df.select(
            _decode_batch_column(), col("row_index").cast("bigint"), *RUN_FILE.names
        )

    def write_parquet(self, posts: DataFrame) -> None:
        """Write all columns of ``posts`` to Parquet, partitioned by run."""
        keyed_df = posts.withColumn("run", _encode_run_column()).hint(
            "rebalance", "run"
        )
        self._replace_batches(
            keyed_df.write.format("parquet").partitionBy("run"), "parquet"
        )

    def _replace_batches(self, writer: DataFrameWriter, layout: str) -> None:
        overwrite_partitions(self.spark, writer, f"{self.path}/{layout}")

    def _empty(self, batches: DataFrame, schema: StructType) -> None:
        partition_dirs = folders.find(
            self.spark, self.path, "{runs,themes,parquet}/run=*"
        )
        if not partition_dirs:
            return
        existing_df = self.spark.createDataFrame(
            [partition_dir.split("/run=") for partition_dir in partition_dirs],
            ["name", "run"],
        )
        stale_df = materialize(
            existing_df.join(batches.select(_encode_run_column().alias("run")), "run")
        )
        if stale_df.isEmpty():
            return
        stale_runs_df = stale_df.filter(col("name") == "runs").select("run")
        self._leave_headers(stale_runs_df, RUN_FILE, "runs")
        self._clear(stale_df, "themes")
        # A partitioned write skips empty partitions, so overwrite each directory individually.
        empty_writer = self.spark.read.schema(schema).parquet().write.mode("overwrite")
        for row in stale_df.filter(col("name") == "parquet").toLocalIterator():
            empty_writer.parquet(f"{self.path}/parquet/run={row.run}")

    def _clear(self, df: DataFrame, layout: str) -> None:
        """Truncate a CSV layout's existing partitions for the runs in ``df``."""
        if not folders.find(self.spark, self.path, layout):
            return
        existing_df = list_partition_values(self.spark, f"{self.path}/{layout}", "run")
        stale_df = existing_df.join(df.select("run").distinct(), "run", "left_semi")
        # Spark only overwrites partitions that receive rows, so write a marker that readers skip.
        marker_writer = (
            stale_df.withColumn("line", lit("")).write.format("text").partitionBy("run")
        )
        self._replace_batches(
            marker_writer.option("mapreduce.output.basename", "_replaced"), layout
        )

    def _leave_headers(
        self, partitions_df: DataFrame, schema: StructType, layout: str
    ) -> None:
        # The CSV writer skips empty partitions, so write the header as a line of text instead.
        headers_df = partitions_df.withColumn("header", lit(",".join(schema.names)))
        self._replace_batches(
            headers_df.write.format("text").partitionBy(*partitions_df.columns), layout
        )


def overwrite_partitions(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> None:
    """Save with dynamic partition overwrite, replacing only the partitions that receive rows."""
    # Overwrite mode swaps partition directories one at a time, which the first write can skip.
    mode = "overwrite" if folders.find(spark, path, "*") else "append"
    writer.mode(mode).options(
        partitionOverwriteMode="dynamic", **_NO_CHECKSUM_OPTIONS
    ).save(path)


def _encode_run_column() -> Column:
    return escape_name(col("batch"))


def _decode_batch_column() -> Column:
    return unescape_name(col("run")).alias("batch")


def _search() -> Column:
    """Encode the theme as a partition value. Unsafe names are hashed; rows keep the original."""
    theme = col("theme")
    return (
        when(theme.rlike(_SAFE_NAME_PATTERN), theme)
        .when(theme != "", concat(lit("_"), md5(theme)))
        .otherwise(_NO_THEME)
    )
