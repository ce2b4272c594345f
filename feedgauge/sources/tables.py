"""Read and write Parquet tables. Reads always use an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.schemas import INPUT_TABLES
from feedgauge.sources import folders


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``, dropping any additional partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{folder}/{name}.parquet", INPUT_TABLES[name])


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    folders.replace(df.sparkSession, df.write.format("parquet"), path)
    return read_parquet(df.sparkSession, path, df.schema)
