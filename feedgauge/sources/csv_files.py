"""Read and write RFC 4180 CSV: quotes are doubled; backslashes and whitespace are preserved."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedgauge.runtime import repartition_small_scan

_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_CORRUPT_RECORD_COLUMN = "_malformed"

# from_csv treats U+FFFF as the end of a record and leaks the remainder into the next row, so that
# character is escaped before parsing and restored afterwards.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that includes a header and preserves every character."""
    return df.write.format("csv").options(**_FILE_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read files written by ``csv_writer``. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_FILE_OPTIONS, multiLine="true", **options)
        .csv(path)
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary CSV files as one row each, with ``file_id``, ``file_name`` and ``content``.

    The id is a hash of the file path, so it is stable across runs.
    """
    files_df = spark.read.option("pathGlobFilter", "*.csv").text(path, wholetext=True)
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("value").alias("content"),
    )


def parse_files(
    files_df: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Parse the ``content`` of each file into one row per record, skipping the header.

    Rows keep the file's other columns and add a zero-based ``record_pos``, the raw ``record``,
    ``is_well_formed`` (whether the field count matches the schema), and the schema's columns.
    Empty fields become null and blank lines are skipped.
    """
    delimiter = re.escape(separator)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"?)?+[^{delimiter}\r\n]*+'
    record_pattern = rf"(?=[^\r\n]){field_pattern}(?:{delimiter}{field_pattern})*+"
    content = ltrim("content", lit("\N{BYTE ORDER MARK}"))
    records = posexplode(regexp_extract_all(content, lit(record_pattern), 0))

    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    options = {
        **_DIALECT_OPTIONS,
        "sep": separator,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    return (
        repartition_small_scan(files_df)
        .select(*passthrough_columns, records.alias("line", "record"))
        .filter(col("line") > 0)
        .withColumn(
            "fields",
            from_csv(
                _escape_noncharacters(col("record")), parse_schema.toDDL(), options
            ),
        )
        .select(
            *passthrough_columns,
            (col("line") - 1).cast("bigint").alias("record_pos"),
            "record",
            col("fields")[_CORRUPT_RECORD_COLUMN].isNull().alias("is_well_formed"),
            *(
                _unescape_noncharacters(col("fields")[name]).alias(name)
                for name in schema.names
            ),
        )
    )


def _escape_noncharacters(text: Column) -> Column:
    for character, escape_sequence in _ESCAPES:
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _unescape_noncharacters(text: Column) -> Column:
    for character, escape_sequence in reversed(_ESCAPES):
        text = replace(text, lit(escape_sequence), lit(character))
    return text
