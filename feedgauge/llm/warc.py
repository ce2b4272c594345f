"""Read and write Zstandard-compressed web archives (WARC 1.1), one frame per record.

Python tasks only stream frames to and from files, so file size is not limited by memory. Records
are built, parsed and validated with Spark expressions.

* A null ``html`` is written as an empty payload, and a null or empty ``url`` as ``about:blank``.
  Spaces and control characters in a URL are percent-encoded to prevent header injection.
* Payloads are never truncated. Duplicate rows produce identical records.
* A page with a null ``page_id`` is stored without an ID and is never the target of a revisit.
* An empty table produces no archives, and therefore no records. Extra columns are ignored.
* A corrupt frame or record is returned with its ``error``; the rest of the file is unaffected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedgauge.llm.zstd_frames import Frame, read_frames, write_frames
from feedgauge.operators.joins import join_dimension
from feedgauge.runtime import materialize_table
from feedgauge.sources import files

MIN_REVISIT_BYTES = 100
MAX_RECORD_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED_FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_BLANK_LINE = b"\r\n\r\n"
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:\s*application/http", re.IGNORECASE
)
_BATCH_BYTES = 4 << 20
_RECORD_PARTS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_error": pa.string(),
        "header": pa.string(),
        "block_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to an empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as the response, and the others as revisits of it. Each partition becomes one file.
    Records are timestamped with ``captured_at``, which defaults to the current time. The
    ``_files`` manifest lists the archives once all of them are complete.
    """
    output_dir = files.require_empty_dir(pages_df.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals_df = (
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("captures"))
        .where(col("captures") > 1)
        .drop("captures")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = join_dimension(
        captures_df, originals_df, ["digest"], spread_by=["page_id"]
    ).select(_build_record(warc_date))
    manifest_df = records_df.mapInArrow(
        partial(_write_archive, output_dir), "file string"
    )
    manifest_df.write.text(f"{folder}/_files")


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per record of the ``.warc.zst`` files in ``folder``.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``,
    ``page_id``, ``url``, ``date``, ``payload`` (the block without its HTTP headers; null for a
    revisit), its SHA-256 as ``payload_digest``, and ``error``, which is null for a valid record.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    parts_df = files_df.select("_metadata.file_path").mapInArrow(
        partial(_read_record_parts, max_record_bytes),
        from_arrow_schema(_RECORD_PARTS_SCHEMA),
    )
    # Unfold headers: a line that starts with whitespace continues the previous field.
    unfolded_df = parts_df.withColumn(
        "header", regexp_replace("header", r"\r\n[ \t]+", " ")
    )
    payload = when(_get_header_field("WARC-Type") != "revisit", col("payload"))
    hashed_df = unfolded_df.withColumns(
        {"payload": payload, "payload_digest": sha2(payload, 256)}
    )
    return hashed_df.select(
        "file",
        "offset",
        _get_header_field("WARC-Type").alias("record_type"),
        _get_header_field("WARC-Record-ID").alias("record_id"),
        _get_header_field("WARC-Refers-To").alias("refers_to_record"),
        _get_header_field("Page-ID").try_cast("bigint").alias("page_id"),
        _get_header_field("WARC-Target-URI").alias("url"),
        _get_header_field("WARC-Date").try_cast("timestamp").alias("date"),
        "payload",
        "payload_digest",
        _validation_error().alias("error"),
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return each record with the ``payload_bytes`` and ``payload_digest`` of its full payload.

    A revisit inherits both from the valid response it references, whose ``page_id`` is added as
    ``refers_to``. A missing response is reported in ``error``. The ``payload`` column is dropped.
    """
    metadata_df = materialize_table(
        records_df.withColumn("payload_bytes", length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    responses_df = (
        metadata_df.where((col("record_type") == "response") & col("error").isNull())
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("full_bytes"),
            F.min("payload_digest").alias("full_digest"),
        )
        .join(
            metadata_df.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
    )
    is_unresolved = (col("record_type") == "revisit") & col("full_digest").isNull()
    resolved_columns = {
        "payload_bytes": coalesce("payload_bytes", "full_bytes"),
        "payload_digest": coalesce("payload_digest", "full_digest"),
        "error": coalesce(
            "error", when(is_unresolved, "the revisited record is missing")
        ),
    }
    joined_df = join_dimension(
        metadata_df, responses_df, ["refers_to_record"], spread_by=["file", "offset"]
    )
    return joined_df.withColumns(resolved_columns).select(
        *metadata_df.columns, "refers_to"
    )


def _build_record(warc_date: str) -> Column:
    def build_record_id(id_column: str) -> Column:
        hex_digest = md5(concat_ws(" ", lit(warc_date), id_column, "digest"))
        return regexp_replace(
            hex_digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        )

    def build_header(*lines: Column) -> Column:
        return concat(concat_ws("\r\n", *lines).cast("binary"), lit(_BLANK_LINE))

    def format_field(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"))

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = build_header(
        lit("HTTP/1.1 200 OK"),
        format_field("Content-Type", "text/html; charset=utf-8"),
        format_field("Content-Length", length("payload")),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = build_header(
        lit("WARC/1.1"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", build_record_id("page_id")),
        format_field("WARC-Date", warc_date),
        format_field("WARC-Target-URI", _target_uri(col("url"))),
        format_field("WARC-Payload-Digest", concat(lit("sha256:"), "digest")),
        format_field("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        format_field("WARC-Refers-To", when(is_revisit, build_record_id("original"))),
        format_field("WARC-Truncated", when(is_revisit, "length")),
        format_field("Page-ID", col("page_id")),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field("Content-Length", length(http_header) + length(body)),
    )
    return concat(warc_header, http_header, body, lit(_BLANK_LINE)).alias("record")


def _target_uri(url: Column) -> Column:
    def escape(character: Column) -> Column:
        code = F.ascii(character)
        return when(code <= 0x20, format_string("%%%02X", code)).otherwise(character)

    escaped = array_join(
        transform(regexp_extract_all(url, lit("(?s)."), 0), escape), ""
    )
    return (
        when(url.rlike(r"[\x00-\x20]"), escaped)
        .when(url != "", url)
        .otherwise("about:blank")
    )


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    first_record = next(records, None)
    if first_record is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    with files.create(folder, file_name) as stream:
        write_frames(stream, chain([first_record], records))
    yield pa.record_batch({"file": [file_name]})


def _read_record_parts(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        with files.open_file(uri) as stream:
            for frame in read_frames(stream, max_bytes):
                rows.append(
                    {"file": uri, "offset": frame.offset} | _split_record(frame)
                )
                buffered_bytes += len(uri) + len(frame.content or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_PARTS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_PARTS_SCHEMA)


def _split_record(frame: Frame) -> dict:
    """Split a record on blank lines in Python, since Spark cannot search binary data for them."""
    if frame.error:
        return {"frame_error": frame.error}
    header, _, remainder = frame.content.partition(_BLANK_LINE)
    block = remainder.removesuffix(_BLANK_LINE)
    return {
        "header": header.decode(errors="replace"),
        "block_bytes": len(block) if len(block) < len(remainder) else None,
        "payload": (
            block.partition(_BLANK_LINE)[2]
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else block
        ),
    }


def _get_header_field(name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    pattern = lit(rf"\r\n(?i:{name}):[ \t]*+([^\r\n]*[^\r\n \t])")
    return get(regexp_extract_all("header", pattern, 1), 0)


def _validation_error() -> Column:
    header = col("header")
    content_length = _get_header_field("Content-Length")
    declared_digest = regexp_extract(
        lower(_get_header_field("WARC-Payload-Digest")), "^sha256:([0-9a-f]{64})$", 1
    )
    is_target_missing = (
        _get_header_field("WARC-Type").isin(*_TYPES_WITH_TARGET)
        & _get_header_field("WARC-Target-URI").isNull()
    )
    error_conditions = {
        "the version is not WARC/1.0 or WARC/1.1": ~header.rlike(r"^WARC/1\.[01]\r\n"),
        "a header line is not a field": header.rlike(r"\r\n(?![!#-'*+.^-`|~\w-]+:)"),
        **{
            f"{name} is missing": _get_header_field(name).isNull()
            for name in _REQUIRED_FIELDS
        },
        "WARC-Target-URI is missing": is_target_missing,
        "WARC-Date is not a date": _get_header_field("WARC-Date")
        .try_cast("timestamp")
        .isNull(),
        "Content-Length is not a number": ~content_length.rlike(r"^\d+$"),
        "the record does not end in a blank line": col("block_bytes").isNull(),
        "Content-Length is wrong": ~content_length.try_cast("bigint").eqNullSafe(
            col("block_bytes")
        ),
        "WARC-Payload-Digest is wrong": (declared_digest != "")
        & (declared_digest != col("payload_digest")),
    }
    frame_error = when(col("frame_error").isNotNull(), col("frame_error"))
    return reduce(
        lambda acc, message: acc.when(error_conditions[message], message),
        error_conditions,
        frame_error,
    )
