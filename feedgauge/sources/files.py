"""Streaming binary file I/O for Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import io
import posixpath
import string
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from feedgauge.sources import folders

_BUFFER_BYTES = 1 << 20


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does, to a fully qualified URI that is the same on every node."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.makeQualified(hadoop_path).toUri().toString()


def require_empty_dir(spark: SparkSession, path: str) -> str:
    """Return the URI of an output directory. If it is not empty, raise without modifying it."""
    if folders.find(spark, path, "*"):
        raise FileExistsError(f"{path} is not empty")
    return resolve_uri(spark, path)


@contextmanager
def create(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.open")
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(folder, name))


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for reading and seeking."""
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def list_data_files(folder_uri: str) -> Iterator[str]:
    """Recursively yield the file URIs in a directory, skipping those Spark treats as hidden."""
    file_system, folder = _resolve_filesystem(folder_uri)
    for entry in file_system.get_file_info(FileSelector(folder, recursive=True)):
        relative_path = entry.path.removeprefix(folder)
        if entry.is_file and "/_" not in relative_path and "/." not in relative_path:
            yield folder_uri + quote(relative_path)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting to Python one row at a time."""
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Java leaves non-ASCII characters unescaped in URIs, and PyArrow rejects them.
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))
