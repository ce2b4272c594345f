"""Read and write compressed token id files, sorted by ascending ``doc_id``.

A folder contains ``part-NNNNNN.rans`` files and ``index``, a Parquet table of their blocks. The
index is written last, so its presence marks the output as complete. All numbers are little-endian::

    file    "RANS", vocabulary size, frequency table CRC-32, frequency table (u32 each), blocks
    block   CRC-32 of the rest, document count, null id count, lane count, word count, token CRC-32,
            doc ids (i64 each), lane states (i64 each), lengths (u32 each), words (u32 each)

The frequency table is computed over the whole corpus and shared by all blocks. Each block contains
whole documents and the decoder's initial lane states, so blocks can be decoded independently.

* Null or empty text is stored as just the end token. An oversized document gets its own block.
* Rows with the same ``doc_id`` are all stored, sorted by their token bytes. Null ids sort first.
* Empty input produces an empty index. Columns other than ``doc_id`` and ``text`` are ignored.
* Reading a block that fails a checksum raises an error instead of returning corrupt token ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, substring
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedgauge.llm import ragged
from feedgauge.llm.chunks import ChunkEncoder, iter_string_batches
from feedgauge.llm.rans import FrequencyTable
from feedgauge.llm.tasks import split_batches, share
from feedgauge.runtime import materialize_table, get_shuffle_partitions
from feedgauge.sources import files

BLOCK_TOKENS = 1 << 21

_MAGIC = b"RANS"
_FILE_HEADER_FORMAT = "<4sII"
_BLOCK_HEADER_FORMAT = "<5I"
_INDEX_SCHEMA = (
    "file string, offset bigint, size bigint, tokens_before bigint, n_tokens bigint"
)
_CALL_BYTES = 1 << 12
_READ_BYTES = 8 << 20
# Range partitioning collects a sample of the sort keys on the driver, so keys must be short.
_LEADING_BYTES = 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new or empty folder.

    ``tokenizer_file`` must define a byte-level tokenizer for the ``tokenizers`` library. Special
    token strings that appear in a document are encoded as ordinary text.
    """
    spark = docs.sparkSession
    output_dir = files.require_empty_dir(spark, folder)
    tokenizer = _load_tokenizer(tokenizer_file)
    vocab_size = max(*tokenizer.get_vocab().values(), end_id) + 1
    id_type = np.min_scalar_type(vocab_size - 1)

    tokenized = materialize_table(
        _tokenize(docs, tokenizer, end_id, id_type), compression="zstd"
    )
    table = FrequencyTable.from_counts(_count_token_ids(tokenized, vocab_size, id_type))
    # Also partition on the leading token bytes to avoid skew from duplicate or null doc ids.
    partitioned = tokenized.repartitionByRange(
        "doc_id", substring("ids", 1, _LEADING_BYTES)
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "ids")
    write_partition = partial(_write_file, output_dir, table, id_type, block_tokens)
    sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_start = F.sum("total").over(Window.orderBy(length("file"), "file")) - col(
        "total"
    )
    blocks = index.join(
        file_totals.select("file", file_start.alias("file_start")), "file"
    ).select(
        "file",
        "offset",
        "size",
        (col("file_start") + col("tokens_before")).alias("start"),
    )
    partitioned = blocks.repartition(
        get_shuffle_partitions(blocks), "file", floor(col("offset") / _READ_BYTES)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        partial(_read_blocks, files.resolve_uri(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level_regex = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level_regex
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
    ):
        raise ValueError(
            f"{path} must split text with the plain byte-level pre-tokenizer alone"
        )
    if not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(f"{path} has added tokens, which could reach across words")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokenize(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    def encode_chunks(chunks: pa.Array) -> pa.Array:
        tokenizer.encode_special_tokens = True
        token_ids = [np.empty(0, id_type)]
        counts = [np.empty(0, np.int64)]
        for strings in iter_string_batches(chunks, _CALL_BYTES):
            encoding = tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, id_type))
            counts.append(np.bincount(encoding.word_ids, minlength=len(strings)))
        return ragged.to_binary(
            np.concatenate(token_ids), ragged.lengths_to_offsets(np.concatenate(counts))
        )

    broadcast_encoder = share(docs.sparkSession, ChunkEncoder(encode_chunks))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, packed_ids in broadcast_encoder.value(batches):
            token_ids, offsets = ragged.from_binary(packed_ids, id_type)
            with_end_token = np.insert(
                token_ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))
            packed_ids = ragged.to_binary(*with_end_token).cast(pa.binary())
            yield pa.record_batch({"doc_id": doc_ids, "ids": packed_ids})

    texts = docs.select(docs["doc_id"].cast("bigint"), "text")
    return texts.mapInArrow(tokenize_partition, "doc_id bigint, ids binary")


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for sub_batch in split_batches(batches, "ids"):
            counts += np.bincount(
                ragged.from_binary(sub_batch["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    token_ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[token_ids.to_numpy()] = totals.to_numpy()
    return counts


def _write_file(
    folder: str,
    table: FrequencyTable,
    id_type: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches(batches, "ids", block_tokens * id_type.itemsize)
    first_block = next(blocks, None)
    if first_block is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.rans"
    frequencies = table.frequencies.astype("<u4")
    header = struct.pack(
        _FILE_HEADER_FORMAT, _MAGIC, len(frequencies), zlib.crc32(frequencies)
    )
    index_entries, tokens_before = [], 0
    with files.create(folder, file_name) as stream:
        offset = stream.write(header + frequencies.tobytes())
        for block in chain([first_block], blocks):
            token_ids, doc_offsets = ragged.from_binary(block["ids"], id_type)
            size = stream.write(
                _pack_block(table, block["doc_id"], token_ids, np.diff(doc_offsets))
            )
            location = {"file": file_name, "offset": offset, "size": size}
            index_entries.append(
                location | {"tokens_before": tokens_before, "n_tokens": len(token_ids)}
            )
            offset, tokens_before = offset + size, tokens_before + len(token_ids)
    yield pa.RecordBatch.from_pylist(index_entries)


def _pack_block(
    table: FrequencyTable, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
) -> bytes:
    states, words = table.encode(token_ids)
    counts = len(doc_ids), doc_ids.null_count, len(states), len(words)
    header = struct.pack(
        _BLOCK_HEADER_FORMAT, *counts, zlib.crc32(token_ids.astype("<u4"))
    )
    int64_section = np.concatenate([doc_ids.fill_null(0).to_numpy(), states]).astype(
        "<i8"
    )
    uint32_section = np.concatenate([lengths, words]).astype("<u4")
    body = header + int64_section.tobytes() + uint32_section.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, blocks in groupby(index_entries, itemgetter("file")):
        with files.open_file(f"{folder}/{file_name}") as stream:
            table = _read_frequency_table(stream, file_name)
            for block in blocks:
                stream.seek(block["offset"])
                location = f"{file_name} at byte {block['offset']}"
                yield _unpack_block(
                    table, stream.read(block["size"]), block["start"], location
                )


def _read_frequency_table(stream: BinaryIO, file_name: str) -> FrequencyTable:
    magic, vocab_size, checksum = struct.unpack(
        _FILE_HEADER_FORMAT, stream.read(struct.calcsize(_FILE_HEADER_FORMAT))
    )
    if (
        magic != _MAGIC
        or zlib.crc32(frequencies := stream.read(4 * vocab_size)) != checksum
    ):
        raise ValueError(f"the frequency table of {file_name} fails its checksum")
    return FrequencyTable(np.frombuffer(frequencies, "<u4"))


def _unpack_block(
    table: FrequencyTable, block: bytes, start: int, location: str
) -> pa.RecordBatch:
    checksum = int.from_bytes(block[:4], "little")
    body = block[4:]
    if not body or zlib.crc32(body) != checksum:
        raise ValueError(f"the block in {location} fails its checksum")
    n_docs, n_null_ids, n_lanes, _, tokens_checksum = struct.unpack_from(
        _BLOCK_HEADER_FORMAT, body
    )
    body = body[struct.calcsize(_BLOCK_HEADER_FORMAT) :]
    doc_ids, states = np.split(np.frombuffer(body, "<i8", n_docs + n_lanes), [n_docs])
    lengths, words = np.split(
        np.frombuffer(body, "<u4", offset=8 * (n_docs + n_lanes)), [n_docs]
    )

    offsets = ragged.lengths_to_offsets(lengths)
    token_ids = table.decode(states, words, int(offsets[-1]))
    if zlib.crc32(token_ids) != tokens_checksum:
        raise ValueError(f"the ids decoded from {location} fail their checksum")
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ragged.to_binary(token_ids, offsets).cast(pa.binary()),
        }
    )
