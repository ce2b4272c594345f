"""Read and write Zstandard frames with a shared dictionary, as in the ``.warc.zst`` format."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the 16 skippable frame types, the dictionary frame, and the dictionary itself.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_DICTIONARY_MAGIC = (0xEC30A437).to_bytes(4, "little")

_DICTIONARY_BYTES = 32 << 10
_MAX_DICTIONARY_BYTES = 16 << 20
_TRAINING_BYTES = 1 << 20
_READ_BYTES = 1 << 12


class Frame(NamedTuple):
    """A frame's offset and its decompressed content, or the error if it could not be read."""

    offset: int
    content: bytes | None
    error: str | None


def write_frames(stream: BinaryIO, records: Iterable[bytes]) -> None:
    """Write a dictionary trained on the first records, then one checksummed frame per record.

    The dictionary is omitted if there is too little data to train it.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(samples)
    if dictionary is not None:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        stream.write(
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(samples, records):
        stream.write(compressor.compress(record))


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Yield frames one at a time. After a corrupt frame, resume at the next frame header."""
    decompressor = zstandard.ZstdDecompressor()
    while True:
        offset, header = stream.tell(), stream.read(8)
        if not header:
            return
        magic, size = struct.unpack("<II", header.ljust(8, b"\xff"))
        try:
            if magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = zstandard.ZstdDecompressor(
                    _read_dictionary(stream, size)
                )
            elif magic in _SKIPPABLE_MAGIC_RANGE:
                stream.seek(size - 1, io.SEEK_CUR)
                if not stream.read(1):
                    raise ValueError("the skippable frame is cut short")
            else:
                stream.seek(offset)
                yield Frame(offset, _read_frame(stream, decompressor, max_bytes), None)
        except (zstandard.ZstdError, ValueError) as error:
            yield Frame(offset, None, str(error))
            _seek_frame(stream, offset + 1)


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        # Setting k and d explicitly skips the parameter search, so training takes a single pass.
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8, f=16)
    except zstandard.ZstdError:
        return None


def _read_dictionary(stream: BinaryIO, size: int) -> zstandard.ZstdCompressionDict:
    content = stream.read(min(size, _MAX_DICTIONARY_BYTES))
    if len(content) < size:
        raise ValueError("the dictionary is cut short or too large")
    if content.startswith(zstandard.FRAME_HEADER):
        decompressor = zstandard.ZstdDecompressor()
        content = _read_frame(io.BytesIO(content), decompressor, _MAX_DICTIONARY_BYTES)
    if not content.startswith(_DICTIONARY_MAGIC):
        raise ValueError("the leading frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)


def _read_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    parts = []
    total_bytes = 0
    while not decoder.eof:
        chunk = stream.read(_READ_BYTES)
        if not chunk:
            raise ValueError("the frame is cut short")
        parts.append(decoder.decompress(chunk))
        total_bytes += len(parts[-1])
        if total_bytes > max_bytes:
            raise ValueError(f"the frame holds more than {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _seek_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame header at or after ``offset``, or to EOF if there is none."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        header_index = chunk.find(zstandard.FRAME_HEADER)
        if header_index >= 0:
            stream.seek(offset + header_index)
        if header_index >= 0 or len(chunk) < _READ_BYTES:
            return
        offset += _READ_BYTES - len(zstandard.FRAME_HEADER)
