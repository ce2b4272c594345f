"""Test WARC round trips, format compliance and corruption reporting. All data is synthetic."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from feedgauge.llm.warc import read_archives, resolve_revisits, write_archives
from feedgauge.llm.zstd_frames import read_frames, write_frames
from tests.llm.support import make_prose, table, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

PAGES = [
    (i, f"https://example.org/{i}", f"<html><p>{make_prose(i, 80)}</html>")
    for i in range(100, 200)
]


def record(block=b"hello", version="WARC/1.0", end=b"\r\n\r\n", **overrides):
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:uuid:1>",
        "WARC_Date": "2024-05-06T07:08:09Z",
        "WARC_Target_URI": "https://example.org/",
        "Content_Length": len(block),
    } | overrides
    header_lines = [
        f"{name.replace('_', '-').lower()}: {value}"
        for name, value in headers.items()
        if value
    ]
    return "\r\n".join([version, *header_lines, "", ""]).encode() + block + end


def digest(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


def test_edge_case_pages_and_revisits_round_trip(spark, as_on_a_cluster, tmp_path):
    html_100_bytes = "é" * 50
    injected_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        ((5, "u", html_100_bytes), 3),
        ((3, None, html_100_bytes), None),
        ((3, None, html_100_bytes), None),
        ((None, "u", html_100_bytes), 3),
        *(((1000 + i, "u", html_100_bytes), 3) for i in range(1500)),
        ((6, "", "x" * 99), None),
        ((7, "a b\r\nWARC-Type: forged", "x" * 99), None),
        ((8, "https://exämple.org/🙂", injected_record), None),
        ((9, "u", ""), None),
        ((-10, "u", make_prose(1, 400_000)), None),
        ((None, None, None), None),
    ]
    archive_dir = f"{tmp_path}/100% ärchives"
    write_archives(
        with_clashing_columns(table(spark, "pages", [page for page, _ in cases])),
        archive_dir,
    )
    records_df = read_archives(spark, archive_dir)
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
            None,
        )
        for (page_id, _, html), refers_to in cases
    ]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
    assert_same_rows(collect_rows(resolve_revisits(records_df), *columns), expected)
    assert collect_rows(
        records_df.filter("page_id BETWEEN 5 AND 8"), "page_id", "url", "payload"
    ) == [
        (5, "u", None),
        (6, "about:blank", b"x" * 99),
        (7, "a%20b%0D%0AWARC-Type:%20forged", b"x" * 99),
        (8, "https://exämple.org/🙂", injected_record.encode()),
    ]


def test_file_has_dictionary_and_one_checksummed_frame_per_record(spark, tmp_path):
    pages_df = table(spark, "pages", PAGES).coalesce(1)
    write_archives(pages_df, str(tmp_path), datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))

    (file,) = tmp_path.glob("*.warc.zst")
    content = file.read_bytes()
    magic, size = struct.unpack("<II", content[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining = content[8 + size :]
    for _, _, html in PAGES:
        frame_params = zstandard.get_frame_parameters(remaining)
        decoder = zstandard.ZstdDecompressor(dictionary).decompressobj()
        text = decoder.decompress(remaining).decode()
        remaining = decoder.unused_data
        assert (
            frame_params.has_checksum and frame_params.dict_id == dictionary.dict_id()
        )
        assert text.startswith("WARC/1.1\r\n") and text.endswith(
            f"\r\n\r\n{html}\r\n\r\n"
        )
        assert "\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in text
    assert not remaining


def test_validates_externally_written_records(spark, tmp_path):
    cases = {
        record(X_Folded="one\r\n two", WARC_Payload_Digest="sha1:UNCHECKED"): None,
        record(WARC_Type="warcinfo", WARC_Target_URI=None): None,
        record(version="WARC/2.0"): "the version is not WARC/1.0 or WARC/1.1",
        record(X_Broken="one\r\nno colon"): "a header line is not a field",
        record(WARC_Record_ID=None): "WARC-Record-ID is missing",
        record(WARC_Target_URI=None): "WARC-Target-URI is missing",
        record(WARC_Date="soon"): "WARC-Date is not a date",
        record(Content_Length="-5"): "Content-Length is not a number",
        record(Content_Length=4): "Content-Length is wrong",
        record() + record(): "Content-Length is wrong",
        record(end=b"\r\n"): "the record does not end in a blank line",
        record(
            WARC_Payload_Digest=f"sha256:{digest('other')}"
        ): "WARC-Payload-Digest is wrong",
        record(
            WARC_Type="revisit", WARC_Refers_To="<gone>"
        ): "the revisited record is missing",
        record(b"x" * 5000): "the frame holds more than 1000 bytes",
        record(b"last"): None,
    }
    dictionary = zstandard.train_dictionary(
        2000, [record(page[2].encode()) for page in PAGES]
    )
    frames = map(zstandard.ZstdCompressor(dict_data=dictionary).compress, cases)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + extension_frame.join(frames)
    )

    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path), max_record_bytes=1000)
    )
    assert [error for _, error in collect_rows(records_df, "offset", "error")] == list(
        cases.values()
    )


@pytest.mark.parametrize("count", [3, 100])
def test_reader_recovers_after_corrupt_frame(count):
    contents = [page[2].encode() for page in PAGES[:count]]
    stream = io.BytesIO()
    write_frames(stream, contents)
    frames = list(read_frames(io.BytesIO(stream.getvalue()), 1 << 20))
    assert [frame.content for frame in frames] == contents

    corrupted = bytearray(stream.getvalue()[:-5])
    corrupted[frames[0].offset + 30] ^= 0xFF
    first, *middle, last = read_frames(io.BytesIO(corrupted), 1 << 20)
    assert (
        first.error
        and middle == frames[1:-1]
        and last.error == "the frame is cut short"
    )


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(table(spark, "pages", []), f"{tmp_path}/archives")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/archives")).count() == 0
