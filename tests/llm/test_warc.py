"""Test WARC round trips with the library reader and a standalone decoder that ignores the index. Pages are synthetic."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from airgrid.llm.seekable import SeekableFile
from airgrid.llm.warc import read_archive, write_archive
from tests.llm.corpus import sort_rows, generate_text, table, with_clashing_columns
from tests.rows import values

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 28, 5, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\né\x00"
)
PAGES = [
    (1, "http://a.example/1", "same"),
    (3, "http://a.example/3", "same"),
    (2, "http://a.example/é", "same"),
    (None, "http://a.example/none", "same"),
    (4, None, None),
    (5, "http://a.example/a b\r\nPage-ID: 99", ""),
    (6, "", RECORD_LIKE_PAYLOAD),
    (6, "", RECORD_LIKE_PAYLOAD),
    (7, "http://a.example/long", generate_text(1, 400_000)),
    *(
        (page_id, f"http://b.example/{page_id}", generate_text(page_id, 80))
        for page_id in range(10, 60)
    ),
]
REFERS_TO = {1: 3, 2: 3, None: 3, 4: 5}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    while content:
        header_block, _, rest = content.partition(b"\r\n\r\n")
        version, *header_lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in header_lines)
        length = int(headers["Content-Length"])
        assert (version, rest[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield headers, rest[:length].partition(b"\r\n\r\n")[2]
        content = rest[length + 4 :]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = with_clashing_columns(table(spark, PAGE_SCHEMA, PAGES))
    write_archive(
        pages_df, str(archive_dir), CAPTURED_AT, frame_bytes=3000, bundle_frames=4
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, archive):
    payloads = ((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            None if page_id in REFERS_TO else payload,
            REFERS_TO.get(page_id),
        )
        for page_id, payload in payloads
    ]
    records_df = read_archive(spark, str(archive))
    assert values(
        records_df, "page_id", "payload_bytes", "payload_digest", "payload", "refers_to"
    ) == sort_rows(expected)
    assert set(values(records_df, "unix_seconds(captured_at)")) == {
        CAPTURED_AT.timestamp()
    }
    urls = dict(values(records_df, "page_id", "url"))
    assert [urls[2], urls[4], urls[5]] == [
        "http://a.example/é",
        None,
        "http://a.example/a%20b%0D%0APage-ID:%2099",
    ]


def test_standard_zstd_decoder_reads_bundles_as_warc_files(archive):
    bundle_paths = sorted((archive / "bundles").iterdir())
    assert len(bundle_paths) > 2
    decoder = zstandard.ZstdDecompressor()
    streams = (
        decoder.stream_reader(path.read_bytes(), read_across_frames=True)
        for path in bundle_paths
    )
    records = [
        record for stream in streams for record in parse_warc_records(stream.read())
    ]
    responses = {
        headers["WARC-Record-ID"]: body
        for headers, body in records
        if headers["WARC-Type"] == "response"
    }
    assert len(records) == len(PAGES)
    for headers, _ in records:
        payload = responses[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"


def test_index_and_seek_table_locate_each_record(spark, archive):
    index_rows = spark.read.parquet(str(archive / "index")).collect()
    assert any(row.offset > 0 for row in index_rows) and any(
        row.frame > 0 for row in index_rows
    )
    for row in index_rows:
        content = (archive / "bundles" / row.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        assert (magic, content[-8 * num_frames - 17 :][:8]) == (
            0x8F92EAB1,
            struct.pack("<II", 0x184D2A5E, 8 * num_frames + 9),
        )
        frame = SeekableFile(pa.BufferReader(content)).frame(row.frame)
        ((headers, _),) = parse_warc_records(
            frame[row.offset : row.offset + row.length]
        )
        assert headers["WARC-Record-ID"] == f"<{row.record_id}>"


def test_reads_selected_records_and_ignores_failed_task_files(spark, archive):
    incomplete_file = archive / "bundles" / "_unfinished"
    incomplete_file.write_bytes(b"")
    selected_df = read_archive(spark, str(archive)).where("page_id IN (11, 13, 40)")
    actual = values(
        read_archive(spark, str(archive), selected_df), "page_id", "string(payload)"
    )
    assert actual == [(page_id, generate_text(page_id, 80)) for page_id in (11, 13, 40)]


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, tmp_path):
    write_archive(
        table(spark, PAGE_SCHEMA, PAGES[:6]),
        str(tmp_path),
        CAPTURED_AT,
        min_revisit_bytes=4,
    )
    assert values(
        read_archive(spark, str(tmp_path)).where("record_type = 'response'"), "page_id"
    ) == [3, 4, 5]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_rejects_file_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        SeekableFile(pa.BufferReader(zstandard.compress(b"an ordinary frame")))
