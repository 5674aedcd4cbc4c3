"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed by record id.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps record ids to frame
offsets. Any Zstandard decoder can decompress a bundle into a plain WARC file; with the index, a record lookup reads
only one frame. Records are serialized and parsed in the JVM, and Python handles whole frames only.

A bundle is renamed to its content hash once it is complete, and readers rely on the index, which Spark commits
last. Orphaned files from failed or retried tasks are therefore never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs, literal
from airgrid.llm.frames import join_sparse_results, alias_expressions
from airgrid.llm.seekable import SeekableFile, build_seek_table
from airgrid.operators.joins import lookup
from airgrid.sources import folders
from airgrid.sources.documents import open_location
from airgrid.sources.scratch import materialize, scratch_scope

INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_BLANK_LINE = r"'\r\n\r\n'"

# Spark's base-32 digits and the corresponding RFC 4648 alphabet.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: str) -> str:
    """Return a SQL expression for the SHA-1 of ``payload`` in upper-case Base32, the WARC digest format."""
    groups = f"transform(regexp_extract_all(sha1({payload}), '.{{10}}', 0), hex -> lpad(conv(hex, 16, 32), 8, '0'))"
    return f"translate(array_join({groups}, ''), '{_RADIX_DIGITS}', '{_BASE32_DIGITS}')"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 18,
    bundle_frames: int = 4096,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive in ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    ``response``, and the others become ``revisit`` records that reference it and have no payload. Null ids sort lowest,
    and pages tied for the largest id are all responses. Null html is written as an empty payload. Whitespace and
    control characters in URLs are percent-encoded. Duplicate rows are each written, with the same record id. Other
    columns are ignored.

    Each frame contains whole records totalling about ``frame_bytes``, or a single larger record.
    """
    spark = pages.sparkSession
    folders.create(spark, f"{folder}/bundles")
    payloads = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).selectExpr("*", f"{sha1_base32('payload')} AS digest", "length(payload) AS size")
    write_partition = partial(
        _write_bundles,
        location=folders.qualify_path(spark, f"{folder}/bundles"),
        frame_bytes=frame_bytes,
        bundle_frames=bundle_frames,
    )
    with scratch_scope(spark):
        revisits = _find_revisits(payloads.where(f"size >= {min_revisit_bytes}"))
        joined = join_sparse_results(
            payloads, revisits, {"page_id": "page_id", "digest": "digest"}
        )
        records = joined.selectExpr(
            f"{_record_id('page_id', 'url')} AS record_id",
            f"{_serialize_record(captured_at)} AS record",
        )
        records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records. If ``record_ids`` is given, return only those records and skip all other frames.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``payload_digest`` and
    ``payload_bytes`` (both as declared in the headers), and ``payload`` (null for a revisit). Revisits also populate
    ``refers_to_record`` and ``refers_to``, the record id and page id of the referenced response.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

    # The index is far smaller than the data it references, so set the partition count instead of leaving it to AQE.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = (
        index.repartition(num_partitions, "bundle", "frame")
        .groupBy("bundle", "frame")
        .agg(
            *exprs(
                "flatten(sort_array(collect_list(array(offset, offset + length)))) AS bounds"
            )
        )
        .sortWithinPartitions("bundle", "frame")
    )
    records = frames.mapInArrow(
        partial(
            _read_frames, location=folders.qualify_path(spark, f"{folder}/bundles")
        ),
        "record binary",
    )
    with_headers = records.selectExpr(
        "record", f"substring_index(CAST(record AS STRING), {_BLANK_LINE}, 2) AS head"
    )
    fields = {
        "record_id": _extract_header("WARC-Record-ID", "<(.*)>"),
        "record_type": _extract_header("WARC-Type"),
        "page_id": f"bigint({_extract_header('Page-ID')})",
        "url": f"nullif({_extract_header('WARC-Target-URI')}, '{_NO_URL}')",
        "captured_at": f"timestamp({_extract_header('WARC-Date')})",
        "payload_digest": _extract_header("WARC-Payload-Digest", "sha1:(.*)"),
        "payload_bytes": "bigint(substring_index(head, 'Content-Length: ', -1))",
        "payload": f"if({_extract_header('WARC-Type')} = 'response', {_extract_payload('record', 'head')}, NULL)",
        "refers_to_record": _extract_header("WARC-Refers-To", "<(.*)>"),
        "refers_to": f"bigint({_extract_header('Refers-To-Page-ID')})",
    }
    return with_headers.selectExpr(*alias_expressions(fields))


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Only digests are shuffled, never payloads."""
    digests = materialize(payloads.select("page_id", "url", "digest"))
    groups = digests.groupBy("digest").agg(
        *exprs("max(struct(page_id, url)) AS original", "count(*) AS pages")
    )
    duplicates = lookup(
        digests.drop("url"), groups.where("pages > 1").drop("pages"), "digest", "inner"
    )
    return materialize(duplicates.where("NOT page_id <=> original.page_id").distinct())


def _record_id(page_id: str, url: str) -> str:
    """Return a SQL expression for a name-based UUID, so that a retried task writes identical records."""
    name_hash = f"md5(to_json(named_struct('page_id', {page_id}, 'url', {url}, 'digest', digest)))"
    return f"regexp_replace({name_hash}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', 'urn:uuid:$1-$2-3$3-8$4-$5')"


def _serialize_record(captured_at: datetime) -> str:
    http_head = (
        r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', size, "
        f"{_BLANK_LINE})"
    )
    body = "if(original IS NULL, payload, X'')"
    escaped = (
        "transform(split(url, ''), c -> if(ascii(c) <= 32, concat('%', hex(c)), c))"
    )
    uri = rf"if(url RLIKE r'[\x00-\x20]', array_join({escaped}, ''), coalesce(url, '{_NO_URL}'))"
    headers = {
        "WARC-Type": "if(original IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": f"concat('<', {_record_id('page_id', 'url')}, '>')",
        "WARC-Date": literal(
            captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Profile": f"nvl2(original, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"nvl2(original, concat('<', {_record_id('original.page_id', 'original.url')}, '>'), NULL)",
        "Page-ID": "page_id",
        "Refers-To-Page-ID": "original.page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"length({http_head}) + length({body})",
    }
    # Headers with null values are omitted.
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in headers.items()
    )
    head = rf"concat(concat_ws('\r\n', 'WARC/1.1', {header_lines}), {_BLANK_LINE}, {http_head})"
    return f"concat(binary({head}), {body}, binary({_BLANK_LINE}))"


def _extract_header(name: str, value_pattern: str = r"([^\r]*)") -> str:
    return rf"get(regexp_extract_all(head, r'\n{name}: {value_pattern}'), 0)"


def _extract_payload(record: str, head: str) -> str:
    """Return a SQL expression for the bytes between the header terminator and the record terminator."""
    return f"substr({record}, octet_length({head}) + 5, length({record}) - octet_length({head}) - 8)"


def _split_into_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(
                np.cumsum(pc.binary_length(batch["record"])) // frame_bytes, prepend=-1
            )
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    location: str,
    frame_bytes: int,
    bundle_frames: int,
) -> Iterator[pa.RecordBatch]:
    """Write the records to bundles and yield their index rows."""
    fs, folder = open_location(location)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = _split_into_frames(batches, frame_bytes)
    for first_frame in frames:
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        content_hash = hashlib.sha1()
        frame_sizes = []
        index_batches = []
        with fs.open_output_stream(temp_path) as stream:
            for frame_idx, frame in enumerate(
                chain([first_frame], islice(frames, bundle_frames - 1))
            ):
                records = pa.concat_arrays([frame["record"].cast(pa.large_binary())])
                offsets = np.frombuffer(records.buffers()[1], np.int64, len(frame) + 1)
                compressed = compressor.compress(records.buffers()[2][: offsets[-1]])
                stream.write(compressed)
                content_hash.update(compressed)
                frame_sizes.append((len(compressed), offsets[-1]))
                # Copy the ids, because a slice would keep the whole record batch in memory.
                columns = {
                    "frame": np.full(len(frame), frame_idx),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
                index_batches.append(
                    pa.record_batch(
                        {"record_id": pa.concat_arrays([frame["record_id"]]), **columns}
                    )
                )
            stream.write(build_seek_table(frame_sizes))
        bundle_name = f"{content_hash.hexdigest()}.warc.zst"
        fs.move(temp_path, f"{folder}/{bundle_name}")
        index = pa.concat_batches(index_batches)
        yield index.add_column(1, "bundle", pa.repeat(bundle_name, len(index)))


def _read_frames(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = open_location(location)
    requested_frames = (frame for batch in batches for frame in batch.to_pylist())
    for bundle_name, frames in groupby(requested_frames, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle_name}") as file:
            bundle = SeekableFile(file)
            for frame in frames:
                # Split the frame at the requested records' boundaries, then take the slices at their start offsets.
                offsets, data = np.unique(frame["bounds"]), pa.py_buffer(
                    bundle.frame(frame["frame"])
                )
                slices = pa.Array.from_buffers(
                    pa.large_binary(),
                    len(offsets) - 1,
                    [None, pa.py_buffer(offsets), data],
                )
                records = slices.take(np.searchsorted(offsets, frame["bounds"][::2]))
                yield pa.record_batch({"record": records.cast(pa.binary())})
