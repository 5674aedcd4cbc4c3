"""Write one named file per channel or service from lines rendered by Spark.

A document is never held in memory. Its lines are split into bounded chunks that are sorted and written in
parallel; only the byte-level concatenation of a long document's chunks runs in a single task. Files are built
in a staging folder and moved into place when complete, so consumers never see a partial file and task retries
are idempotent. Consecutive lines are shuffled as one compressed run.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.shipping import runs_on_executors
from airgrid.sources import folders

# Config key and default for the maximum lines per chunk, the unit of a document that one task sorts and writes.
CHUNK_LINES_SETTING = "spark.airgrid.documentPieceLines"
_DEFAULT_CHUNK_LINES = 50_000

_BUFFER_BYTES = 1 << 20

_LINE_RUN_SCHEMA = {
    "file_name": "string",
    "piece": "long",
    "position": "long",
    "lines": "long",
    "size": "long",
    "packed": "binary",
}

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_documents(lines: DataFrame, folder: str, footer: str | None = None) -> None:
    """Write one file per ``file_name`` to ``folder``: its ``text`` lines ordered by ``position``, then ``footer``.

    Positions must be contiguous and start at 0. Other files in the folder are not modified.
    """
    spark = lines.sparkSession
    piece_lines = int(spark.conf.get(CHUNK_LINES_SETTING, str(_DEFAULT_CHUNK_LINES)))
    folders.create(spark, folder)
    target = folders.qualify_path(spark, folder)
    with folders.temporary(spark, target, prefix="_staging-") as staging:
        write_kwargs = {
            "target": target,
            "staging": staging,
            "footer": f"{footer}\n".encode() if footer else b"",
        }
        (
            lines.selectExpr("*", f"position DIV {piece_lines} AS piece")
            .selectExpr(
                "file_name",
                "piece",
                "position",
                r"CAST(concat(text, '\n') AS BINARY) AS line",
            )
            .mapInArrow(
                _pack_line_runs, ", ".join(map(" ".join, _LINE_RUN_SCHEMA.items()))
            )
            .repartition("file_name", "piece")
            .sortWithinPartitions("file_name", "position")
            .mapInArrow(
                partial(_write_chunks, piece_lines=piece_lines, **write_kwargs),
                "file_name string, piece long, path string",
            )
            .repartition("file_name")
            .sortWithinPartitions("file_name", "piece")
            .mapInArrow(
                partial(_concatenate_chunks, **write_kwargs), "file_name string"
            )
            .write.save(format="noop", mode="append")
        )


def write_small_document(
    spark: SparkSession, folder: str, file_name: str, content: bytes
) -> None:
    """Write one small file from in-memory bytes, staging it first like :func:`write_documents`."""
    target = folders.qualify_path(spark, folder)
    with folders.temporary(spark, target, prefix="_staging-") as staging:
        file_system, path = open_location(f"{staging}/{file_name}")
        with file_system.open_output_stream(path) as stream:
            stream.write(content)
        file_system.move(path, open_location(f"{target}/{file_name}")[1])


@runs_on_executors
def open_location(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location
    ).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


@runs_on_executors
def _pack_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        runs = _iter_line_runs(
            batch.sort_by([("file_name", "ascending"), ("position", "ascending")])
        )
        yield pa.record_batch(dict(zip(_LINE_RUN_SCHEMA, zip(*runs))))


def _iter_line_runs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int, int, int, int, bytes]]:
    """Yield a ``_LINE_RUN_SCHEMA`` tuple per run of consecutive lines in a file and chunk. ``batch`` must be sorted."""
    names = batch["file_name"]
    chunk_ids = batch["piece"]
    lines = batch["line"].cast(pa.large_binary())
    if lines.null_count:
        raise TypeError("a line of a document is null")
    positions = batch["position"].to_numpy()
    key_changed = pc.or_(
        pc.not_equal(names[1:], names[:-1]), pc.not_equal(chunk_ids[1:], chunk_ids[:-1])
    )
    run_starts = np.flatnonzero(pc.or_(key_changed, np.diff(positions) != 1)) + 1
    _, offsets, data_buffer = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
    for start, stop in pairwise([0, *run_starts.tolist(), len(batch)]):
        text = data_buffer[offsets[start] : offsets[stop]]
        compressed = pa.compress(text, "zstd", asbytes=True)
        yield names[start].as_py(), chunk_ids[start].as_py(), int(
            positions[start]
        ), stop - start, len(text), compressed


@runs_on_executors
def _write_chunks(
    batches: Iterator[pa.RecordBatch],
    target: str,
    staging: str,
    footer: bytes,
    piece_lines: int,
) -> Iterator[pa.RecordBatch]:
    """Publish documents smaller than one chunk, and yield the staged chunk paths of all other documents."""
    file_system, target_path = open_location(target)
    _, staging_path = open_location(staging)
    all_runs = (run for batch in batches for run in batch.to_pylist())
    for (file_name, chunk_id), runs in groupby(
        all_runs, key=itemgetter("file_name", "piece")
    ):
        path = f"{staging_path}/{uuid.uuid4().hex}"
        line_count = 0
        with file_system.open_output_stream(path, buffer_size=_BUFFER_BYTES) as stream:
            for run in runs:
                stream.write(pa.decompress(run["packed"], run["size"], "zstd"))
                line_count += run["lines"]
            is_complete_document = chunk_id == 0 and line_count < piece_lines
            if is_complete_document:
                stream.write(footer)
        if is_complete_document:
            file_system.move(path, f"{target_path}/{file_name}")
        else:
            yield pa.record_batch(
                {"file_name": [file_name], "piece": [chunk_id], "path": [path]}
            )


@runs_on_executors
def _concatenate_chunks(
    batches: Iterator[pa.RecordBatch], target: str, staging: str, footer: bytes
) -> Iterator[pa.RecordBatch]:
    file_system, target_path = open_location(target)
    _, staging_path = open_location(staging)
    all_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_name, chunks in groupby(all_chunks, key=itemgetter("file_name")):
        path = f"{staging_path}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(path) as stream:
            for chunk in chunks:
                with file_system.open_input_stream(chunk["path"]) as chunk_stream:
                    shutil.copyfileobj(chunk_stream, stream, _BUFFER_BYTES)
            stream.write(footer)
        file_system.move(path, f"{target_path}/{file_name}")
        yield pa.record_batch({"file_name": [file_name]})
