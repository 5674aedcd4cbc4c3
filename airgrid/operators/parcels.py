"""Shuffle wide rows as compressed columnar payloads (parcels).

Spark shuffles row by row and compresses a few dozen rows at a time, so text takes many times more space than it does in
a table. A parcel stores one task's rows for one group in columnar format and is about as compact as the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from airgrid.functions.shipping import runs_on_executors

# Uncompressed bytes that a task buffers before packing them into parcels.
_BUFFER_BYTES = 64 << 20

# At Arrow's default level, the compression window is too small to find text repeated across columns.
_COMPRESSION_LEVEL = 6

# Dictionary page size limit per column in a parcel or row group. Parquet's default is 1 MB.
DICTIONARY_BYTES = 8 << 20


def rebalance_compressed(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance like ``rows.hint("rebalance", column)``. Run with ``session.COMPRESSED_REBALANCE_CONF`` to size tasks."""
    packed = rows.selectExpr("*", f"xxhash64({column}) AS _group").mapInArrow(
        _pack_batches, "_group long, parcel binary"
    )
    return packed.hint("rebalance", "_group").mapInArrow(_unpack_batches, rows.schema)


@runs_on_executors
def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        sort_indices = np.argsort(table["_group"].to_numpy(), kind="stable")
        groups, group_starts = np.unique(
            table["_group"].to_numpy()[sort_indices], return_index=True
        )
        for group, row_indices in zip(groups, np.split(sort_indices, group_starts[1:])):
            parquet_data = _encode_parquet(
                table.drop_columns("_group").take(row_indices)
            )
            payload = pa.Codec("zstd", _COMPRESSION_LEVEL).compress(
                parquet_data, asbytes=True
            )
            yield pa.record_batch({"_group": [group], "parcel": [payload]})


@runs_on_executors
def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            parquet_data = pa.input_stream(
                payload.as_buffer(), compression="zstd"
            ).read()
            yield from pq.ParquetFile(pa.BufferReader(parquet_data)).iter_batches(
                8192, use_threads=False
            )


def _encode_parquet(table: pa.Table) -> pa.Buffer:
    """Serialize to uncompressed Parquet. Compressing the whole buffer later gives a better ratio than per page."""
    sink = pa.BufferOutputStream()
    options = {
        "compression": "none",
        "write_statistics": False,
        "dictionary_pagesize_limit": DICTIONARY_BYTES,
    }
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
