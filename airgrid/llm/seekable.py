"""The Zstandard seekable format: independent frames followed by a seek table that standard decoders skip."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

# Magic numbers, and the struct formats of the seek table's header and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _FOOTER = "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the trailing seek table frame from each data frame's (compressed, decompressed) sizes."""
    payload = np.array(frame_sizes, "<u4").tobytes() + struct.pack(
        _FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC
    )
    return struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(payload)) + payload


class SeekableFile:
    """Random-access reader for the frames of an open seekable Zstandard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_size
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, table_end)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        entries = np.frombuffer(
            file.read_at(4 * n_fields * n_frames, table_end - 4 * n_fields * n_frames),
            "<u4",
        )
        self._starts = [0, *np.cumsum(entries[::n_fields], dtype=np.int64).tolist()]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        start = self._starts[index]
        stop = self._starts[index + 1]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
