"""Flat-array text representations, so each NumPy call processes about 1 MB of documents instead of a single row."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 1 << 20
_ROW_BYTES = 512

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte-class lookup tables for tokenization: a token is a run of bytes with the same nonzero class.
WHITESPACE_CLASSES = bytes(
    0 if chr(byte) in string.whitespace else 1 for byte in range(256)
)
ALPHANUMERIC_CLASSES = bytes(
    1 if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)
PUNCTUATION_CLASSES = bytes(
    non_space + alnum
    for non_space, alnum in zip(WHITESPACE_CLASSES, ALPHANUMERIC_CLASSES)
)
LINE_CLASSES = bytes(0 if chr(byte) == "\n" else 1 for byte in range(256))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the characters, calling it once per distinct character."""
    counts = np.bincount(code_points)
    table = np.zeros(len(counts), dtype)
    unique_points = np.flatnonzero(counts)
    table[unique_points] = [func(chr(point)) for point in unique_points.tolist()]
    return table.take(code_points)


class Ragged(NamedTuple):
    """Variable-length lists stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def ranges(
        cls, starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
    ) -> Ragged:
        """Build one integer range for each start and size."""
        flat_range = cls.of_sizes(np.arange(0, step * sizes.sum(), step), sizes)
        return flat_range.holding(
            flat_range.values
            + np.repeat(starts - step * flat_range.offsets[:-1], sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> Ragged:
        positions = Ragged.ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        return positions.holding(self.values[positions.values])

    def sums(self) -> np.ndarray:
        non_empty = self.sizes > 0
        totals = np.zeros(
            len(non_empty),
            {"f": np.float64, "u": np.uint64}.get(self.values.dtype.kind, np.int64),
        )
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def windows(self, width: int) -> Ragged:
        """Return the start positions in ``values`` of each list's sliding windows of size ``width``."""
        return Ragged.ranges(self.offsets[:-1], np.maximum(self.sizes - width + 1, 0))

    def grams(self, width: int) -> Ragged:
        """Return an n-gram hash for each of the :meth:`windows`. The values must already be hashes."""
        hashes = self.values.copy()
        for shift in range(1, width):
            hashes *= _MIX_1
            hashes[:-shift] += self.values[shift:]
        starts = self.windows(width)
        return starts.holding(hashes[starts.values])

    def covered(self, width: int, window_mask: np.ndarray) -> Ragged:
        """Flag the values covered by any of the :meth:`windows` selected by ``window_mask``."""
        is_covered = np.zeros(len(self.values), bool)
        is_covered[self.windows(width).values[window_mask, None] + np.arange(width)] = (
            True
        )
        return self.holding(is_covered)

    def codes(self) -> np.ndarray:
        """Apply :func:`factorize` to lists of hashes, treating equal hashes in different lists as distinct."""
        return factorize(
            self.values
            ^ np.repeat(hash_integers(np.arange(len(self.sizes))), self.sizes)
        )

    def distinct(self) -> Ragged:
        return self.where(np.diff(np.maximum.accumulate(self.codes()), prepend=-1) > 0)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class TextBlock:
    """A batch of texts and their UTF-8 bytes. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array) -> None:
        # Concatenating copies a sliced array into new buffers, so its first text starts at offset 0.
        self.texts = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_string())
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.bytes = Ragged(
            np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets
        )

    def __len__(self) -> int:
        return len(self.texts)

    def code_points(self) -> Ragged:
        points = np.frombuffer(
            str(self.bytes.values, "utf-8").encode("utf-32-le"), np.uint32
        )
        return Ragged.of_sizes(points, pc.utf8_length(self.texts).to_numpy())

    def classes(self, table: bytes) -> Ragged:
        """Look up the class of each byte in ``table``."""
        return self.bytes.holding(
            np.frombuffer(self.bytes.values.tobytes().translate(table), np.int8)
        )

    def spans(self, table: bytes = WHITESPACE_CLASSES) -> tuple[Ragged, np.ndarray]:
        """Return the tokens' byte offsets within the block, grouped by text, and their byte lengths."""
        classes = self.classes(table).values
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bytes.offsets] = True
        in_token = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        last_bytes = np.flatnonzero(is_boundary[1:] & in_token)
        return (
            Ragged(starts, np.searchsorted(starts, self.bytes.offsets)),
            last_bytes - starts + 1,
        )

    def words(self, table: bytes = WHITESPACE_CLASSES) -> Ragged:
        """Return a 64-bit hash of each full token, computed in 8-byte chunks."""
        starts, lengths = self.spans(table)
        padded = np.concatenate([self.bytes.values, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return hash_integers(
                (u64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _GOLDEN
            )

        hashes = hash_chunks(starts.values, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        tails = Ragged.ranges(
            starts.values[long_tokens] + 8, (lengths[long_tokens] - 1) // 8, step=8
        )
        ends = np.repeat(starts.values[long_tokens] + lengths[long_tokens], tails.sizes)
        hashes[long_tokens] += tails.holding(
            hash_chunks(tails.values, ends - tails.values)
        ).sums()
        return starts.holding(hashes)


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, TextBlock]]:
    """Split ``texts`` at row boundaries into blocks of about 1 MB to bound the size of intermediate arrays."""
    row_sizes = np.maximum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // _BLOCK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop), TextBlock(texts[start:stop])
