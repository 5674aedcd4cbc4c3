"""Count the frequent phrases in a corpus using a partitioned, depth-limited suffix tree over words.

This uses the vertical partitioning of ERA (Mansour, Allam, Skiadopoulos and Kalnis, VLDB 2011). Suffixes are
partitioned by first word into *cells*, so suffixes with the same prefix share a cell. A cell that exceeds the memory
budget is split on a prefix one word longer, with parallelism proportional to its size. Cells that fit are packed into
groups up to the budget, and each group's subtrees are built separately. Since cells are independent, a large corpus is
processed in *waves* of cells, so only one wave's shuffle files and deeper levels are on disk at a time.

Suffixes are shuffled in compressed chunks (``parcels``), one per cell and slice of text. Duplicate suffixes are merged
into a leaf with their total count. Hashes are only used for partitioning and ordering. Words are always stored in
full, so all counts are exact.

Subtrees are built top-down. As in ERA, the next word is only read for active leaves, which here are those under a
frequent node. Splitting a cell only examines its prefixes, so each additional level is cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.llm.arrays import Ragged, TextBlock, hash_integers, iter_text_blocks
from airgrid.llm.frames import TEXT, stored
from airgrid.operators.joins import lookup
from airgrid.sources.scratch import (
    materialize,
    materialize_with_totals,
    new_scratch_path,
)

# Bytes that end a text segment, and bytes that separate words within a segment.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"

_BLANK, _IN_WORD, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in _BLANKS
        else _PIECE_END if byte in _PHRASE_DELIMITERS else _IN_WORD
    )
    for byte in range(256)
)

_CHUNK_SCHEMA = "cell long, leaves long, load long, content binary"
_NODE_SCHEMA = "path string, count long"
_SLICE_WORDS = 1 << 19

# Maximum number of cells per split. With more, a slice's chunks would be too small to compress well.
_FAN_OUT = 512

# Number of leading bits of the 64-bit suffix sort key that depend only on the root and the first word.
_LEADING_BITS = 24

# Minimum wave size, in multiples of the memory budget, that justifies the overhead of separate jobs.
_MIN_BUDGETS_PER_WAVE = 8

# A slice's chunks are written in cell order, so small Parquet pages let each wave skip the other waves' data.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 16}

# Memory estimate for building a subtree: overhead in bytes per leaf word, and number of copies of the text.
_WORD_BYTES, _TEXT_COPIES = 24, 3


@stored
def count_phrases(
    docs: DataFrame,
    corpus: str = "''",
    max_words: int = 5,
    min_count: int = 100,
    budget_bytes: int = 128 << 20,
    most_waves: int = 4,
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words whose ``count`` in a ``corpus`` is at least ``min_count``.

    ``corpus`` is a SQL expression, such as the language; null is treated as the empty string. Texts are
    ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks. A phrase is a sequence of consecutive words
    in one segment, joined by spaces. Overlapping occurrences and duplicate rows all count, and null text has no words.
    Neither ``budget_bytes`` nor ``most_waves`` affects the result.

    The root of each tree is included regardless of its count, as an empty phrase with the corpus's total word count.
    """
    if max_words < 1:
        raise ValueError("max_words must be at least 1")
    spark = docs.sparkSession
    folder = new_scratch_path(docs.sparkSession)

    # Prefix every suffix with the corpus name, encoded so that it is never empty and contains no spaces.
    root_expr = f"concat('#', hex(coalesce(string({corpus}), ''))) AS root"
    texts = docs.selectExpr(root_expr, f"concat({TEXT}, '.') AS text")
    texts.mapInArrow(
        partial(_partition_texts, depth=max_words), _CHUNK_SCHEMA
    ).write.options(**_SMALL_PAGE_OPTIONS).parquet(folder)
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(folder)

    (total_bytes,) = chunks.selectExpr("coalesce(sum(load), 0)").first()
    num_waves = max(
        min(total_bytes // (_MIN_BUDGETS_PER_WAVE * budget_bytes), most_waves), 1
    )
    nodes = [
        _subtrees(
            chunks.where(f"cell >= {start} AND cell < {end}"),
            max_words,
            min_count,
            budget_bytes,
        )
        for start, end in pairwise(
            wave * _FAN_OUT // num_waves for wave in range(num_waves + 1)
        )
    ]
    counts = (
        reduce(DataFrame.union, nodes)
        .groupBy("path")
        .agg(*exprs("sum(count) AS count"))
    )
    return (
        counts.selectExpr("split(substr(path, 2), ' ', 2) AS parts", "count")
        .where(f"count >= {min_count} OR size(parts) = 1")
        .selectExpr(
            "string(unhex(parts[0])) AS corpus",
            "coalesce(get(parts, 1), '') AS phrase",
            "count",
        )
    )


@stored
def _subtrees(
    parcels: DataFrame, depth: int, min_count: int, budget_bytes: int
) -> DataFrame:
    """Build the subtree nodes for a set of first-word cells from their materialized chunks (``parcels``)."""
    min_partitions = int(parcels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = []
    build = partial(
        _build_subtrees, depth=depth, min_count=min_count, budget_bytes=budget_bytes
    )

    def repartition_salted(parcels: DataFrame, total_bytes: int) -> DataFrame:
        """Repartition by ``lot``, a salted cell key that splits oversized cells into roughly budget-sized parts."""
        salted = parcels.selectExpr(
            "*", f"cell + {_FAN_OUT} * pmod(xxhash64(content), budgets) AS lot"
        )
        return salted.repartition(
            max(min_partitions, total_bytes // (4 * budget_bytes)), "lot"
        ).sortWithinPartitions("lot")

    for length in range(1, depth + 1):
        cells, totals = materialize_with_totals(
            parcels.groupBy("cell").agg(
                *exprs(
                    "sum(load) AS total", f"ceil(sum(load) / {budget_bytes}) AS budgets"
                )
            ),
            fitting="coalesce(sum(if(budgets = 1, total, 0)), 0)",
            oversized="sum(if(budgets > 1, total, 0))",
        )
        within_budget, oversized = (
            lookup(parcels, cells.where(f"budgets {op} 1"), "cell", "inner")
            for op in "=>"
        )
        new_nodes = repartition_salted(within_budget, totals["fitting"]).mapInArrow(
            partial(build, length=length), _NODE_SCHEMA
        )
        if not totals["oversized"]:
            return reduce(DataFrame.union, nodes, new_nodes)
        if totals["fitting"]:
            nodes.append(materialize(new_nodes))
        oversized = repartition_salted(oversized, totals["oversized"])
        if length < depth:
            split = partial(
                _split_cells, length=length + 1, depth=depth, budget_bytes=budget_bytes
            )
            parcels = materialize(oversized.mapInArrow(split, _CHUNK_SCHEMA))
    return reduce(
        DataFrame.union,
        nodes,
        oversized.mapInArrow(partial(build, length=depth + 1), _NODE_SCHEMA),
    )


class _Leaves(NamedTuple):
    """Suffixes concatenated in ``text``, with their occurrence counts.

    Each suffix has ``width`` space-terminated words at the offsets in ``starts``: the root, its own words, and empty
    words as padding.
    """

    text: pa.Buffer
    starts: np.ndarray
    totals: np.ndarray
    width: int

    @classmethod
    def unpacked(cls, parcels: pa.RecordBatch, depth: int) -> _Leaves:
        decompress = zstandard.ZstdDecompressor().decompress
        text_offsets = (8 * parcels["leaves"].to_numpy()).tolist()
        contents = [
            memoryview(decompress(content))
            for content in parcels["content"].to_pylist()
        ]
        totals = np.frombuffer(
            b"".join(
                content[:offset] for content, offset in zip(contents, text_offsets)
            ),
            np.int64,
        )
        text = b"".join(
            content[offset:] for content, offset in zip(contents, text_offsets)
        )
        starts = np.flatnonzero(
            np.append(True, np.frombuffer(text, np.uint8) == ord(" "))
        )
        return cls(pa.py_buffer(text), starts, totals, depth + 1)

    def whole(self) -> pa.Array:
        return _strings_from_buffer(self.text, self.starts[:: self.width])

    def words(self, leaves: np.ndarray, level: int) -> pa.Array:
        return _strings_from_buffer(self.text, self.starts).take(
            leaves * self.width + level
        )

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash each leaf's root and first ``length`` words."""
        ends = self.starts[1:].reshape(-1, self.width)[:, [length, -1]]
        prefixes = (
            _strings_from_buffer(self.text, np.append(0, ends))
            .take(np.arange(0, ends.size, 2))
            .dictionary_encode()
        )
        return _hashes(prefixes.dictionary)[prefixes.indices.to_numpy()]


def _strings_from_buffer(text: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy string array over ``text``, split at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), text
    )


def _strings_to_buffer(strings: pa.LargeStringArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return a string array's data buffer and offsets. Inverse of :func:`_strings_from_buffer`."""
    _, offsets, text = strings.buffers()
    return text, np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)


def _hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string deterministically, so results match across tasks."""
    return TextBlock(strings).words(bytes([1] * 256)).sums()


def _pack_chunks(
    suffixes: pa.Array, totals: np.ndarray, cells: np.ndarray, depth: int
) -> pa.RecordBatch:
    """Compress each run of leaves in the same cell into one chunk."""
    (text, starts), compress = (
        _strings_to_buffer(suffixes),
        zstandard.ZstdCompressor().compress,
    )
    bounds = np.append(np.flatnonzero(np.diff(cells, prepend=-1)), len(cells))
    runs = zip(np.split(totals, bounds[1:-1]), pairwise(starts[bounds].tolist()))
    contents = pa.array(
        [
            compress(b"".join([counts, text[start:end]]))
            for counts, (start, end) in runs
        ],
        pa.binary(),
    )
    memory_bytes = (
        np.diff(bounds) * (depth + 1) * _WORD_BYTES
        + np.diff(starts[bounds]) * _TEXT_COPIES
    )
    return pa.record_batch(
        {
            "cell": cells[bounds[:-1]],
            "leaves": np.diff(bounds),
            "load": memory_bytes,
            "content": contents,
        }
    )


def _partition_texts(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [_words(block) for _, block in iter_text_blocks(batch["text"])]
        words = pa.concat_arrays(
            [*(block.values for block in blocks), batch["root"]]
        ).dictionary_encode()
        (word_ids, roots), end_id = (
            np.split(words.indices.to_numpy(), [-len(batch)]),
            words.dictionary.index("").as_py(),
        )
        roots = np.repeat(roots, np.concatenate([block.sizes for block in blocks]))
        vocabulary = pc.binary_join_element_wise(words.dictionary, "", " ").cast(
            pa.large_string()
        )
        starts = np.flatnonzero(word_ids != end_id)
        hashes = _hashes(vocabulary)
        for offset in range(0, len(starts), _SLICE_WORDS):
            positions = starts[offset : offset + _SLICE_WORDS]
            levels = [roots[positions]]
            for _ in range(depth):
                levels.append(word_ids[positions])
                positions = positions + (levels[-1] != end_id)
            yield _partition_slice(levels, vocabulary, hashes)


def _partition_slice(
    levels: list[np.ndarray], vocabulary: pa.Array, hashes: np.ndarray
) -> pa.RecordBatch:
    """Partition suffixes, given as one array of word ids per level, into chunks.

    Each successive word affects fewer bits of the sort key, so a single sort clusters suffixes by cell, then by shared
    prefix (which improves compression), and makes duplicates adjacent. Duplicates separated by a key collision remain
    separate leaves.
    """
    roots, first_words, *deeper_levels = levels
    keys = hash_integers(hash_integers(hashes[roots]) ^ hashes[first_words])
    trailing_bits = 64 - _LEADING_BITS
    for step, words in enumerate(deeper_levels):
        keys ^= hashes[words] >> (
            _LEADING_BITS + trailing_bits * step // len(deeper_levels)
        )
    order = np.argsort(keys)
    sorted_levels = [words[order] for words in levels]
    run_starts = np.flatnonzero(
        reduce(
            np.logical_or, (np.diff(words, prepend=-1) != 0 for words in sorted_levels)
        )
    )
    suffix_words = vocabulary.take(
        np.column_stack([words[run_starts] for words in sorted_levels]).ravel()
    )
    leaves = _Leaves(
        *_strings_to_buffer(suffix_words),
        np.diff(run_starts, append=len(order)),
        len(levels),
    )
    cells = (keys[order[run_starts]] >> trailing_bits) * _FAN_OUT >> _LEADING_BITS
    return _pack_chunks(
        leaves.whole(), leaves.totals, cells.view(np.int64), len(levels) - 1
    )


def _words(block: TextBlock) -> Ragged:
    """Split each text into ASCII-lowercased words, with an empty word marking the end of each segment."""
    starts, lengths = block.spans(_BYTE_CLASSES)
    classes = block.classes(_BYTE_CLASSES).values
    word_bytes = Ragged.of_sizes(
        block.bytes.values[classes == _IN_WORD],
        lengths * (classes[starts.values] == _IN_WORD),
    )
    buffers = map(
        pa.py_buffer, (word_bytes.offsets.astype(np.int32), word_bytes.values)
    )
    return starts.holding(
        pc.ascii_lower(pa.StringArray.from_buffers(len(lengths), *buffers))
    )


def _split_cells(
    batches: Iterator[pa.RecordBatch], length: int, depth: int, budget_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each cell by ``length``-word prefix into cells of about a quarter of the budget, up to the fan-out."""
    for group in _rebatch_by_budget(batches, budget_bytes):
        leaves = _Leaves.unpacked(group, depth)
        leaf_counts = group["leaves"].to_numpy()
        num_splits = np.repeat(
            np.minimum(4 * group["budgets"].to_numpy(), _FAN_OUT).view(np.uint64),
            leaf_counts,
        )
        base_cell_ids = np.repeat(
            hash_integers(group["cell"].to_numpy()) >> np.uint64(2), leaf_counts
        )
        cells = (base_cell_ids + leaves.prefix_hashes(length) % num_splits).view(
            np.int64
        )
        order = np.argsort(cells, kind="stable")
        yield _pack_chunks(
            leaves.whole().take(order), leaves.totals[order], cells[order], depth
        )


def _rebatch_by_budget(
    batches: Iterator[pa.RecordBatch], budget_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by ``lot`` to fit the budget. A ``lot`` is never split, even if it exceeds the budget."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        while (cumulative_bytes := np.cumsum(chunks["load"].to_numpy()))[
            -1
        ] > budget_bytes:
            ends = np.flatnonzero(np.diff(chunks["lot"].to_numpy()))
            if not len(ends):
                break
            split_point = (
                ends[
                    max(
                        np.searchsorted(cumulative_bytes[ends], budget_bytes, "right")
                        - 1,
                        0,
                    )
                ]
                + 1
            )
            yield chunks[:split_point]
            chunks = chunks[split_point:]
        pending = [chunks]
    yield from pending


def _build_subtrees(
    batches: Iterator[pa.RecordBatch],
    length: int,
    depth: int,
    min_count: int,
    budget_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each group's subtree nodes level by level, with the total count of the leaves under each node.

    Nodes shallower than ``length`` words may also have leaves in other groups, so they are kept regardless of count.
    All other nodes have complete counts, so infrequent ones can be pruned along with their descendants.
    """
    for group in _rebatch_by_budget(batches, budget_bytes):
        leaves = _Leaves.unpacked(group, depth)
        paths = pa.array([""])
        active = np.arange(len(leaves.totals))
        parents = np.zeros(len(leaves.totals), np.int64)
        for level in range(depth + 1):
            words = leaves.words(active, level).dictionary_encode()
            edges = pa.array(
                parents << 32 | words.indices.to_numpy()
            ).dictionary_encode()
            (node_parents, labels), nodes = (
                np.divmod(edges.dictionary.to_numpy(), 1 << 32),
                edges.indices.to_numpy(),
            )
            counts = np.zeros(len(labels), np.int64)
            vocabulary = words.dictionary.cast(pa.string())
            np.add.at(counts, nodes, leaves.totals[active])

            keep_mask = ((counts >= min_count) | (level < length)) & (
                labels != vocabulary.index(" ").as_py()
            )
            if not keep_mask.any():
                break
            paths = pc.binary_join_element_wise(
                paths.take(node_parents[keep_mask]),
                vocabulary.take(labels[keep_mask]),
                "",
            )
            yield pa.record_batch(
                {"path": pc.ascii_rtrim(paths, " "), "count": counts[keep_mask]}
            )
            active_mask = keep_mask[nodes]
            active = active[active_mask]
            parents = (np.cumsum(keep_mask) - 1)[nodes[active_mask]]
