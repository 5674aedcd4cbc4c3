"""Cluster similar documents into connected components without enumerating all pairs.

A tile is a bounded set of rows compared in one task. Within a tile, already connected rows are not compared again and
each row emits at most one edge, so processing a tile of near-duplicates costs about as much as scanning it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airgrid.llm.arrays import Ragged
from airgrid.operators.components import connected_components
from airgrid.operators.joins import with_group_aggregates
from airgrid.sources.scratch import materialize

# Takes a batch of complete tiles and returns a pairwise similarity predicate over two arrays of row indices.
Comparison = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_RUN_BYTES, _STEP_ROWS = 1 << 20, 256


def link_in_tiles(
    df: DataFrame, comparison: Comparison, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``doc_id`` edges (``node``, ``other``) that transitively connect all similar rows within each ``tile``.

    Rows with the same ``known`` value start in the same component. Rows are processed in ``order``.
    """
    tiles = df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile"
    )
    return tiles.sortWithinPartitions("tile", *order).mapInArrow(
        partial(_link_batches, comparison=comparison), "node long, other long"
    )


def label_components(
    edges: DataFrame, label_col: str, max_task_edges: int
) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with the minimum id of its connected component, in ``label_col``.

    Graphs with at most ``max_task_edges`` edges are processed in one task. Larger graphs use distributed contraction.
    """
    edges = materialize(edges.where("node <> other").distinct())
    if edges.count() <= max_task_edges:
        labels = edges.coalesce(1).mapInArrow(
            _label_batches, "node long, smallest long"
        )
    else:
        labels = with_group_aggregates(
            materialize(connected_components(edges)),
            ["component"],
            "min(node) AS smallest",
        )
    return materialize(labels.selectExpr("node AS doc_id", f"smallest AS {label_col}"))


def _link_batches(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        ids = batch["doc_id"].to_numpy()
        roots = _find_component_roots(batch, comparison(batch))
        is_linked = ids != ids[roots]
        yield pa.record_batch({"node": ids[is_linked], "other": ids[roots][is_linked]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into batches of complete tiles: about 1 MiB each, or one larger tile."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[start : start + _STEP_ROWS]
        for batch in batches
        for start in range(0, len(batch), _STEP_ROWS)
    ):
        buffered_bytes += chunk.nbytes
        tiles = chunk["tile"].to_numpy()
        current_tile = buffer[-1]["tile"][-1].as_py() if buffer else tiles[0]
        if buffered_bytes >= _RUN_BYTES and tiles[-1] != current_tile:
            split_index = np.searchsorted(tiles, tiles[-1])
            yield pa.concat_batches([*buffer, chunk[:split_index]])
            buffer = []
            buffered_bytes = 0
            chunk = chunk[split_index:]
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_component_roots(
    batch: pa.RecordBatch, is_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the index of the root of each row's connected component within its tile.

    Each iteration takes the next row of every unfinished tile as a pivot and compares it with the later rows that are
    not yet in its component.
    """
    tiles = batch["tile"].to_numpy()
    tile_offsets = np.flatnonzero(
        np.concatenate([[True], tiles[1:] != tiles[:-1], [True]])
    )
    initial_labels = Ragged(
        batch["known"].to_numpy().view(np.uint64), tile_offsets
    ).codes()
    roots = np.unique(initial_labels, return_index=True)[1][initial_labels]
    cursors = tile_offsets[:-1]
    tile_ends = tile_offsets[1:]
    while len(cursors):
        later_rows = Ragged.ranges(cursors + 1, tile_ends - cursors - 1)
        candidates = later_rows.where(
            roots[later_rows.values] != np.repeat(roots[cursors], later_rows.sizes)
        )
        pivots = np.repeat(cursors, candidates.sizes)
        match_mask = is_match(pivots, candidates.values)
        if match_mask.any():
            merged_roots = np.arange(len(roots))
            merged_roots[roots[candidates.values[match_mask]]] = roots[
                pivots[match_mask]
            ]
            roots = merged_roots[roots]
        cursors = cursors[candidates.sizes > 0] + 1
        tile_ends = tile_ends[candidates.sizes > 0]
    return roots


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1),
        return_inverse=True,
    )
    labels = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "smallest": nodes[labels]})
