"""Split a corpus into shards, minimizing the largest shard and keeping groups intact. No Python runs per row.

Groups are ordered by their smallest id, and each shard is a contiguous range of groups. A capacity is feasible if
greedy packing needs no more than the available shards; a binary search finds the smallest feasible capacity.

The search only needs the group boundaries near its split points. A range whose inner boundaries have not been fetched
is assumed to be splittable anywhere, which gives a lower bound on the capacity. If no split point at that capacity
falls in such a range, the result is exact. Otherwise a fixed number of boundaries around each unresolved split point
is fetched, and the search is repeated.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.frames import (
    DOCUMENT_KEY,
    ALL_GROUPS,
    join_results,
    has_duplicate_ids,
    unused_column_prefix,
    stored,
)
from airgrid.operators.joins import with_group_aggregates
from airgrid.operators.ordered import row_position, with_window_columns, sum_preceding
from airgrid.sources.scratch import materialize, materialize_with_totals

_TEXT_BYTES = "coalesce(octet_length(text), 0)"


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: str = _TEXT_BYTES,
    group: str = "coalesce(text, '')",
    per_cut: int = 1024,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` (its consecutive, zero-based position in the shard).

    ``size`` and ``group`` are SQL expressions. By default, identical texts form a group and null text is treated as
    empty. Null or negative sizes count as 0, and null group keys form one group. Rows in a group get adjacent slots
    ordered by id, nulls first. Groups with the same smallest id are ordered by hash. Duplicate rows each get a slot.

    Among the splits that minimize the largest shard, the chosen one gives each oversized group its own shard and
    minimizes the largest of the rest. No shard is empty unless there are fewer groups than shards. Each search
    iteration fetches at most ``per_cut`` boundaries per shard; this setting does not affect the result.
    """
    if shards < 1 or per_cut < 2:
        raise ValueError("shards must be at least 1, and per_cut at least 2")
    row_id = DOCUMENT_KEY["doc_id"]
    temp_id_col = unused_column_prefix(docs)
    if has_duplicate_ids(docs):
        docs = materialize(
            docs.withColumn(temp_id_col, F.monotonically_increasing_id())
        )
        row_id = temp_id_col
    rows = docs.selectExpr(
        f"{row_id} AS row_id",
        f"{DOCUMENT_KEY['doc_id']} AS doc_id",
        f"bigint(greatest({size}, 0)) AS size",
        f"xxhash64({group}) AS digest_a",
        f"xxhash64(1, {group}) AS digest_b",
    )
    return join_results(
        docs, _assign_shard_slots(rows, shards, per_cut), {"row_id": row_id}
    ).drop(temp_id_col)


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write each shard to ``shard=<n>`` in a new folder. A shard can span many tasks; file names sort in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(folder, partitionBy="shard")


@stored
def _assign_shard_slots(rows: DataFrame, shards: int, per_cut: int) -> DataFrame:
    digest_cols = ["digest_a", "digest_b"]
    grouped = with_group_aggregates(
        materialize(rows), digest_cols, "min(struct(doc_id, row_id)) AS head"
    )
    helper_exprs = (
        "head.doc_id AS earliest",
        "struct(doc_id, row_id) = head AS opens",
        "0 AS line",
    )
    ordered = with_window_columns(
        materialize(grouped.selectExpr("* EXCEPT (head)", *helper_exprs)),
        ["line"],
        ["earliest", *digest_cols, "doc_id", "row_id"],
        ALL_GROUPS,
        place=row_position(0),
        rank=sum_preceding("int(opens)"),
        offset=sum_preceding("size"),
    )
    ordered = ordered.select("row_id", "size", "opens", "place", "rank", "offset")
    ordered, totals = materialize_with_totals(
        ordered, groups="count_if(opens)", size="sum(size)"
    )
    boundaries = ordered.where("opens")
    split_points = _minimax_split_points(
        boundaries, totals["groups"], totals["size"] or 0, shards, per_cut
    )
    starts = sorted(
        {
            0,
            *_fetch(
                boundaries, [(rank, rank, 1) for rank in split_points], "place"
            ).values(),
        }
    )
    shard_start_expr = f"array({', '.join(f'{start}L' for start in starts)})[shard]"
    sharded = ordered.selectExpr("*", f"{_binary_search_sql('place', starts)} AS shard")
    return sharded.selectExpr(
        "row_id", "size", "shard", f"place - {shard_start_expr} AS slot"
    )


def _minimax_split_points(
    boundaries: DataFrame, groups: int, total: int, shards: int, per_cut: int
) -> list[int]:
    """Return the ``rank`` of the group that starts each shard after the first. A group starts at its ``offset``."""
    offset_by_rank = {0: 0, groups: total}
    while True:
        pack = partial(_pack_greedily, *zip(*sorted(offset_by_rank.items())), shards)
        best = pack(
            bisect_left(
                range(total),
                True,
                key=lambda capacity, pack=pack: pack(capacity).is_feasible,
            )
        )
        if not best.doubtful:
            greedy_splits = best.cuts + [groups] * (shards - 1 - len(best.cuts))
            return [
                min(rank, max(shard, groups - shards + shard))
                for shard, rank in enumerate(greedy_splits, 1)
            ]
        offset_by_rank |= _fetch(
            boundaries,
            [_sample_rank_range(*span, per_cut) for span in best.doubtful],
            "offset",
        )


class _PackingResult(NamedTuple):
    is_feasible: bool
    cuts: list[int]
    doubtful: set[tuple[int, int]]


def _pack_greedily(
    ranks: Sequence[int], offsets: Sequence[int], shards: int, capacity: int
) -> _PackingResult:
    """Pack shards greedily up to ``capacity``, assuming ranges with unknown boundaries can be split anywhere."""
    packed_size = 0
    split_points = []
    unresolved_ranges = set()
    while len(split_points) < shards and packed_size + capacity < offsets[-1]:
        index = bisect_right(offsets, packed_size + capacity) - 1
        is_one_group = ranks[index + 1] == ranks[index] + 1
        if not is_one_group:
            unresolved_ranges.add((ranks[index], ranks[index + 1]))
        if offsets[index] <= packed_size:
            # A group that exceeds the capacity gets its own shard.
            index += 1
            packed_size = offsets[index]
        else:
            packed_size = offsets[index] if is_one_group else packed_size + capacity
        if packed_size < offsets[-1]:
            split_points.append(ranks[index])
    return _PackingResult(len(split_points) < shards, split_points, unresolved_ranges)


def _sample_rank_range(first: int, last: int, count: int) -> tuple[int, int, int]:
    """Return (first, last, step) for about ``count`` evenly spaced ranks, widening the range if it has fewer."""
    margin = max(count - (last - first), 0) // 2
    return first - margin, last + margin, -((first - last) // count)


def _fetch(
    boundaries: DataFrame, spans: Sequence[tuple[int, int, int]], column: str
) -> dict[int, int]:
    """Collect ``column`` keyed by rank, for the ranks in each inclusive (first, last, step) span."""
    ranges = boundaries.sparkSession.sql(
        f"SELECT explode(from_json('{json.dumps(spans)}', 'array<array<long>>')) span"
    )
    requested_ranks = ranges.selectExpr(
        "explode(sequence(span[0], span[1], span[2])) AS rank"
    )
    return dict(
        boundaries.join(requested_ranks, "rank", "left_semi")
        .select("rank", column)
        .collect()
    )


def _binary_search_sql(value: str, starts: Sequence[int], first: int = 0) -> str:
    """Build SQL that binary-searches the sorted ``starts`` for the index of the last entry <= ``value``."""
    if len(starts) == 1:
        return str(first)
    mid = len(starts) // 2
    lower = _binary_search_sql(value, starts[:mid], first)
    upper = _binary_search_sql(value, starts[mid:], first + mid)
    return f"if({value} < {starts[mid]}, {lower}, {upper})"
