"""Test shard assignment against the optimal contiguous partitioning, and verify the written shards."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrid.llm import sharding
from airgrid.llm.queries import balanced_shards
from airgrid.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tests.rows import get_explain_output, values


def compute_minimax_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the smallest possible maximum shard size, using dynamic programming over all split points."""
    best = offsets = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        best = [
            min(max(best[split], end - offsets[split]) for split in range(stop + 1))
            for stop, end in enumerate(offsets)
        ]
    return best[-1]


def find_shard_boundaries(
    sizes: list[int], num_shards: int, per_cut: int
) -> tuple[list[int], int]:
    """Return the split points and the number of boundaries fetched during the search."""
    offsets = [0, *accumulate(sizes)]
    fetched_ranks = []

    def fake_fetch(boundaries, spans, column) -> dict[int, int]:
        ranks = {
            rank
            for first, last, step in spans
            for rank in range(first, last + 1, step)
            if 0 <= rank < len(sizes)
        }
        fetched_ranks.extend(ranks)
        return {rank: offsets[rank] for rank in ranks}

    with patch.object(sharding, "_fetch", fake_fetch):
        return sharding._minimax_split_points(
            None, len(sizes), offsets[-1], num_shards, per_cut
        ), len(fetched_ranks)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 400), max_size=40), st.integers(1, 9)
)
def test_split_points_are_optimal_regardless_of_fetch_size(sizes, num_shards):
    split_points, _ = find_shard_boundaries(sizes, num_shards, per_cut=2)
    partitions = [
        sizes[start:stop] for start, stop in pairwise([0, *split_points, len(sizes)])
    ]
    assert max(map(sum, partitions)) == compute_minimax_shard_size(sizes, num_shards)
    assert (
        sum(map(bool, partitions)) == min(num_shards, len(sizes))
        and sum(partitions, []) == sizes
    )
    assert split_points == find_shard_boundaries(sizes, num_shards, per_cut=1000)[0]


def test_isolates_skewed_group_with_few_boundary_fetches():
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(7, 1)) for _ in range(1_000_000)]
    sizes[400_000] = sum(sizes) // 2
    split_points, num_fetched = find_shard_boundaries(sizes, 24, per_cut=256)
    *other_sizes, largest_size = sorted(
        sum(sizes[start:stop])
        for start, stop in pairwise([0, *split_points, len(sizes)])
    )
    assert (
        largest_size == sizes[400_000]
        and max(other_sizes) < 1.05 * sum(other_sizes) / 23
    )
    assert num_fetched < 50_000


def test_balanced_shards_colocates_identical_texts_in_optimal_shards(
    spark, tmp_path, large_data_plans
):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "é😀",
        *(generate_text(seed, rng.randrange(1, 80)) for seed in range(150)),
    ]
    rows = list(enumerate([*texts, *rng.choices(texts, k=100)]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = balanced_shards(spark, str(tmp_path))
    actual = sharded_df.orderBy("shard", "slot").collect()

    contents = {doc_id: (text or "").encode() for doc_id, text in rows}
    sorted_ids = sorted(
        contents,
        key=lambda doc_id: (list(contents.values()).index(contents[doc_id]), doc_id),
    )
    expected = [
        (doc_id, len(contents[doc_id]) + 8, zlib.crc32(contents[doc_id]), "bytes", None)
        for doc_id in sorted_ids
    ]
    assert [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in actual
    ] == expected

    shards = [list(members) for _, members in groupby(actual, lambda row: row.shard)]
    text_groups = [
        list(members)
        for _, members in groupby(actual, lambda row: contents[row.doc_id])
    ]
    assert [members[0].shard for members in shards] == list(range(24))
    assert all(
        [row.slot for row in members] == list(range(len(members))) for members in shards
    )
    assert all(members[0].shard == members[-1].shard for members in text_groups)
    shard_sizes, group_sizes = (
        [sum(row.size for row in members) for members in partitions]
        for partitions in (shards, text_groups)
    )
    assert max(shard_sizes) == compute_minimax_shard_size(group_sizes, 24)
    assert "Python" not in get_explain_output(sharded_df)


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, make_edge_case_rows())).selectExpr(
            "*", "1 AS row_id"
        ),
        20,
    )
    assert values(sharded_df, "doc_id", "text", "row_id") == sort_rows(
        (*row, 1) for row in make_edge_case_rows()
    )
    write_shards(sharded_df, str(tmp_path / "shards"))

    slots = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    text_counts = Counter(text or "" for _, text in make_edge_case_rows())
    assert sorted(slots) == sorted(list(range(count)) for count in text_counts.values())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
