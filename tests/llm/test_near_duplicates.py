"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from airgrid.llm.linking import label_components
from airgrid.llm.near_duplicates import (
    TaskLimits,
    drop_near_duplicates,
    group_near_duplicates,
)
from airgrid.llm.sketches import Similarity
from tests.llm.corpus import (
    make_text_block,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.rows import values


def extract_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def group_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if shingles[left_id] and 100 * len(
            shingles[left_id] & shingles[right_id]
        ) >= 75 * len(shingles[left_id] | shingles[right_id]):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def mutate_words(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_rows() -> list[tuple]:
    """Return rows with a large near-threshold cluster, a transitive chain, boilerplate, exact duplicates and short texts."""
    rng = random.Random(1)
    chain_words = generate_text(2, 400).split()
    texts = [
        *(
            mutate_words(generate_text(1, 150), rng, rng.randint(1, 4))
            for _ in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(
            f"{generate_text(3, 100)} {generate_text(100 + i // 2, 12 + i // 2)} {i}"
            for i in range(70)
        ),
        *[
            generate_text(4, 50),
            generate_text(4, 50).upper(),
            generate_text(4, 50).replace(" ", "\t\n"),
        ]
        * 4,
        *(generate_text(5, size) for size in (64, 84)),
        *(generate_text(6, size) for size in (63, 84)),
        *[
            "a b c",
            "A  b c",
            "a b",
            "b a",
            "É",
            "é",
            "",
            "",
            None,
            "a a a a a",
            "a a a a a a",
        ],
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "limits",
    [TaskLimits(), TaskLimits(documents=8), TaskLimits(text_bytes=3000, links=0)],
)
def test_groups_match_brute_force_regardless_of_task_limits(
    spark, tangled_rows, limits
):
    grouped_df = group_near_duplicates(documents(spark, tangled_rows), limits=limits)
    assert values(
        grouped_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == group_duplicates_brute_force(tangled_rows)


def test_odd_sketch_estimates_and_lsh_band_collisions_match_theory():
    similarity = Similarity()
    shingle_sets = (
        similarity.shingle_sets(
            make_text_block(generate_text(seed, size) for seed in range(2000))
        )
        for size in (64, 84)
    )
    left_minhash, right_minhash = map(similarity.minhash, shingle_sets)
    estimates = similarity.estimate(
        similarity.odd_sketches(left_minhash), similarity.odd_sketches(right_minhash)
    )
    assert (estimates.mean(), estimates.std()) == pytest.approx(
        (0.75, 0.029), abs=0.004
    )
    assert estimates.min() > similarity.lowest_estimate > 0.55
    collisions = (
        similarity.band_keys(left_minhash) == similarity.band_keys(right_minhash)
    ).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx(
        (50 * 0.75**5, 3.0), abs=0.25
    )
    unrelated_estimates = similarity.estimate(
        similarity.odd_sketches(left_minhash),
        similarity.odd_sketches(right_minhash[::-1]),
    )
    assert unrelated_estimates.max() < 0.3


@pytest.mark.parametrize("task_links", [1000, 0])
def test_shuffled_chain_is_labelled_with_min_node_id(spark, task_links):
    nodes = random.Random(1).sample(range(10, 70), 60)
    edges_df = table(
        spark, "node long, other long", [*zip(nodes, nodes[1:]), (3, 2), (5, 5)]
    )
    actual = values(label_components(edges_df, "label", task_links), "doc_id", "label")
    assert actual == [(2, 2), (3, 2), *((node, 10) for node in range(10, 70))]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 60)),
        (2, generate_text(3, 60)),
        (9007, generate_text(4, 290_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    duplicate_of = {9004: 2, 9007: 9005}
    expected = [
        (
            doc_id,
            len(extract_shingles(text)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in rows
    ]
    assert values(
        group_near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept"
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, generate_text(1, 61)),
        (4, generate_text(2, 60)),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs.columns,
        [None, 2, 4],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
