"""Test source mixing: target sizes against a reference allocation, sampling rate optimality, and rounding."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from airgrid.llm.mixing import mix_sources, explode_copies, with_word_sizes
from airgrid.llm.queries import source_mix, weighted_mix
from airgrid.llm.sampling import uniform
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.rows import values

WEIGHT_SCHEMA = "source string, weight double"


def compute_target_sizes(
    sizes: dict, weights: dict, budget_ratio: float, max_copies: int
) -> dict:
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        allocations = {
            source: budget * weights[source] / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        capped = {
            source: max_copies * sizes[source]
            for source in unallocated
            if allocations[source] > max_copies * sizes[source]
        }
        targets |= capped or allocations
        budget -= sum(capped.values())
    return targets


def group_by_source(mixed_df) -> dict:
    groups = defaultdict(list)
    for row in mixed_df.collect():
        groups[row.source].append(row)
    return groups


def test_tilted_rates_meet_targets_with_bounded_rounding_error(spark):
    rng = random.Random(1)
    weights = {"hot": 0.05, "full": 50.0, "up": 2.4, "even": 1.0, None: 1.5}
    rows = [
        (doc_id, rng.choice(["hot", *weights]), int(rng.lognormvariate(5, 1.2)) + 1)
        for doc_id in range(3000)
    ]
    docs = table(spark, "doc_id long, source string, size long", rows)
    weights_df = table(spark, WEIGHT_SCHEMA, weights.items())
    mixed_df = mix_sources(docs, weights_df, 1.3, max_copies=3)

    groups = group_by_source(mixed_df)
    targets = compute_target_sizes(
        {source: sum(row.size for row in group) for source, group in groups.items()},
        weights,
        1.3,
        3,
    )
    assert {group[0].tilt > 0 for group in groups.values()} == {True, False}
    for source, group in groups.items():
        assert group[0].target == pytest.approx(targets[source])
        assert sum(row.size * row.rate for row in group) == pytest.approx(
            targets[source], rel=1e-4
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        for row in group:
            assert row.rate == pytest.approx(
                math.exp(min(math.log(3), row.tilt * row.size))
            )
            assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
    high_fraction_rows = [
        row for group in groups.values() for row in group if 0.7 < row.rate % 1 < 0.9
    ]
    assert sum(row.copies > row.rate for row in high_fraction_rows) / len(
        high_fraction_rows
    ) == pytest.approx(0.8, abs=0.1)

    rerun_df = mix_sources(docs.repartition(5), weights_df, 1.3, max_copies=3)
    assert values(rerun_df, "doc_id", "rate", "copies") == values(
        mixed_df, "doc_id", "rate", "copies"
    )
    expected = [
        (doc_id, copy_index + 1)
        for doc_id, copies in values(mixed_df, "doc_id", "copies")
        for copy_index in range(copies)
    ]
    assert values(explode_copies(mixed_df), "doc_id", "copy") == expected


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark):
    weights = {"B": 3, "a10": 1, "a2": 2, "é": 3, None: 1}
    rows = [
        (doc_id, generate_text(doc_id, 10), None, source)
        for doc_id, source in enumerate([*weights] * 3 + ["B"] * 9)
    ]
    targets = compute_target_sizes(
        {source: 120 if source == "B" else 30 for source in weights}, weights, 1.5, 2
    )
    mixed_df = weighted_mix(with_word_sizes(documents(spark, rows)))
    assert dict(values(mixed_df, "source", "target")) == pytest.approx(targets)


def test_source_mix_matches_reference_bisection_and_sequential_rounding(
    spark, tmp_path
):
    rng = random.Random(2)
    weights = {"a": 3, "b": 1, None: 2}
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randrange(1, 90)),
            None,
            rng.choice(list(weights)),
        )
        for doc_id in range(200)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes_df = table(
        spark,
        "doc_id long, size long",
        [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows],
    )
    sizes, uniform_draws = (
        dict(values(sizes_df, "doc_id", column))
        for column in ("size", uniform(0, "doc_id", "size"))
    )
    ids_by_source = {
        source: [doc_id for doc_id, *_, doc_source in rows if doc_source == source]
        for source in weights
    }
    expected = {}
    source_sizes = {
        source: sum(map(sizes.get, ids)) for source, ids in ids_by_source.items()
    }

    for source, target in compute_target_sizes(source_sizes, weights, 1.5, 2).items():
        low, high = -1.0, 1.0
        for _ in range(60):
            rates = {
                doc_id: min(2, math.exp((low + high) / 2 * sizes[doc_id]))
                for doc_id in ids_by_source[source]
            }
            is_within_target = (
                sum(sizes[doc_id] * rate for doc_id, rate in rates.items()) <= target
            )
            low, high = (
                ((low + high) / 2, high)
                if is_within_target
                else (low, (low + high) / 2)
            )
        sampled_sizes = {
            doc_id: sizes[doc_id] * math.floor(rate) for doc_id, rate in rates.items()
        }
        odds_ratios = {
            doc_id: uniform_draws[doc_id]
            / (1 - uniform_draws[doc_id])
            * (1 - rate % 1)
            / (rate % 1)
            for doc_id, rate in rates.items()
            if rate % 1
        }
        for doc_id in sorted(odds_ratios, key=odds_ratios.get):
            if sum(sampled_sizes.values()) + sizes[doc_id] / 2 > target:
                break
            sampled_sizes[doc_id] += sizes[doc_id]
        expected |= sampled_sizes
    assert dict(values(source_mix(spark, str(tmp_path)), "doc_id", "taken")) == expected


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "one two", None, "unlisted"),
        (2, None, None, "wordless"),
    ]
    sized_df = with_word_sizes(with_clashing_columns(documents(spark, rows)))
    mixed_df = mix_sources(
        sized_df,
        table(spark, WEIGHT_SCHEMA, [(None, 1.0), (None, 1.0), ("wordless", 1.0)]),
        5,
    )
    expected = [
        (doc_id, len(split_words(text)), 2 if split_words(text) else 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert values(mixed_df, "doc_id", "size", "copies") == sort_rows(
        [*expected, (1, 2, 0), (2, 0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert weighted_mix(with_word_sizes(documents(spark, []))).collect() == []
