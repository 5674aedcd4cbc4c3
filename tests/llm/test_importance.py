"""Test importance weights against reference n-gram counts and samples against their expected distribution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from airgrid.llm.importance import fit_log_ratios, resample
from airgrid.llm.queries import importance_sample, read_table
from airgrid.llm.sampling import uniform
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.rows import values


def extract_ngram_features(text: str) -> list:
    words = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*words, *zip(words, words[1:])]


def compute_log_weights(
    texts: list[str], target_texts: list[str], num_buckets: int = 1 << 16
) -> dict[int, float]:
    raw_counts, target_counts = (
        Counter(feature for text in corpus for feature in extract_ngram_features(text))
        for corpus in (texts, target_texts)
    )

    def log_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[feature] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    return {
        doc_id: sum(map(log_ratio, extract_ngram_features(text)))
        for doc_id, text in enumerate(texts)
    }


def test_log_weights_match_target_to_raw_log_likelihood_ratios(spark):
    texts = [
        "The cat sat, the cat ran.",
        "the dog sat",
        "BUY now!!! buy now!!!",
        "now the cat",
    ]
    docs = documents(spark, enumerate(texts))
    weighted_df = resample(docs, fit_log_ratios(docs, docs.where("doc_id < 2")), 2)
    assert dict(values(weighted_df, "doc_id", "log_weight")) == pytest.approx(
        compute_log_weights(texts, texts[:2])
    )


@pytest.mark.parametrize(
    "labels",
    [[(0, 1, 0), (1, 1, None), (2, 1, 1), (3, 0, 0), (4, None, 0)], [(0, None, 0)], []],
)
def test_importance_sample_matches_gumbel_top_k(spark, tmp_path, labels):
    texts = [
        " ".join(random.Random(n).choices(["the", "cat", "sat", "buy", "!"], k=n + 1))
        for n in range(40)
    ]
    docs = documents(spark, enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    target_texts, sample_size = (texts[:2], 30) if len(labels) > 1 else ([], 40)
    log_weights = compute_log_weights(texts, target_texts)
    uniform_draws = dict(values(docs, "doc_id", uniform(0, "doc_id", "xxhash64(text)")))
    ranked_ids = sorted(
        log_weights,
        key=lambda doc_id: math.log(-math.log(uniform_draws[doc_id]))
        - log_weights[doc_id],
    )
    expected = [
        (rank, doc_id, rank <= sample_size) for rank, doc_id in enumerate(ranked_ids, 1)
    ]
    assert (
        values(importance_sample(spark, str(tmp_path)), "draw", "doc_id", "kept")
        == expected
    )


def test_ties_are_broken_by_lowest_doc_id(spark):
    sampled_df = resample(
        documents(spark, [(7, ""), (None, None), (3, " ")]), np.zeros(16), 1
    )
    assert values(sampled_df, "doc_id", "draw") == [(None, 1), (3, 2), (7, 3)]


def test_sampling_is_proportional_to_weight_and_deterministic(spark):
    # One word has one feature and two words have three, so the weights are 2 and 8.
    docs = documents(
        spark, [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(40_000)]
    )
    sampled_df = resample(docs, np.full(16, math.log(2)), 1000).where("kept")
    assert values(sampled_df, "count(*)", "avg(doc_id % 2)") == [
        (1000, pytest.approx(0.8, abs=0.04))
    ]
    rerun_df = resample(docs.repartition(3), np.full(16, math.log(2)), 1000).where(
        "kept"
    )
    assert values(rerun_df, "doc_id", "draw") == values(sampled_df, "doc_id", "draw")


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    sampled_df = resample(
        docs,
        fit_log_ratios(docs, documents(spark, [(1, generate_text(1, 500)), (2, None)])),
        6,
    )
    assert values(sampled_df.where("NOT kept"), "doc_id", "log_weight") == [
        (doc_id, None) for doc_id in (None, 9001, 9002, 9003)
    ]
    assert values(sampled_df, "count(*)", "count(DISTINCT draw)", "max(draw)") == [
        (11, 10, 10)
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    assert not fit_log_ratios(docs, docs.limit(0)).any()
    assert (
        resample(docs.limit(0), fit_log_ratios(docs.limit(0), docs), 5).collect() == []
    )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, sample_data
):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    target_df = docs.join(
        labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    held_out_df = resample(docs, fit_log_ratios(docs, target_df), 8500).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    ((low_quality_keep_rate, high_quality_keep_rate),) = values(
        held_out_df,
        *(f"avg(int(kept)) FILTER (WHERE quality = {label})" for label in (0, 1)),
    )
    assert high_quality_keep_rate > 0.97 and low_quality_keep_rate < 0.1


def test_importance_sample_keep_rate_matches_high_quality_fraction(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    (high_quality_fraction,) = values(
        read_table(spark, data_dir, "labels"), "avg(quality)"
    )
    assert values(importance_sample(spark, data_dir), "avg(int(kept))") == [
        pytest.approx(high_quality_fraction, abs=0.005)
    ]
