"""Tests that compare phrase counts and collocations with brute-force n-gram counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from airgrid.llm import suffix_trees
from airgrid.llm.collocations import score_collocations
from airgrid.llm.plain_sql import PHRASE_COLLOCATIONS_SQL
from airgrid.llm.queries import phrase_collocations
from airgrid.llm.suffix_trees import _rebatch_by_budget, count_phrases
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)
from tests.rows import to_multiset, count_scanned_rows, values


def generate_rows() -> list[tuple]:
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york",
        "New\tYork city",
        "one two three four five six",
        "x\xa0y",
        "😀",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "?!", "\r\n", "\x0b", " ; "]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(120)
    )
    return [
        *(
            (n, text, rng.choice(["aa", "und", None, ""]))
            for n, text in enumerate(texts)
        ),
        (500, "a " * 2000, "aa"),
    ]


def count_ngrams_brute_force(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in (row + (None,) for row in rows):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words, corpus = re.findall(r"[^\x20\x09]+", segment), (
                "und" if lang is None else lang
            )
            for start in range(len(words)):
                counts.update(
                    (corpus, *words[start:stop])
                    for stop in range(start, min(start + 5, len(words)) + 1)
                )
    return counts


@pytest.mark.parametrize("budget_bytes", [128 << 20, 3000])
def test_counts_are_independent_of_memory_budget(spark, budget_bytes):
    rows = generate_rows() + make_edge_case_rows(3000)
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS corpus", "1 AS prefix"
    )
    counts_df = count_phrases(
        docs, "coalesce(lang, 'und')", min_count=2, budget_bytes=budget_bytes
    )
    expected = [
        (lang, " ".join(words), count)
        for (lang, *words), count in count_ngrams_brute_force(rows).items()
        if count >= 2
    ]
    assert values(counts_df, "corpus", "phrase", "count") == sorted(expected)


@pytest.mark.parametrize("max_words", [1, 2])
def test_shallow_trees_are_partitioned_to_leaf_level(spark, max_words):
    rows = generate_rows()
    counts_df = count_phrases(
        documents(spark, rows),
        "coalesce(lang, 'und')",
        max_words,
        min_count=3,
        budget_bytes=200,
    )
    ngram_counts = count_ngrams_brute_force(rows).items()
    expected = [
        (lang, " ".join(words), n)
        for (lang, *words), n in ngram_counts
        if n >= 3 and len(words) <= max_words
    ]
    assert values(counts_df, "corpus", "phrase", "count") == sorted(expected)


def build_suffix_subtree(text: str, min_count: int) -> dict[str, int]:
    """Return node counts by path for the subtree that one task builds from all suffixes of ``text`` under 'und'."""
    (batch,) = suffix_trees._partition_texts(
        [pa.record_batch({"root": ["und"], "text": [f"{text}."]})], depth=5
    )
    nodes = suffix_trees._build_subtrees(
        [batch.append_column("lot", batch["cell"])], 1, 5, min_count, 128 << 20
    )
    return {
        node["path"]: node["count"] for level in nodes for node in level.to_pylist()
    }


def test_counts_are_exact_when_all_word_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        suffix_trees, "_hashes", lambda strings: np.zeros(len(strings), np.uint64)
    )
    text = "\n".join(text for _, text, _ in generate_rows())
    assert build_suffix_subtree(text, 2) == {
        " ".join(path): n
        for path, n in count_ngrams_brute_force([(1, text)]).items()
        if n >= 2
    }


def test_infrequent_nodes_are_not_expanded(monkeypatch):
    original_words = suffix_trees._Leaves.words
    read_counts = []

    def words_spy(leaves, active, level):
        read_counts.append(len(active))
        return original_words(leaves, active, level)

    monkeypatch.setattr(suffix_trees._Leaves, "words", words_spy)
    assert build_suffix_subtree(" ".join(f"the w{i}" for i in range(500)), 2) == {
        "und": 1000,
        "und the": 500,
    }
    assert read_counts == [1000, 1000, 500]


def test_each_pass_scans_mostly_its_own_rows(spark, monkeypatch):
    rows = [(1, " ".join(f"w{i % 5000}" for i in range(10_000)))]
    original_subtrees = suffix_trees._subtrees
    scan_counts = []

    def subtrees_spy(df, *args):
        scan_counts.append((count_scanned_rows(df), df.count()))
        return original_subtrees(df, *args)

    monkeypatch.setattr(suffix_trees, "_subtrees", subtrees_spy)
    counts_df = count_phrases(
        documents(spark, rows), min_count=2, budget_bytes=20_000, most_waves=3
    )
    expected = [
        (" ".join(words), count)
        for (_, *words), count in count_ngrams_brute_force(rows).items()
        if count >= 2
    ]
    assert values(counts_df, "phrase", "count") == sorted(expected)
    assert len(scan_counts) == 3 and all(
        scanned < 1.25 * assigned for scanned, assigned in scan_counts
    )


def test_counts_phrases_across_slice_boundaries(spark):
    counts_df = count_phrases(documents(spark, [(1, "a b c " * 200_000)]), max_words=3)
    assert dict(values(counts_df, "phrase", "count")) == {
        "": 600_000,
        **dict.fromkeys(["a", "b", "c", "a b", "b c", "a b c"], 200_000),
        **dict.fromkeys(["c a", "b c a", "c a b"], 199_999),
    }


def test_rebatching_fills_budget_without_splitting_groups():
    input_table = pa.table(
        {
            "lot": [1, 1, 2, 3, 3, 3, 4, 5, 6, 6, 7],
            "load": [3, 3, 4, 4, 4, 2, 9, 1, 8, 8, 1],
        }
    )
    batches = _rebatch_by_budget(
        input_table.to_batches(max_chunksize=2), budget_bytes=10
    )
    assert [batch["lot"].to_pylist() for batch in batches] == [
        [1, 1, 2],
        [3, 3, 3],
        [4, 5],
        [6, 6],
        [7],
    ]


def test_query_matches_brute_force_scoring(spark, tmp_path):
    counts = count_ngrams_brute_force(generate_rows())
    scored = []
    candidates = [key for key, count in counts.items() if len(key) > 2 and count >= 5]
    for lang, *words in candidates:
        freq, total, phrase = counts[lang, *words], counts[lang,], " ".join(words)
        longer_ngrams = (
            key
            for key in candidates
            if key[0] == lang and len(key) > len(words) + 1 and counts[key] >= freq
        )
        if not any(f" {phrase} " in f" {' '.join(key[1:])} " for key in longer_ngrams):
            split_counts = (
                (counts[lang, *words[:i]], counts[lang, *words[i:]])
                for i in range(1, len(words))
            )
            score, _, *part_counts = min(
                (1000 * freq * total // (x * y), i, x, y)
                for i, (x, y) in enumerate(split_counts)
            )
            scored.append((lang, phrase, freq, *part_counts, total, score))
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    expected = [
        (lang, rank, *row[1:])
        for lang in ("", "aa", "und")
        for rank, row in enumerate([row for row in scored if row[0] == lang][:40], 1)
    ]

    documents(spark, generate_rows()).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = phrase_collocations(spark, str(tmp_path), min_count=5, per_lang=40)
    assert values(result_df, *result_df.columns) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**15 + 1
    freq = 10**13 - 1
    left_count = 3 * 10**13 + 7
    right_count = 10**13 + 3
    counts = [
        ("", "", total),
        ("", "x y", freq),
        ("", "x", left_count),
        ("", "y", right_count),
    ]
    scored_df = score_collocations(
        table(spark, "corpus string, phrase string, count long", counts)
    )
    assert values(scored_df, "score") == [
        1000 * freq * total // (left_count * right_count)
    ]


def test_query_matches_reference_sql_on_sample_data(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(str(sf_dir / "documents.parquet")).create_view("documents")
        expected = conn.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    actual = phrase_collocations(spark, str(sf_dir)).toArrow()
    assert len(expected) and (actual.schema.types, to_multiset(actual)) == (
        expected.schema.types,
        to_multiset(expected),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert phrase_collocations(spark, str(tmp_path)).collect() == []
