"""Tests for block-max WAND against exhaustive scoring, and for detecting leaks injected into synthetic documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from airgrid.llm.arrays import Ragged
from airgrid.llm.bm25 import Bm25Index, CollectionStats
from airgrid.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from airgrid.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.rows import values

ITEM_SCHEMA = "item_id long, question string, answer string"
ITEMS = [(i, generate_text(100 + i, 30), generate_text(200 + i, 10)) for i in range(6)]


def compute_term_weights(entries: list[list[int]]) -> list[dict[int, float]]:
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def bm25_weight(entry: list[int], term: int) -> float:
        idf = math.log(
            1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * entry.count(term)
            * 2.2
            / (entry.count(term) + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
        )

    return [{term: bm25_weight(entry, term) for term in entry} for entry in entries]


@pytest.mark.parametrize(
    ("block_size", "min_matches"), [(1, 3), (4, 1), (4, 6), (64, 4)]
)
def test_search_matches_exhaustive_scoring(block_size, min_matches):
    rng = np.random.default_rng(block_size)
    entries = [(rng.zipf(1.3, rng.integers(1, 15)) % 200).tolist() for _ in range(150)]
    queries = [
        set((rng.zipf(1.3, rng.integers(0, 40)) % 250).tolist()) for _ in range(60)
    ]
    term_lists = Ragged.of_sizes(
        np.concatenate(entries).astype(np.uint64), list(map(len, entries))
    )
    stats = CollectionStats(
        150,
        term_lists.sizes.mean(),
        *np.unique(term_lists.distinct().values, return_counts=True),
    )
    index = Bm25Index(term_lists, np.full(150, min_matches), stats, block_size)

    query_ids, hashes = np.array(
        [(query_id, term) for query_id, query in enumerate(queries) for term in query]
    ).T
    term_ids = index.term_numbers(hashes.astype(np.uint64))
    hits = list(zip(*index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0])))
    expected = {
        (query_id, entry_id): score / sum(weights.values())
        for entry_id, (entry_terms, weights) in enumerate(
            zip(entries, compute_term_weights(entries))
        )
        for query_id, query in enumerate(queries)
        if (score := sum(weights.get(term, 0) for term in query)) + 1e-9
        >= sum(
            sorted(weights[term] / entry_terms.count(term) for term in entry_terms)[
                :min_matches
            ]
        )
    }
    assert 50 < len(expected) < 150 * 60
    assert {(query, entry): score for query, entry, score, _ in hits} == pytest.approx(
        expected
    )
    assert all(
        matches == sum(term in queries[query] for term in entries[entry])
        for query, entry, _, matches in hits
    )


def is_leak(text: str, question: str, answer: str) -> bool:
    """Reference implementation of leak detection with the ``LeakSearchConfig`` defaults, for plain words only."""
    doc_words = text.split()
    item_words = f"{question} {answer}".split()
    question_len = len(question.split())

    def ngrams(words: list[str], n: int = 3) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(n))))

    doc_ngrams = ngrams(doc_words)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams(item_words))
        if ngram in doc_ngrams
        for offset in range(3)
    }
    spans = [
        span
        for span in (range(question_len), range(question_len, len(item_words)))
        if span
    ]
    rules = (
        [[(span, 0.5) for span in spans]]
        if len(spans) == 2 or len(item_words) >= 13
        else []
    )
    rules += [[(range(question_len), 0.7)]] if question_len >= 13 else []
    if not any(
        all(
            len(covered.intersection(span)) / len(span) >= threshold
            for span, threshold in rule
        )
        for rule in rules
    ):
        return not set(ngrams(item_words, 13)).isdisjoint(ngrams(doc_words, 13))
    min_matches = min(
        5,
        math.ceil(
            min(
                sum(threshold * len(span) for span, threshold in rule) for rule in rules
            )
            / 6
        ),
    )
    passages = (
        doc_ngrams[start : start + 128] for start in range(0, len(doc_ngrams), 64)
    )
    return any(
        sum(ngram in passage for ngram in ngrams(item_words)) >= min_matches
        for passage in passages
    )


def test_leaks_match_brute_force_across_shard_sizes(spark):
    rng = random.Random(1)
    shared_prefix = generate_text(50, 26)
    items = [
        (
            n,
            f"{shared_prefix if n % 2 else ''} {generate_text(300 + n, 30)}",
            generate_text(400 + n, 10),
        )
        for n in range(40)
    ]
    items += [
        (
            n,
            generate_text(300 + n, rng.randrange(16)),
            generate_text(400 + n, rng.randrange(16)),
        )
        for n in range(40, 79)
    ]
    items.append((79, "what is it", "a red balloon on a string"))

    def generate_text_with_excerpts() -> str:
        words = " ".join(rng.choice(items)[1:]).split() or [""]
        excerpts = (
            " ".join(words[rng.randrange(len(words)) :][: rng.randrange(3, 15)])
            for _ in range(rng.randrange(9))
        )
        return f" {generate_text(rng.random(), rng.choice([1, 20, 140]))} ".join(
            excerpts
        )

    texts = [
        f"{generate_text(1, 70)} {shared_prefix}",
        "so what is it then",
        *(generate_text_with_excerpts() for _ in range(120)),
    ]
    expected = [
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, *item in items
        if is_leak(text, *item)
    ]
    leaks_per_doc = Counter(doc_id for doc_id, _ in expected)
    assert (leaks_per_doc[0], leaks_per_doc[1]) == (20, 0) and 30 < len(
        leaks_per_doc
    ) < 100

    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, ITEM_SCHEMA, items)
    unsharded_df, *sharded_dfs = (
        find_leaks(docs, benchmark, LeakSearchConfig(shard_bytes=size))
        for size in (1 << 20, 10_000, 4000)
    )
    assert values(unsharded_df, "doc_id", "item_id") == expected
    assert all(
        values(df, *unsharded_df.columns) == values(unsharded_df, *unsharded_df.columns)
        for df in sharded_dfs
    )


def test_ties_are_broken_by_highest_item_id(spark):
    duplicate_items = table(
        spark, ITEM_SCHEMA, [(item_id, *ITEMS[0][1:]) for item_id in (4, 9, 2)]
    )
    flagged_df = flag_contaminated(
        documents(spark, [(1, " ".join(ITEMS[0][1:]))]), duplicate_items
    )
    assert values(flagged_df, "n_items", "item_id") == [(3, 9)]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1200])
def test_detects_injected_leaks_without_false_positives(spark, shard_bytes):
    items = [
        *ITEMS,
        (6, generate_text(106, 400), generate_text(206, 50)),
        (7, "东京是哪个国家的首都和最大的城市", "日本国"),
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    reworded = " ".join(
        "changed" if i % 9 == 4 else word
        for i, word in enumerate(item_texts[2].split())
    )
    texts = {
        0: f"{generate_text(1, 30_000)} {item_texts[0]}",
        1: item_texts[1].upper().replace(" ", ",\n“"),
        2: f"{generate_text(2, 100)} {reworded} {generate_text(3, 100)}",
        3: f"{items[3][1]} {generate_text(4, 900)} {items[3][2]}",
        4: f"{generate_text(5, 100)} {items[4][1]}",
        5: f"{generate_text(9, 100)} {' '.join(item_texts[5].split()[5:18])}",
        6: f"{generate_text(6, 77)} {item_texts[6]}",
        7: f"请问{items[7][1]}{items[7][2]}没错",
        10: f"{generate_text(7, 100)} {items[5][2]}",
        11: " ".join(reversed(item_texts[5].split())),
        12: generate_text(8, 5000),
    }
    config = LeakSearchConfig(shard_bytes=shard_bytes)
    docs = documents(spark, texts.items())
    benchmark = table(spark, ITEM_SCHEMA, items)
    leaks_df = find_leaks(docs, benchmark, config)
    expected = [(i, i, i not in (4, 5)) for i in range(8)]
    assert values(leaks_df, "doc_id", "item_id", "answer_overlap > 0.5") == expected
    assert values(drop_contaminated(docs, benchmark, config), "doc_id") == [10, 11, 12]


def test_single_shard_plan_has_no_join_or_shuffle(spark, capsys):
    drop_contaminated(
        documents(spark, [(1, generate_text(1, 50))]), table(spark, ITEM_SCHEMA, ITEMS)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), "Join" in plan, "Exchange" in plan) == (
        1,
        False,
        False,
    )


def test_exact_match_gets_full_score_at_any_passage_offset(spark):
    question = generate_text(1, 50)
    answer = generate_text(2, 15)
    rows = [
        (
            offset,
            f"{generate_text(3, offset)} {question} {answer} {generate_text(4, 70)}",
        )
        for offset in range(140)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), table(spark, ITEM_SCHEMA, [(1, question, answer)])
    )
    assert values(
        leaks_df, "doc_id", "score", "question_overlap", "answer_overlap"
    ) == [(n, 1, 1, 1) for n in range(140)]


def test_handles_edge_case_documents_and_items(spark):
    items = table(
        spark,
        ITEM_SCHEMA,
        [
            (1, generate_text(2, 30), None),
            (1, generate_text(2, 30), None),
            (None, None, generate_text(1, 30)),
            (2, None, None),
            (3, "ka", ""),
        ],
    )
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    expected = [
        (doc_id, int(text in (generate_text(1, 60), generate_text(2, 60))))
        for doc_id, text in make_edge_case_rows()
    ]
    assert values(flag_contaminated(docs, items), "doc_id", "n_items") == sort_rows(
        expected
    )
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(expected) - 3)


def test_handles_empty_tables_and_items_without_words(spark):
    docs = documents(spark, [(1, generate_text(1, 50))])
    assert (
        flag_contaminated(docs.limit(0), table(spark, ITEM_SCHEMA, ITEMS)).collect()
        == []
    )
    for items in ([], [(1, "?", None)]):
        assert values(
            flag_contaminated(docs, table(spark, ITEM_SCHEMA, items)), "contaminated"
        ) == [False]
        assert values(
            drop_contaminated(docs, table(spark, ITEM_SCHEMA, items)), "doc_id"
        ) == [1]


def test_splits_items_after_question_mark_or_before_last_quarter(spark):
    items = table(
        spark,
        "item_id long, text string",
        enumerate(["Who?\nWhy? Me.", "aa bb cc dd ee", "word", None]),
    )
    assert values(split_items(items), "item_id", "question", "answer") == [
        (0, "Who?\nWhy?", " Me."),
        (1, "aa bb cc ", "dd ee"),
        (2, "word", ""),
        (3, None, None),
    ]


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    items = values(read_table(spark, sf_dir, "benchmark"), "upper(text)")
    texts = values(read_table(spark, sf_dir, "documents"), "doc_id", "upper(text)")
    expected_ids = [
        doc_id for doc_id, text in texts if any(item in text for item in items)
    ]
    assert (
        expected_ids
        and values(benchmark_leaks(spark, sf_dir).where("contaminated"), "doc_id")
        == expected_ids
    )
