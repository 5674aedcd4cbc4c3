"""Test quality measures against a Python reference, plus rule cascade ordering and short-circuiting."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrid.llm import quality_rules as rules
from airgrid.llm.queries import quality_rules, read_table
from tests.llm.corpus import (
    make_text_block,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.rows import values

BASE_MEASURES = (
    rules.n_words,
    rules.word_chars,
    rules.n_symbols,
    rules.n_dup_lines,
    rules.n_repeat_words,
)
BASE_MEASURE_NAMES = [measure.__name__ for measure in BASE_MEASURES]
FRAGMENTS = ["a ", "a\n", "é# ", "\n", "\r", "\xa0"]


def compute_base_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_measures_match_python_reference(texts):
    block = make_text_block(texts)
    assert list(zip(*(measure(block).tolist() for measure in BASE_MEASURES))) == [
        compute_base_measures(text) for text in texts
    ]


def test_each_rule_rejects_invalid_text_and_accepts_valid_text():
    valid_text = generate_text(1, 50)
    invalid_text_by_rule = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "repeated_lines": valid_text + "\nmenu one" * 4,
        "odd_word_length": " ".join(word * 6 for word in valid_text.split()),
        "symbols": valid_text.replace(" ", "## "),
        "few_letters": " ".join(str(1000 + i) for i in range(60)),
        "shouting": valid_text.upper(),
        "teasers": "...\n".join(generate_text(seed, 15) for seed in range(5)),
    }
    for rule in rules.RULES:
        assert rules.run_cascade(
            make_text_block([invalid_text_by_rule[rule.name], valid_text]), [rule]
        )[0].tolist() == [rule.name, None]


def test_cascade_skips_rows_rejected_by_earlier_rules():
    evaluated_texts = []

    def spy_measure(block):
        evaluated_texts.extend(block.texts.to_pylist())
        return np.zeros(len(block), int)

    cascade = [
        rules.RULES[0],
        rules.Rule("watching", (spy_measure,), lambda value: value > 0),
    ]
    _, keep_mask = rules.run_cascade(
        make_text_block(["short", generate_text(1, 60), None]), cascade
    )
    assert (keep_mask.tolist(), evaluated_texts) == (
        [False, True, False],
        [generate_text(1, 60)],
    )
    assert not rules.run_cascade(make_text_block(["short"]), rules.RULES)[1].any()


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_word_count(block):
        deadline = time.process_time() + 0.2
        while time.process_time() < deadline:
            pass
        return block.spans()[0].sizes

    candidates = [
        rules.Rule("useless", (rules.n_words,), lambda n_words: n_words < 0),
        rules.Rule("strict_but_slow", (slow_word_count,), lambda n_words: n_words < 90),
        rules.Rule("cheap", (rules.n_words,), lambda n_words: n_words < 50),
    ]
    plan = rules.plan_cascade(
        documents(spark, [(size, generate_text(size, size)) for size in range(100)]),
        candidates,
    )
    actual = [(estimate.rule.name, estimate.rejected) for estimate in plan]
    assert actual == [("cheap", 0.5), ("strict_but_slow", 0.9), ("useless", 0)]


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = make_edge_case_rows()
    result_df = rules.apply_rules(
        with_clashing_columns(documents(spark, rows)),
        report=BASE_MEASURES,
        sample_rows=3,
    )
    expected = [
        (doc_id, *compute_base_measures(text), len(split_words(text)) >= 50)
        for doc_id, text in rows
    ]
    assert values(result_df, "doc_id", *BASE_MEASURE_NAMES, "kept") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rules.apply_rules(documents(spark, [])).collect() == []


def test_quality_rules_matches_reference_measures_and_labels_on_sample_data(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    result_df = quality_rules(spark, data_dir)
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert values(result_df, "doc_id", *BASE_MEASURE_NAMES) == sort_rows(
        (doc_id, *compute_base_measures(text)) for doc_id, text in rows
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    labelled_df = result_df.where("n_words >= 50").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert values(labelled_df, "avg(int(kept = (quality = 1)))")[0] > 0.98
