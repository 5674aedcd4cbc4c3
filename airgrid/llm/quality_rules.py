"""Heuristic quality rules, run as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document. Expected cost is lowest when rules run in descending order
of rejections per second, so each rule's rejection rate and CPU time are first profiled on a sample.

A word is a run of characters other than ASCII whitespace. Words, lines and phrases are compared by 64-bit hashes.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.llm.arrays import (
    LINE_CLASSES,
    WHITESPACE_CLASSES,
    Ragged,
    TextBlock,
    map_characters,
    iter_text_blocks,
)
from airgrid.llm.frames import TEXT, with_text_metrics

# Computes one count per text in a block. The function name is used as the output column name.
Measure = Callable[[TextBlock], np.ndarray]

_SYMBOLS = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_WORD_CHAR_START_BYTES = bytes(
    WHITESPACE_CLASSES[byte] and byte & 0xC0 != 0x80 for byte in range(256)
)
_PHRASE_WORDS = 3
_SAMPLE_ROWS_PER_TASK = 1000


def n_words(block: TextBlock) -> np.ndarray:
    return block.spans()[0].sizes


def word_chars(block: TextBlock) -> np.ndarray:
    """Count the code points in words."""
    return block.classes(_WORD_CHAR_START_BYTES).sums()


def n_symbols(block: TextBlock) -> np.ndarray:
    """Count markup and decorative characters."""
    return block.classes(_SYMBOLS).sums()


def n_letters(block: TextBlock) -> np.ndarray:
    return _count_characters(block, str.isalpha)


def n_capitals(block: TextBlock) -> np.ndarray:
    return _count_characters(block, str.isupper)


def n_lines(block: TextBlock) -> np.ndarray:
    """Count non-blank lines."""
    starts, _ = block.spans(LINE_CLASSES)
    return starts.holding(_has_word(block, starts)).sums()


def n_dup_lines(block: TextBlock) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line."""
    lines = block.words(LINE_CLASSES).where(
        _has_word(block, block.spans(LINE_CLASSES)[0])
    )
    return lines.sizes - lines.distinct().sizes


def n_cut_off_lines(block: TextBlock) -> np.ndarray:
    """Count lines ending in an ellipsis, which is typical of truncated previews."""
    return (
        pc.count_substring_regex(block.texts, r"(?m)(\.\.\.|…)[ \t\r]*$")
        .to_numpy()
        .astype(np.int64)
    )


def n_repeat_words(block: TextBlock) -> np.ndarray:
    """Count words covered by repeated word trigrams, including the first occurrence."""
    words = block.words()
    ngram_ids = words.grams(_PHRASE_WORDS).codes()
    return words.covered(_PHRASE_WORDS, np.bincount(ngram_ids)[ngram_ids] > 1).sums()


class Rule(NamedTuple):
    """A quality rule. ``rejects`` takes the results of ``measures``, in order, and returns a mask of failing texts."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


RULES = (
    Rule("too_short", (n_words,), lambda words: words < 50),
    Rule(
        "repeated_phrases",
        (n_repeat_words, n_words),
        lambda repeated, words: 2 * repeated > words,
    ),
    Rule(
        "repeated_lines",
        (n_dup_lines, n_lines),
        lambda repeated, lines: (repeated > 2) & (repeated > 0.3 * lines),
    ),
    Rule(
        "odd_word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 3 * words) | (chars > 10 * words),
    ),
    Rule("symbols", (n_symbols, n_words), lambda symbols, words: 10 * symbols > words),
    Rule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 2 * letters < chars,
    ),
    Rule(
        "shouting",
        (n_capitals, n_letters),
        lambda capitals, letters: 2 * capitals > letters,
    ),
    Rule(
        "teasers",
        (n_cut_off_lines, n_lines),
        lambda truncated, lines: (truncated > 2) & (truncated > 0.3 * lines),
    ),
)


class Estimate(NamedTuple):
    """A rule's rejection rate and CPU seconds per document, measured on a sample."""

    rule: Rule
    rejected: float
    seconds: float


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Evaluate the rules on each full text, adding ``kept`` (all passed) and ``rejected_by`` (the first that failed).

    The measures in ``report`` are added for every row, including rejected ones. Null text is treated as empty. Rows
    are evaluated independently, so ids and duplicate rows have no effect. The sample only determines rule order: it
    never affects ``kept``, but does affect which rule is reported when several would fail.
    """
    cascade = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_rows)
    ]
    schema = ", ".join(
        [
            *(f"{measure.__name__} long" for measure in report),
            "rejected_by string",
            "kept boolean",
        ]
    )
    return with_text_metrics(
        docs, partial(run_cascade, cascade=cascade, report=report), schema
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> list[Estimate]:
    """Profile every rule on about ``sample_rows`` documents and sort by rejections per second, highest first.

    Rules that reject nothing are sorted cheapest first. Measures in ``report`` are always computed, so they do not
    count toward a rule's cost.
    """
    sample = docs.sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    ).selectExpr(f"{TEXT} AS text")
    profiles = sample.repartition(sample_rows // _SAMPLE_ROWS_PER_TASK + 1).mapInArrow(
        partial(_try_rules, rules=rules, report=report),
        "rule long, tried long, rejected long, seconds double",
    )
    means = profiles.groupBy("rule").agg(
        *exprs("sum(rejected) / sum(tried)", "sum(seconds) / sum(tried)")
    )
    stats_by_rule = {index: stats for index, *stats in means.collect()}
    estimates = [
        Estimate(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda est: (
            est.seconds / est.rejected if est.rejected else np.inf,
            est.seconds,
        ),
    )


def run_cascade(
    block: TextBlock, cascade: Sequence[Rule], report: Sequence[Measure] = ()
) -> list[np.ndarray]:
    """Return the ``report`` measures, ``rejected_by`` and ``kept``. Each rule skips texts that are already rejected."""
    report_values = [measure(block) for measure in report]
    cache, remaining = dict(zip(report, report_values)), np.arange(len(block))
    rejected_by = np.full(len(block), None)
    kept = np.zeros(len(block), bool)
    for rule in cascade:
        passed = ~_evaluate_rule(rule, block, cache)
        if not passed.all():
            rejected_by[remaining[~passed]] = rule.name
            remaining, block = remaining[passed], TextBlock(block.texts.filter(passed))
            cache = {measure: values[passed] for measure, values in cache.items()}
    kept[remaining] = True
    return [*report_values, rejected_by, kept]


def _evaluate_rule(
    rule: Rule, block: TextBlock, cache: dict[Measure, np.ndarray]
) -> np.ndarray:
    """Return a mask of the texts that ``rule`` rejects, adding any newly computed measures to ``cache``."""
    cache.update(
        {measure: measure(block) for measure in rule.measures if measure not in cache}
    )
    return rule.rejects(*(cache[measure] for measure in rule.measures))


def _try_rules(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule], report: Sequence[Measure]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, block in iter_text_blocks(batch["text"]):
            precomputed = {measure: measure(block) for measure in report}
            for index, rule in enumerate(rules):
                start_time = time.process_time()
                n_rejected = int(_evaluate_rule(rule, block, dict(precomputed)).sum())
                stats = {"rule": index, "tried": len(block), "rejected": n_rejected}
                yield pa.RecordBatch.from_pylist(
                    [stats | {"seconds": time.process_time() - start_time}]
                )


def _count_characters(block: TextBlock, predicate: Callable[[str], bool]) -> np.ndarray:
    code_points = block.code_points()
    return code_points.holding(
        map_characters(code_points.values, predicate, bool)
    ).sums()


def _has_word(block: TextBlock, line_starts: Ragged) -> np.ndarray:
    return (
        np.maximum.reduceat(
            block.classes(WHITESPACE_CLASSES).values, line_starts.values
        )
        > 0
    )
