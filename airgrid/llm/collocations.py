"""Collocation mining: find phrases that occur far more often than their parts would co-occur by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import top_per_group
from airgrid.sources.scratch import materialize

_PHRASE_KEY = ["corpus", "phrase"]


def score_collocations(
    counts_df: DataFrame, subsumption_percent: int = 100
) -> DataFrame:
    """Score the multi-word phrases in the output of ``suffix_trees.count_phrases``.

    Each split point (``cut``) gives two subphrases, which occur ``left_count`` and ``right_count`` times in a corpus of
    ``n_words`` words. A split scores 1000 times the phrase's ``count`` divided by its expected count under
    independence, rounded down using exact arithmetic. A phrase's ``score`` is the minimum over its splits, with ties
    broken by the earliest split.

    A phrase is dropped as subsumed if a longer phrase containing it has at least ``subsumption_percent`` of its count.
    Only phrases one word longer need checking, since any longer phrase contains one of them and is no more frequent.
    """
    splits_df = (
        counts_df.where("contains(phrase, ' ')")
        .selectExpr("*", "size(split(phrase, ' ')) AS length")
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .selectExpr(
            "*",
            "substring_index(phrase, ' ', cut) left",
            "substring_index(phrase, ' ', cut - length) right",
        )
    )
    subsumes = f"100 * count >= {subsumption_percent:d} * {{}}_count"
    for side in ("left", "right"):
        subphrases_df = counts_df.selectExpr(
            "corpus", f"phrase AS {side}", f"count AS {side}_count"
        )
        splits_df = lookup(splits_df, subphrases_df, ["corpus", side], "inner")
    corpus_sizes_df = counts_df.where("phrase = ''").selectExpr(
        "corpus", "count AS n_words"
    )
    splits_df = materialize(lookup(splits_df, corpus_sizes_df, "corpus", "inner"))

    subsumed_df = splits_df.where(
        f"cut = length - 1 AND {subsumes.format('left')}"
    ).selectExpr("corpus", "left AS phrase")
    subsumed_df = subsumed_df.union(
        splits_df.where(f"cut = 1 AND {subsumes.format('right')}").select(
            "corpus", "right"
        )
    )
    score_expr = "(CAST(count AS DECIMAL(38)) * n_words * 1000) DIV (CAST(left_count AS DECIMAL(38)) * right_count)"
    return (
        lookup(splits_df, subsumed_df.distinct(), _PHRASE_KEY, "left_anti")
        .groupBy(*_PHRASE_KEY, "count", "n_words")
        .agg(
            *exprs(
                f"min(struct({score_expr} AS score, cut, left_count, right_count)) AS lowest"
            )
        )
        .select(*_PHRASE_KEY, "count", "n_words", "lowest.*")
    )


def top_collocations(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per corpus by descending score and count, then by phrase, with a 1-based ``rank``."""
    return top_per_group(
        materialize(scored_df),
        ["corpus"],
        ["-score", "-count", "phrase"],
        top_n,
        "rank",
    )
