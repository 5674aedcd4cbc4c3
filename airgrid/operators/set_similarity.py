"""An exact Jaccard self-join by prefix filtering (Xiao, Wang, Lin and Yu, "PPJoin", WWW 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup, with_group_aggregates
from airgrid.operators.ordered import (
    build_skew_condition,
    row_position,
    with_window_columns,
)
from airgrid.sources.scratch import materialize

# Identical sets are detected by their size and two independent 64-bit hashes of their tokens.
_FINGERPRINT = (
    "count(*) AS size",
    "struct(bit_xor(xxhash64(1, token)), bit_xor(xxhash64(2, token))) AS digest",
)


def find_similar_sets(
    members: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Find set pairs within a scope with at least ``min_overlap`` shared tokens and ``min_similarity`` (Jaccard).

    ``members`` must contain distinct (``scope``, ``set_id``, ``token``) rows. The result has ``scope``, ``set_a`` <
    ``set_b``, ``shared_count`` and ``similarity``. Sets are never collected into arrays, so they can be any size.
    Identical sets are deduplicated before the comparison, and the results are then expanded to the duplicates.
    """
    members = materialize(members)
    fingerprints = (
        members.groupBy("scope", "set_id")
        .agg(*exprs(*_FINGERPRINT))
        .where(f"size >= {min_overlap}")
    )
    sets = materialize(
        with_group_aggregates(
            fingerprints, ["scope", "size", "digest"], "min(set_id) AS original"
        )
    )
    distinct_sets = sets.where("set_id = original").select("scope", "set_id", "size")

    ranked_tokens = _rank_shared_tokens(
        lookup(members, distinct_sets, ["scope", "set_id"], "inner"),
        build_skew_condition(members, ["scope", "set_id"]),
    )
    self_pairs = distinct_sets.selectExpr(
        "scope", "set_id AS small", "set_id AS large", "2 * size", "size"
    )
    pairs = _find_similar_pairs(ranked_tokens, min_similarity, min_overlap).union(
        self_pairs
    )
    for side in ("small", "large"):
        copies = sets.selectExpr(
            "scope", f"original AS {side}", f"set_id AS {side}_copy"
        )
        pairs = lookup(pairs, copies, ["scope", side], "inner")
    return pairs.where("small <> large OR small_copy < large_copy").selectExpr(
        "scope",
        "least(small_copy, large_copy) AS set_a",
        "greatest(small_copy, large_copy) AS set_b",
        "shared_count",
        "shared_count / (both_sizes - shared_count) AS similarity",
    )


def _rank_shared_tokens(members: DataFrame, skew_condition: str) -> DataFrame:
    """Rank each set's tokens by descending frequency, keeping only those that occur in multiple sets.

    The rank, ``reach``, is an upper bound on the overlap with another set if this is their rarest shared token.
    """
    token_frequencies = (
        members.groupBy("scope", "token")
        .agg(*exprs("count(*) AS holders"))
        .where("holders > 1")
    )
    shared_tokens = lookup(members, token_frequencies, ["scope", "token"], "inner")
    return materialize(
        with_window_columns(
            shared_tokens,
            ["scope", "set_id"],
            ["-holders", "token"],
            skew_condition,
            reach=row_position(),
        )
    )


def _find_similar_pairs(
    ranked_tokens: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Return the pairs that meet both thresholds, with their set ids in ``small`` and ``large``.

    Candidates are generated only from prefix tokens, whose ``reach`` is high enough for a match. A token that occurs
    in thousands of sets falls outside their prefixes, so it generates no candidate pairs.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator

    def meets_thresholds(overlap: str, size_sum: str) -> str:
        return f"{overlap} >= {min_overlap} AND {overlap} * {numerator + denominator} >= ({size_sum}) * {numerator}"

    def build_join_side(name: str, condition: str = "true") -> DataFrame:
        columns = (
            f"set_id AS {name}",
            f"size AS {name}_size",
            f"reach AS {name}_reach",
        )
        return ranked_tokens.where(condition).selectExpr("scope", "token", *columns)

    small_prefixes = build_join_side("small", meets_thresholds("reach", "2 * size"))
    large_prefixes = build_join_side(
        "large",
        f"reach >= {min_overlap} AND reach * {denominator} >= size * {numerator}",
    )
    candidates = (
        lookup(large_prefixes, small_prefixes, ["scope", "token"], "inner")
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(
            meets_thresholds(
                "least(small_reach, large_reach)", "small_size + large_size"
            )
        )
        .selectExpr("scope", "small", "large", "small_size + large_size AS both_sizes")
        .distinct()
    )
    candidate_tokens = lookup(
        build_join_side("small"), candidates, ["scope", "small"], "inner"
    )
    return (
        lookup(
            candidate_tokens,
            build_join_side("large"),
            ["scope", "large", "token"],
            "left_semi",
        )
        .groupBy("scope", "small", "large", "both_sizes")
        .agg(*exprs("count(*) AS shared_count"))
        .where(meets_thresholds("shared_count", "both_sizes"))
    )
