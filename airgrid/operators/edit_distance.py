"""Exact similarity join for strings within a small Levenshtein distance.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and at nearly the same
position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are bucketed by segment and compared only within
a bucket. Titles often share whole words, so some buckets are oversized. In those buckets, the shared segment and any
common prefix and suffix are removed, which keeps matches within distance ``k``, and the remainders are bucketed
again. No candidate is dropped, and pairs are never generated from an oversized bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup
from airgrid.sources.scratch import materialize

_MAX_BUCKET_SIZE = 32


def fuzzy_join(
    texts: DataFrame,
    others: DataFrame,
    max_distance: int,
    max_bucket_size: int = _MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``scope``, ``text``, ``other`` and ``distance`` for each pair of strings within ``max_distance``.

    Both inputs must have distinct (``scope``, ``text``) rows; matches are limited to the same scope. A bucket is joined
    once either side has at most ``max_bucket_size`` rows, which affects performance but not the result.
    """
    return _edit_distance_join(
        texts,
        others,
        max_distance,
        range(-max_distance, max_distance + 1),
        max_bucket_size,
    ).distinct()


def fuzzy_self_join(
    texts: DataFrame, max_distance: int, max_bucket_size: int = _MAX_BUCKET_SIZE
) -> DataFrame:
    """Self-join ``texts`` as in :func:`fuzzy_join`. Each pair appears once, with ``text`` < ``other``."""
    pairs = _edit_distance_join(
        texts, texts, max_distance, range(max_distance + 1), max_bucket_size
    ).where("text <> other")
    ordered = pairs.selectExpr(
        "scope",
        "least(text, other) AS text",
        "greatest(text, other) AS other",
        "distance",
    )
    return ordered.distinct()


def _edit_distance_join(
    texts: DataFrame,
    others: DataFrame,
    max_distance: int,
    length_diffs: range,
    max_bucket_size: int,
) -> DataFrame:
    """Join on edit distance. ``length_diffs`` lists the allowed values of ``length(other) - length(text)``."""
    base_columns = ("scope", "text", "text AS rest", "xxhash64(scope) AS bucket")
    members = texts.selectExpr(*base_columns, "false AS is_other").union(
        others.selectExpr(*base_columns, "true AS is_other")
    )
    joinable_parts = []
    while True:
        members = materialize(
            _filter_shared_buckets(
                _bucket_by_segment(members, max_distance, length_diffs),
                max_distance,
                max_bucket_size,
            )
        )
        joinable_parts.append(members.where("NOT crowded"))
        if members.where("crowded").isEmpty():
            break
        members = materialize(_trim_common_affixes(members.where("crowded")))

    members = reduce(DataFrame.union, joinable_parts)
    candidates = lookup(
        members.where("NOT is_other").select("bucket", "scope", "text"),
        members.where("is_other").selectExpr("bucket", "scope", "text AS other"),
        ["bucket", "scope"],
        "inner",
        nulls_match=True,
    )
    distances = candidates.selectExpr(
        "scope",
        "text",
        "other",
        f"levenshtein(text, other, {max_distance}) AS distance",
    )
    return distances.where("distance >= 0")


def _bucket_by_segment(
    members: DataFrame, max_distance: int, length_diffs: range
) -> DataFrame:
    """Explode each row into one sub-bucket per segment and remove that segment from ``rest``.

    Rows from ``texts`` emit their own segments. Rows from ``others`` emit every substring that could be a segment of a
    matching text: segment ``i`` can be assumed to have at most ``i`` edits before it and ``k - i`` after it.
    """
    num_segments = max_distance + 1
    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in length_diffs
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    probe_array, index_array = (
        f"array({', '.join(f'struct{spec}' for spec in specs)})"
        for specs in (probe_specs, index_specs)
    )
    return (
        members.selectExpr(
            "*",
            f"inline(if(is_other, {probe_array}, {index_array})) AS (growth, segment, shift)",
        )
        .selectExpr("*", "length(rest) - growth AS size")
        .selectExpr(
            "*",
            f"CAST(size * segment DIV {num_segments} + shift AS INT) AS opens",
            f"CAST(size * (segment + 1) DIV {num_segments} + shift AS INT) AS closes",
        )
        .where("size >= 0 AND opens >= 0 AND closes <= length(rest)")
        .selectExpr(
            "scope",
            "text",
            "concat(left(rest, opens), substring(rest, closes + 1)) AS rest",
            "xxhash64(bucket, size, segment, substring(rest, opens + 1, closes - opens)) AS bucket",
            "is_other",
        )
    )


def _filter_shared_buckets(
    members: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Keep rows whose bucket contains both join sides, and flag oversized buckets as ``crowded``.

    If the remainders are no longer than ``max_distance``, all strings in the bucket are close to each other, so it
    cannot be split further.
    """
    buckets = members.groupBy("bucket").agg(
        *exprs(
            "least(count_if(is_other), count_if(NOT is_other)) AS smaller_side",
            "max(if(is_other, 0, length(rest))) AS rest_size",
        )
    )
    oversized_flag = (
        f"smaller_side > {max_bucket_size} AND rest_size > {max_distance} AS crowded"
    )
    return lookup(
        members,
        buckets.where("smaller_side > 0").selectExpr("bucket", oversized_flag),
        "bucket",
        "inner",
    )


def _trim_common_affixes(members: DataFrame) -> DataFrame:
    """Trim each bucket's common prefix and suffix from ``rest``. Comparing the min and max values is sufficient."""

    def common_affix_length(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (a, b) -> a <=> b)"
        return f"CAST(array_position(array_append({char_matches}, false), false) - 1 AS INT)"

    affix_exprs = (
        f"{common_affix_length('rest')} AS head",
        f"{common_affix_length('reverse(rest)')} AS tail",
    )
    affix_lengths = (
        members.groupBy("bucket")
        .agg(*exprs(*affix_exprs, "min(length(rest)) AS shortest"))
        .selectExpr(
            "bucket", "head", "greatest(least(tail, shortest - head), 0) AS tail"
        )
    )
    trimmed = "substring(rest, head + 1, length(rest) - head - tail) AS rest"
    return (
        lookup(members, affix_lengths, "bucket")
        .selectExpr("scope", "text", trimmed, "bucket", "is_other")
        .distinct()
    )
