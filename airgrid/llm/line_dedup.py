"""Corpus-wide line deduplication by exact match or edit distance. No Python code runs per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm.edit_sql import MAX_SUPPORTED_EDITS
from airgrid.llm.frames import (
    DOCUMENT_KEY,
    join_sparse_results,
    alias_expressions,
    stored,
)
from airgrid.llm.segment_join import find_near_duplicate_lines, with_probes
from airgrid.operators.bloom import BloomFilter
from airgrid.operators.joins import lookup
from airgrid.sources.scratch import materialize

_LINES = r"split(text, '\n')"
_HAS_WORD = r"ascii(line) > 32 OR line RLIKE r'\S'"
_DIGEST = {"digest_a": "xxhash64(line)", "digest_b": "xxhash64(1, line)"}


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 16, crowd: int = 1000
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` (original count) and ``removed_lines`` (0-based indices).

    Text is split on line feeds, and lines are ordered by ``doc_id`` (nulls first), then line number. A line is removed
    if it matches any earlier line, including a removed one. Lines match if their 128-bit digests are equal, or if both
    have at least ``min_chars`` characters and their Levenshtein distance is at most ``max_edits``. Blank lines are
    always kept.

    A null text stays null and has no lines. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. ``crowd`` is the size at which a bucket is split.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS}")
    annotated = join_sparse_results(
        docs, _find_lines_to_remove(docs, max_edits, min_chars, crowd), DOCUMENT_KEY
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    deduplicated_text = (
        rf"transform(array({_LINES}), lines -> array_join({retained_lines}, '\n'))[0]"
    )
    return annotated.withColumns(
        {
            "text": F.expr(f"if(removed_lines IS NULL, text, {deduplicated_text})"),
            "n_lines": F.expr(
                r"coalesce(octet_length(text) - octet_length(replace(text, '\n')) + 1, 0)"
            ),
            "removed_lines": F.expr("coalesce(removed_lines, array())"),
        }
    )


@stored
def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_chars: int, crowd: int
) -> DataFrame:
    texts = docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text")
    lines = texts.selectExpr(
        *DOCUMENT_KEY, f"posexplode({_LINES}) AS (line_number, line)"
    ).where(_HAS_WORD)
    digests = materialize(
        with_probes(lines, "line", max_edits).selectExpr(
            "struct(doc_id, text_hash, line_number) AS place",
            *alias_expressions(_DIGEST),
            f"if(chars >= {min_chars}, probes.bucket, NULL) AS buckets",
        )
    )
    candidates = materialize(
        _join_by_hash(
            digests.drop("buckets"), _candidate_digests(digests), "digest_a", "inner"
        )
    )
    deduped = materialize(
        candidates.groupBy(*_DIGEST, "is_suspect")
        .agg(*exprs("min(place) AS place"))
        .drop(*_DIGEST)
    )
    near_duplicates = find_near_duplicate_lines(
        _fetch_lines(texts, deduped.where("is_suspect")), max_edits, crowd
    )

    # Keep a candidate line only if it is the first occurrence and has no earlier near-duplicate.
    retained = deduped.join(near_duplicates, "place", "left_anti")
    line_flags = candidates.selectExpr("place.*", "false AS stays").union(
        retained.selectExpr("place.*", "true")
    )
    removed_lines = "array_except(collect_set(line_number), collect_set(line_number) FILTER (WHERE stays))"
    removals = line_flags.groupBy(*DOCUMENT_KEY).agg(
        *exprs(f"sort_array({removed_lines}) AS removed_lines")
    )
    return removals.where("size(removed_lines) > 0")


def _candidate_digests(digests: DataFrame) -> DataFrame:
    """Find digests of lines that repeat or share a bucket with a different line (``is_suspect``), using only hashes."""
    entries = digests.selectExpr("digest_a", "explode(buckets) AS bucket")
    collisions = (
        entries.groupBy("bucket")
        .agg(*exprs("min(digest_a) < max(digest_a) AS is_mixed"))
        .where("is_mixed")
    )
    fuzzy = _join_by_hash(entries, collisions, "bucket", "left_semi").selectExpr(
        "digest_a", "true AS is_suspect"
    )
    exact = (
        digests.groupBy("digest_a")
        .count()
        .where("count > 1")
        .selectExpr("digest_a", "false")
    )
    return materialize(
        fuzzy.union(exact)
        .groupBy("digest_a")
        .agg(*exprs("bool_or(is_suspect) AS is_suspect"))
    )


def _join_by_hash(df: DataFrame, table: DataFrame, on: str, how: str) -> DataFrame:
    """Join ``df`` to a ``table`` of distinct hashes, like :func:`lookup`.

    The join key is the hash's bitwise complement. No other step shares this key, so skewed partitions can be split,
    and the key remains a plain integer.
    """
    keyed_table = table.selectExpr(f"~{on} AS key", f"* EXCEPT ({on})")
    joined = df.selectExpr(f"~{on} AS key", f"* EXCEPT ({on})").join(
        keyed_table, "key", how
    )
    return joined.selectExpr(f"~key AS {on}", "* EXCEPT (key)")


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each ``place`` with its ``line``. A Bloom filter prunes unreferenced documents before the join."""
    texts = texts.where(BloomFilter(positions.select("place.doc_id")).admits("doc_id"))
    indices = (
        positions.select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(*exprs("collect_set(line_number) AS numbers"))
    )
    joined = lookup(
        texts, indices, list(DOCUMENT_KEY), "inner", nulls_match=True
    ).withColumn("lines", F.expr(_LINES))
    line_struct = "struct(struct(doc_id, text_hash, number AS line_number) AS place, lines[number] AS line)"
    return joined.selectExpr(f"inline(transform(numbers, number -> {line_struct}))")
