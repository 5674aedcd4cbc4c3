"""An edit-distance self-join by segment partitioning (Li, Deng, Wang and Feng, VLDB 2011), in pure Spark SQL.

Each string is indexed by ``max_edits + 1`` disjoint segments. By the pigeonhole principle, any string within
``max_edits`` contains one of them unchanged at nearly the same position. Strings are compared only within these segment
buckets, where candidates are verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm.edit_sql import common_affix_length, char_count_signature, within_edits
from airgrid.operators.joins import lookup, with_group_aggregates
from airgrid.sources.scratch import materialize

_BUCKET_LOAD_AGGS = (
    "count(*) AS members",
    "count(*) * double(count_if(indexed)) AS pairs",
)


def with_probes(
    df: DataFrame, text_col: str, max_edits: int, parent_key: str = "0"
) -> DataFrame:
    """Add the text's length as ``chars`` and its index ``probes``, each with ``bucket``, ``start`` and ``width``.

    Probes marked ``indexed`` are the text's own segments. The index is keyed by length: segment width is the length
    divided by the segment count, rounded down to four significant bits. A text probes its own width and that of texts
    up to ``max_edits`` shorter. Leading segments are positioned from the start and the others from the end. At least
    one unchanged segment has no more edits than segments on its outer side, which bounds the shifts to probe.
    """

    def iter_probes(width: str) -> Iterator[str]:
        for index in range(max_edits + 1):
            max_shift = min(index, max_edits - index)
            offset = (
                f"{index} * {width}"
                if 2 * index <= max_edits
                else f"chars - {max_shift + 1} * {width}"
            )
            for shift in range(-max_shift, max_shift + 1):
                # Spark scans a string to find a character. For ASCII, slicing bytes is faster and gives the same hash.
                span = f"{offset} + {shift + 1}, {width}"
                segment = f"if(chars = length(bytes), substr(bytes, {span}), binary(substr({text_col}, {span})))"
                yield (
                    f"struct(xxhash64({parent_key}, {width}, {index}, {segment}) AS bucket, {offset} + {shift} AS start,"
                    f" {width} AS width, {width == 'own' and shift == 0} AS indexed)"
                )

    own_width, shorter_width = (
        _segment_width(f"greatest(chars - {delta}, 0) DIV {max_edits + 1}")
        for delta in (0, max_edits)
    )
    own_probes, shorter_probes = (
        f"array({', '.join(iter_probes(width))})" for width in ("own", "shorter")
    )
    all_probes = f"concat({own_probes}, if(shorter < own, {shorter_probes}, array()))"
    return (
        df.selectExpr(
            "*", f"length({text_col}) AS chars", f"binary({text_col}) AS bytes"
        )
        .selectExpr("*", f"{own_width} AS own", f"{shorter_width} AS shorter")
        .selectExpr(*df.columns, "chars", f"{all_probes} AS probes")
    )


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, skew_threshold: int = 1000
) -> DataFrame:
    """Return the ``place`` of each ``line`` that is within ``max_edits`` of a line with a lower ``place``.

    The semi-join stops at a string's first match, so pairs are never materialized, however many strings are similar.
    ``skew_threshold`` does not affect the result. It bounds the comparisons per string and bucket as follows.

    Strings in a bucket above the threshold differ only in their remainder (``rest``): the text outside the segment,
    minus the bucket's common prefix and suffix. Each string is first compared with its likeliest match, which resolves
    nearly all of a cluster such as numbered lines. If few remain unmatched, they are compared with the whole bucket.
    Otherwise the remainders are partitioned recursively, which breaks up a shared passage. If splitting a bucket would
    only reproduce the skew, it is left unsplit and distributed across tasks.
    """
    keyed = materialize(
        lines.selectExpr(
            "place",
            "line",
            "length(line) AS size",
            f"{char_count_signature('line')} AS tally",
        )
    )
    search = _SearchState(keyed.select("place").limit(0), max_edits, skew_threshold)
    level = keyed.selectExpr("*", "line AS rest", "0L AS parent")
    parents = None
    while True:
        entries, unsplit = _split_buckets(level, parents, max_edits, skew_threshold)
        leaves = entries.where(f"members <= {skew_threshold}")
        skewed = entries.where(f"members > {skew_threshold}")
        if unsplit is not None:
            leaves = leaves.unionByName(unsplit.select(leaves.columns))
        search.compare(leaves, are_trimmed=parents is not None)
        if skewed.isEmpty():
            return search.found

        skewed = _trim_common_affixes(skewed)
        search.compare_with_likeliest(skewed)
        unmatched_counts = materialize(
            search.unmatched(skewed).groupBy("bucket").count()
        )
        # Partitioning again would replicate every string into one bucket per probe.
        has_few_unmatched = f"count <= {(2 * max_edits + 1) * skew_threshold}"
        mostly_matched = lookup(
            skewed, unmatched_counts.where(has_few_unmatched), "bucket", "left_semi"
        )
        search.compare(mostly_matched)
        if unmatched_counts.where(f"NOT {has_few_unmatched}").isEmpty():
            return search.found
        parents = lookup(
            skewed,
            unmatched_counts.where(f"NOT {has_few_unmatched}"),
            "bucket",
            "left_semi",
        )
        level = parents.selectExpr(*keyed.columns, "rest", "bucket AS parent")


@dataclass
class _SearchState:
    """Tracks matched positions in ``found`` so they are not searched again. ``crowd`` is the bucket skew threshold."""

    found: DataFrame
    max_edits: int
    crowd: int

    def unmatched(self, entries: DataFrame) -> DataFrame:
        return entries.join(self.found, "place", "left_anti")

    @property
    def tasks(self) -> int:
        """Partition count for comparison stages. They are CPU-bound, so Spark should not size them by input bytes."""
        return int(self.found.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare_with_likeliest(self, entries: DataFrame) -> None:
        """Compare each string with the earliest whose remainder differs only in its first or last few characters."""
        stems = (
            f"left(rest, length(rest) - {self.max_edits})",
            f"substr(rest, {self.max_edits + 1})",
        )
        stem_keys = ", ".join(
            f"xxhash64(bucket, size, {side}, {stem})" for side, stem in enumerate(stems)
        )
        with_stems = entries.selectExpr(
            "place", "line", f"explode(array({stem_keys})) AS stem"
        )
        candidates = with_group_aggregates(
            with_stems, ["stem"], "min(struct(place, line)) AS eldest"
        ).where("eldest.place < place")
        pairs = (
            candidates.repartition(self.tasks, "place")
            .groupBy("place", "line")
            .agg(*exprs("min(eldest).line AS other"))
        )
        self._note(pairs.where(within_edits("line", "other", self.max_edits)))

    def compare(self, entries: DataFrame, are_trimmed: bool = True) -> None:
        """Record matches within buckets. Skewed buckets are salted, with unmatched strings replicated to every salt."""
        n_salts = f"least(ceil(members / {self.crowd}), {self.tasks})"
        max_edits = self.max_edits
        join_sides = {
            "later": self.unmatched(entries).selectExpr(
                "*", f"explode(sequence(0, {n_salts} - 1)) AS part"
            ),
            "earlier": entries.selectExpr(
                "*", f"pmod(xxhash64(place), {n_salts}) AS part"
            ),
        }
        later, earlier = (
            df.repartition(self.tasks, "bucket", "part").alias(name)
            for name, df in join_sides.items()
        )
        conditions = [
            "later.bucket = earlier.bucket AND later.part = earlier.part",
            f"abs(later.size - earlier.size) <= {max_edits}",
            f"bit_count(later.tally ^ earlier.tally) + abs(later.size - earlier.size) <= {2 * max_edits}",
            "if(earlier.size <= later.size, earlier.indexed, later.indexed) AND earlier.place < later.place",
        ]
        if are_trimmed:
            # Short remainders, such as numbers, easily pass the character-count filter, but must also be within max_edits.
            conditions.append(
                f"(octet_length(later.rest) > 32 OR levenshtein(later.rest, earlier.rest) <= {max_edits})"
            )
        join_condition = F.expr(
            " AND ".join(
                [*conditions, within_edits("later.line", "earlier.line", max_edits)]
            )
        )
        self._note(
            later.join(earlier, join_condition, "left_semi").select("place").distinct()
        )

    def _note(self, matched: DataFrame) -> None:
        self.found = self.found.union(materialize(matched.select("place")))


def _segment_width(raw_width: str) -> str:
    dropped_bits = f"greatest(int(log2({raw_width} + 0.5D)) - 3, 0)"
    return f"int(shiftleft(shiftright({raw_width}, {dropped_bits}), {dropped_bits}))"


def _split_buckets(
    level: DataFrame, parents: DataFrame | None, max_edits: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Bucket the remainders in ``level``, returning the entries of shared buckets and those of unsplit ``parents``."""
    # Every string has probes, but with plain inline Spark would check that in a filter too large to compile.
    entries = with_probes(level, "rest", max_edits, "parent").selectExpr(
        *level.columns, "inline_outer(probes)"
    )
    bucket_stats = materialize(
        entries.groupBy("parent", "bucket")
        .agg(*exprs(*_BUCKET_LOAD_AGGS))
        .where("pairs > 1")
    )
    unsplit = None
    if parents is not None:
        unsplit_buckets = materialize(
            bucket_stats.where(f"members > {skew_threshold}")
            .groupBy(*exprs("parent AS bucket"))
            .agg(*exprs("sum(pairs) AS pairs_in_parts"))
            .join(parents.select("bucket", "pairs").distinct(), "bucket")
            .where("pairs_in_parts > pairs")
            .select("bucket")
        )
        unsplit = lookup(parents, unsplit_buckets, "bucket", "left_semi")
        bucket_stats = bucket_stats.join(
            unsplit_buckets.selectExpr("bucket AS parent"), "parent", "left_anti"
        )
    return (
        materialize(lookup(entries, bucket_stats.drop("parent"), "bucket", "inner")),
        unsplit,
    )


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    remainders = entries.withColumn(
        "rest", F.expr("concat(left(rest, start), substr(rest, start + width + 1))")
    )
    bounds = remainders.groupBy("bucket").agg(
        *exprs(
            "min(rest) AS first", "max(rest) AS last", "min(length(rest)) AS shortest"
        ),
        *exprs(
            "min(reverse(rest)) AS first_reversed",
            "max(reverse(rest)) AS last_reversed",
        ),
    )
    affix_lengths = bounds.selectExpr(
        "*", f"{common_affix_length('left', 'first', 'last', 'shortest')} AS head"
    ).selectExpr(
        "bucket",
        "head",
        f"{common_affix_length('left', 'first_reversed', 'last_reversed', 'shortest - head')} AS tail",
    )
    trimmed = F.expr("substr(rest, head + 1, length(rest) - head - tail)")
    return materialize(
        lookup(remainders, affix_lengths, "bucket", "inner").withColumn("rest", trimmed)
    )
