"""Near-duplicate detection using MinHash LSH and odd sketches, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are linked by digest, and one representative moves to the next step.
2. Documents that share an LSH band are candidate pairs. Odd sketches filter out dissimilar pairs, and the connected
   components of the remaining pairs form candidate clusters (the ``family`` column).
3. Only texts in candidate clusters are reread, and edges within each cluster are verified on the full shingle sets.

Each task processes tiles of bounded size, and no step drops candidates to stay within that bound.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm.arrays import Ragged, TextBlock, hash_integers, iter_text_blocks
from airgrid.llm.frames import (
    DOCUMENT_KEY,
    TEXT,
    join_document_results,
    join_sparse_results,
    has_duplicate_ids,
    with_text_metrics,
    alias_expressions,
    stored,
)
from airgrid.llm.linking import link_in_tiles, label_components
from airgrid.llm.sketches import Similarity
from airgrid.operators.bloom import BloomFilter
from airgrid.operators.joins import lookup, with_group_aggregates
from airgrid.sources.scratch import materialize


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. Larger inputs are split, which does not change the resulting groups."""

    documents: int = 4096
    text_bytes: int = 6 << 20
    links: int = 1_000_000


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Group near duplicates into connected components, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the component, and ``kept`` is true for rows with that id. Rows with a null
    id, null text or no words have no edges and are kept. Rows that share an id form a single node with the edges of
    all their texts.
    """
    grouped = join_document_results(docs, _find_components(docs, similarity, limits))
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
    unabridged: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, unmodified and deduplicated on id and text.

    Line deduplication removes exactly the content that near duplicates share. If it has been applied to ``docs``, pass
    the original documents as ``unabridged``: each of their groups is then also reduced to its smallest id in ``docs``.
    A row matches the original document with the same id if its lines are a subset of the original's.
    """
    duplicates = (
        _find_components(docs, similarity, limits)
        .where("doc_id <> component_id")
        .select(*DOCUMENT_KEY)
    )
    if unabridged is not None:
        duplicates = duplicates.union(
            _find_abridged_duplicates(docs, unabridged, similarity, limits)
        )
    deduplicated = join_sparse_results(docs, duplicates, DOCUMENT_KEY, "left_anti")
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids(docs)
        else deduplicated
    )


@stored
def _find_abridged_duplicates(
    docs: DataFrame, unabridged: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    components = _find_components(unabridged, similarity, limits)
    duplicate_component_ids = (
        components.where("doc_id <> component_id").select("component_id").distinct()
    )
    members = materialize(
        lookup(components, duplicate_component_ids, "component_id", "left_semi")
    )
    may_be_member = BloomFilter(members.select("doc_id")).admits(DOCUMENT_KEY["doc_id"])

    def hash_lines(rows: DataFrame) -> DataFrame:
        line_hashes_sql = (
            r"transform(split(text, '\n'), line -> xxhash64(line)) AS lines"
        )
        return (
            rows.where(may_be_member)
            .selectExpr(*alias_expressions(DOCUMENT_KEY), line_hashes_sql)
            .distinct()
        )

    originals = lookup(hash_lines(unabridged), members, list(DOCUMENT_KEY), "inner")
    joined = lookup(
        hash_lines(docs),
        originals.selectExpr("doc_id", "component_id", "lines AS former"),
        "doc_id",
        "inner",
    )
    matched = materialize(
        joined.where("size(array_except(lines, former)) = 0").select(
            *DOCUMENT_KEY, "component_id"
        )
    )
    return (
        with_group_aggregates(matched, ["component_id"], "min(doc_id) AS kept")
        .where("doc_id <> kept")
        .select(*DOCUMENT_KEY)
    )


@stored
def _find_components(
    docs: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    signatures = materialize(
        with_text_metrics(
            docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text"),
            partial(_signatures, similarity=similarity),
            "n_shingles long, digest_a long, digest_b long, buckets array<long>, sketch array<long>",
        ).drop("text")
    )
    eligible = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    digest_cols = ["digest_a", "digest_b"]
    with_min_id = with_group_aggregates(
        eligible.select(*DOCUMENT_KEY, *digest_cols),
        digest_cols,
        "min(doc_id) AS other",
    )
    exact_duplicates = materialize(
        with_min_id.where("doc_id <> other").drop(*digest_cols)
    )
    representatives = lookup(
        eligible, exact_duplicates, list(DOCUMENT_KEY), "left_anti"
    )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    clusters = label_components(
        _candidate_links(representatives, texts, similarity, limits),
        "family",
        limits.links,
    )
    members = materialize(texts.join(clusters, "doc_id").distinct())
    edges = _confirmed_links(members, similarity, limits).union(
        exact_duplicates.select("doc_id", "other")
    )
    labelled = lookup(
        signatures, label_components(edges, "component_id", limits.links), "doc_id"
    )
    return labelled.selectExpr(
        *DOCUMENT_KEY, "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    ).distinct()


def _candidate_links(
    signatures: DataFrame, texts: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    """Return edges connecting all near duplicates that share an LSH band, with few false positives."""
    entries = signatures.selectExpr(*DOCUMENT_KEY, "explode(buckets) AS tile")
    collisions = materialize(
        lookup(
            entries, entries.groupBy("tile").count().where("count > 1"), "tile", "inner"
        )
    )
    sketches = lookup(
        collisions.where(f"count <= {limits.documents}"),
        signatures,
        list(DOCUMENT_KEY),
        "inner",
    )
    edges = link_in_tiles(
        sketches.selectExpr("tile", "doc_id", "doc_id AS known", "sketch"),
        partial(_sketch_comparator, similarity=similarity),
    )
    skewed_ids = collisions.where(f"count > {limits.documents}").select("doc_id")
    if skewed_ids.isEmpty():
        return edges
    return edges.union(
        _rare_shingle_links(
            texts.join(skewed_ids.distinct(), "doc_id").distinct(), similarity
        )
    )


def _rare_shingle_links(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate edges by prefix filtering, the exact fallback for buckets that exceed the task limit.

    Boilerplate fills such buckets with unrelated documents. With shingles ordered rarest first, two similar sets must
    share a shingle in their prefixes (Xiao et al., WWW 2008), and a shorter prefix is enough for the smaller set. All
    documents with such a shingle in their prefix are linked to one representative.
    """
    sets = with_text_metrics(
        texts,
        lambda block: [_as_longs(similarity.shingle_sets(block))],
        "shingles array<long>",
    )
    shingles = materialize(
        sets.selectExpr(*alias_expressions(DOCUMENT_KEY), "shingles")
    ).selectExpr(
        *DOCUMENT_KEY, "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    # Shingles unique to one set sort first and are dropped here, so rank the shared ones from the end.
    shared = lookup(
        shingles,
        shingles.groupBy("shingle").count().where("count > 1"),
        "shingle",
        "inner",
    )
    reverse_rank_sql = "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY count DESC, shingle) AS from_end"
    threshold_pct = similarity.percent
    prefixes = materialize(
        shared.selectExpr("*", reverse_rank_sql).where(
            f"100L * from_end >= {threshold_pct} * size"
        )
    )
    by_shingle = prefixes.where(
        f"{100 + threshold_pct}L * from_end >= {2 * threshold_pct} * size"
    ).groupBy("shingle")
    edges = lookup(
        prefixes, by_shingle.agg(*exprs("min(doc_id) AS other")), "shingle", "inner"
    )
    return edges.selectExpr("doc_id AS node", "other")


def _confirmed_links(
    members: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    """Return edges connecting exactly the near duplicates within each candidate cluster.

    A cluster too large for one tile is hash-partitioned into tiles twice, with independent seeds, which connects nearly
    all of a large duplicate group. Only the outliers outside its largest component are then compared with the whole
    cluster, tile by tile.
    """
    comparator = partial(_exact_comparator, similarity=similarity)
    weight_sql = f"least(greatest(octet_length(text) / {limits.text_bytes}, 1 / {limits.documents}), 0.5D)"
    weighted = members.selectExpr("*", f"{weight_sql} AS weight")
    oversized = materialize(
        weighted.groupBy("family")
        .agg(*exprs("ceil(sum(weight)) AS parts"))
        .where("parts > 1")
    )
    weighted = lookup(weighted, oversized, "family")

    salted_keys = (
        f"xxhash64(family, {seed}, pmod(xxhash64({seed}, doc_id, text), parts))"
        for seed in (1, 2)
    )
    tiles_sql = f"explode(if(parts IS NULL, array(xxhash64(family)), array({', '.join(salted_keys)}))) AS tile"
    edges = link_in_tiles(
        weighted.selectExpr(tiles_sql, "doc_id", "doc_id AS known", "text"), comparator
    )
    if oversized.isEmpty():
        return edges

    edges = materialize(edges)
    labelled = lookup(
        weighted.where("parts > 1"),
        label_components(edges, "known", limits.links),
        "doc_id",
    )
    labelled = materialize(labelled.withColumn("known", F.coalesce("known", "doc_id")))
    largest_components = (
        labelled.groupBy("family", "known")
        .agg(*exprs("sum(weight) AS weight"))
        .groupBy("family")
        .agg(
            *exprs(
                "max_by(known, weight) AS core",
                "ceil(sum(weight) - max(weight)) AS stray_parts",
            )
        )
    )
    labelled = lookup(
        labelled,
        materialize(largest_components.where("stray_parts > 0")),
        "family",
        "inner",
    )
    outlier_tiles = "transform(sequence(0, parts - 1), n -> xxhash64(family, pmod(xxhash64(doc_id, text), stray_parts), n))"
    member_tiles = "transform(sequence(0, stray_parts - 1), n -> xxhash64(family, n, pmod(xxhash64(text, doc_id), parts)))"
    tiles_sql = f"explode(if(known = core, {member_tiles}, array_union({member_tiles}, {outlier_tiles}))) AS tile"
    tiled = labelled.selectExpr(
        tiles_sql, "known = core AS in_core", "doc_id", "known", "text"
    )
    return edges.union(link_in_tiles(tiled, comparator, ["in_core", "doc_id"]))


def _signatures(
    block: TextBlock, similarity: Similarity
) -> list[np.ndarray | pa.Array]:
    sets = similarity.shingle_sets(block)
    minhash = similarity.minhash(sets)
    digests = (
        sets.holding(hash_integers(hashes)).sums().view(np.int64)
        for hashes in (sets.values, ~sets.values)
    )
    matrices = (similarity.band_keys(minhash), similarity.odd_sketches(minhash))
    arrays = (
        _as_longs(Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]))
        for matrix in matrices
    )
    return [sets.sizes, *digests, *arrays]


def _as_longs(hashes: Ragged) -> pa.ListArray:
    return hashes.holding(hashes.values.view(np.int64)).to_arrow()


def _sketch_comparator(
    rows: pa.RecordBatch, similarity: Similarity
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sketches = (
        rows["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    )
    threshold = similarity.lowest_estimate
    return (
        lambda pivots, candidates: similarity.estimate(
            sketches[pivots], sketches[candidates]
        )
        >= threshold
    )


def _exact_comparator(
    rows: pa.RecordBatch, similarity: Similarity
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sets_by_block = [
        similarity.shingle_sets(block) for _, block in iter_text_blocks(rows["text"])
    ]
    sizes = np.concatenate([sets.sizes for sets in sets_by_block])
    salted_shingles = np.concatenate(
        [sets.values for sets in sets_by_block]
    ) ^ np.repeat(hash_integers(rows["tile"].to_numpy()), sizes)
    _, shingle_ids, doc_counts = np.unique(
        salted_shingles, return_inverse=True, return_counts=True
    )
    shared_shingles = Ragged.of_sizes(shingle_ids, sizes).where(
        doc_counts[shingle_ids] > 1
    )
    max_overlap = shared_shingles.sizes
    in_pivot = np.zeros(len(doc_counts), bool)

    def meets_threshold(
        overlap: np.ndarray, pivots: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= similarity.percent * (
            sizes[pivots] + sizes[candidates] - overlap
        )

    def are_similar(pivots: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that meet the Jaccard threshold.

        Shingle ids are specific to a tile and each tile has one pivot, so all pivots can be marked at once.
        """
        is_match = meets_threshold(
            np.minimum(max_overlap[pivots], max_overlap[candidates]), pivots, candidates
        )
        pivots = pivots[is_match]
        candidates = candidates[is_match]
        pivot_shingles = shared_shingles.take(np.unique(pivots)).values
        candidate_sets = shared_shingles.take(candidates)
        in_pivot[pivot_shingles] = True
        is_match[is_match] = meets_threshold(
            candidate_sets.holding(in_pivot[candidate_sets.values]).sums(),
            pivots,
            candidates,
        )
        in_pivot[pivot_shingles] = False
        return is_match

    return are_similar
