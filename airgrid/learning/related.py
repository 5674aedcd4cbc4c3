"""Recommend related upcoming programmes for each programme's web page.

A programme's profile is a TF-IDF vector of its features (``traits``): genre, people, channels and every token of its
text in both languages. Pairs are scored by the cosine similarity of their full profiles.

Candidate pairs come from an inverted index. Each feature has a posting list of upcoming works, sorted by descending
weight and split into fixed-size buckets (``shelf``). Each query programme searches the first buckets of its
highest-weighted features, which hold the candidates for which those features contribute most to the score.

The search is approximate once the candidates span more than one bucket. A sample of programmes is therefore scored
against all candidates as ground truth, and the search is widened until it reaches the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airgrid.functions.shipping import runs_on_executors
from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import match_key, tidy
from airgrid.learning.terms import text_terms
from airgrid.operators.airings import filter_timed, filter_upcoming
from airgrid.operators.catalogue import program_credits
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import first_per_group, top_per_group
from airgrid.settings import Settings
from airgrid.sources.scratch import materialize, materialize_with_totals

logger = logging.getLogger(__name__)

_PROGRAMS_PER_TASK = 16384
_RANKING_ORDER = ("-score", "next_start", "related_id")

# Ratio of features indexed per candidate to features searched per query.
_CANDIDATES_PER_TOP_FEATURE = 4

# Features with few candidates and queries share a bucket of about this many rows, counting both.
_SHARED_BUCKET_ROWS = 512

# Within a task, features shared by more than this fraction of pairs use dense matrix multiplication.
_DENSITY_THRESHOLD = 0.005
_MAX_DENSE_FEATURES = 512
_SCORING_BATCH_SIZE = 64


def build_program_profiles(
    programs_df: DataFrame, export_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return each programme's ``work``, its ``traits`` by descending weight, and their L2-normalized ``weights``."""
    classified_df = programs_df.where(f"genre_id <> {literal(settings.default_genre)}")
    occurrences_df = (
        classified_df.selectExpr("program_id", "concat('genre ', genre_id) AS trait")
        .union(
            program_credits(programs_df).selectExpr(
                "program_id", "concat('person ', person)"
            )
        )
        .union(
            filter_timed(export_df)
            .selectExpr("program_id", "concat('channel ', channel_id)")
            .distinct()
        )
        .union(programs_df.selectExpr("program_id", f"explode({text_terms()})"))
    )
    counts_df = materialize(
        lookup(
            occurrences_df.groupBy(*occurrences_df.columns).count(),
            _map_programs_to_works(programs_df),
            "program_id",
            "inner",
        )
    )
    idf_df = counts_df.groupBy("trait").agg(
        *exprs(f"ln(1 + {programs_df.count()} / count(DISTINCT work)) AS rarity")
    )
    sorted_features = "sort_array(collect_list(struct((1 + ln(count)) * rarity AS weight, trait)), false) AS listed"
    return (
        lookup(counts_df, idf_df, "trait", "inner")
        .groupBy("program_id", "work")
        .agg(*exprs(sorted_features))
        .selectExpr(
            "*",
            "sqrt(aggregate(listed.weight, 0D, (sum, weight) -> sum + weight * weight)) AS length",
        )
        .selectExpr(
            "program_id",
            "work",
            "listed.trait AS traits",
            "transform(listed.weight, w -> w / length) weights",
        )
    )


def recommend_related_programs(
    programs_df: DataFrame,
    export_df: DataFrame,
    settings: Settings,
    count: int = 5,
    num_top_features: int = 16,
    shelf_works: int = 4096,
    min_recall: float = 0.93,
    sample_size: int = 1000,
) -> DataFrame:
    """Return the ``count`` most similar upcoming works for each programme, with their shared features.

    Catalogue entries with the same title form one work, which is recommended at most once per programme and never
    for its own entries. Ties are broken by earliest airing. Each programme initially searches one bucket of
    ``shelf_works`` candidates for each of its ``num_top_features`` highest-weighted features. The numbers of buckets
    and features are doubled until recall on ``sample_size`` programmes reaches ``min_recall``. The search becomes
    exhaustive if the next attempt would cost at least as much as scoring all pairs.
    """
    profiles_df = materialize(build_program_profiles(programs_df, export_df, settings))
    next_starts_df = (
        filter_upcoming(export_df, settings)
        .groupBy("program_id")
        .agg(*exprs("min(unix_start_time) AS next_start"))
    )
    candidates_df = first_per_group(
        _map_programs_to_works(programs_df).join(next_starts_df, "program_id"),
        ["work"],
        ["next_start", "program_id"],
    )
    entries_df = profiles_df.join(candidates_df.drop("work"), "program_id", "left")
    entries_df = entries_df.selectExpr(
        "* EXCEPT (work, traits)",
        "xxhash64(work) AS work",
        "transform(traits, t -> xxhash64(t)) AS traits",
    )
    entries_df, totals = materialize_with_totals(
        entries_df, programs="count(*)", works="count(next_start)"
    )
    num_buckets = totals["works"] // shelf_works + 1

    def score_bucket(shelf: pa.Table) -> pa.Table:
        return _top_candidates(shelf, count)

    def rank_candidates(assignments_df: DataFrame) -> DataFrame:
        task_groups = lookup(assignments_df, entries_df, "program_id", "inner").groupBy(
            "list", "shelf", "task"
        )
        matches_df = task_groups.applyInArrow(
            score_bucket,
            "program_id long, related_id long, score double, next_start long",
        )
        pair_groups = matches_df.repartition("program_id").groupBy(
            "program_id", "related_id", "next_start"
        )
        scored_df = pair_groups.agg(*exprs("max(score) AS score"))
        return materialize(
            top_per_group(scored_df, ["program_id"], _RANKING_ORDER, count, "place")
        )

    def search_index() -> DataFrame | None:
        sample_df = (
            entries_df.select("program_id")
            .orderBy(*exprs("xxhash64(1, program_id)"))
            .limit(sample_size)
        )
        ground_truth_df = rank_candidates(
            _assign_to_all_buckets(
                sample_df,
                entries_df,
                num_buckets,
                sample_size // _PROGRAMS_PER_TASK + 1,
            )
        )
        depth = 1
        while depth == 1 or num_top_features * depth * depth < num_buckets:
            matches_df = rank_candidates(
                _assign_bucket_tasks(
                    entries_df, num_top_features * depth, depth, shelf_works
                )
            )
            hits_df = ground_truth_df.select("program_id", "related_id").join(
                matches_df, ["program_id", "related_id"], "left"
            )
            (recall,) = hits_df.selectExpr(
                "coalesce(avg(int(place IS NOT NULL)), 1)"
            ).first()
            logger.info(
                "related programmes: recall %.3f with %d shelves a trait", recall, depth
            )
            if recall >= min_recall:
                return matches_df
            depth *= 2
        return None

    ranked_df = search_index() if num_buckets > 1 else None
    if ranked_df is None:
        ranked_df = rank_candidates(
            _assign_to_all_buckets(
                entries_df,
                entries_df,
                num_buckets,
                totals["programs"] // _PROGRAMS_PER_TASK + 1,
            )
        )

    related_profiles_df = profiles_df.selectExpr(
        "program_id AS related_id", "traits AS their_traits"
    )
    shared_features = (
        "array_join(array_intersect(traits, their_traits), ', ') AS shared_traits"
    )
    enriched_df = lookup(
        ranked_df.join(profiles_df, "program_id"),
        related_profiles_df,
        "related_id",
        "inner",
    )
    return enriched_df.selectExpr(
        "program_id", "place", "related_id", "score", "next_start", shared_features
    )


def _map_programs_to_works(programs_df: DataFrame) -> DataFrame:
    title_key = f"nullif({match_key(tidy('title_en'))}, '')"
    return programs_df.selectExpr(
        "program_id", f"coalesce({title_key}, concat(' ', program_id)) AS work"
    )


def _assign_bucket_tasks(
    entries_df: DataFrame, num_top_features: int, depth: int, shelf_works: int
) -> DataFrame:
    """Assign each query to one task per searched bucket, replicating its candidates (``on_offer``) to every task."""

    def explode_top_features(df: DataFrame, num_features: int) -> DataFrame:
        weighted_features = f"inline(slice(arrays_zip(traits, weights), 1, {num_features})) AS (trait, weight)"
        return df.selectExpr("program_id", "next_start", weighted_features)

    postings_df = explode_top_features(
        entries_df.where("next_start IS NOT NULL"),
        _CANDIDATES_PER_TOP_FEATURE * num_top_features,
    )
    candidates_df = top_per_group(
        postings_df,
        ["trait"],
        ["-weight", "next_start", "program_id"],
        depth * shelf_works,
        "place",
    )
    candidates_df = candidates_df.selectExpr(
        "program_id",
        "trait",
        f"(place - 1) DIV {shelf_works} AS shelf",
        "true AS on_offer",
    )
    members_df = materialize(
        candidates_df.union(
            explode_top_features(entries_df, num_top_features).selectExpr(
                "program_id", "trait", "0", "false"
            )
        )
    )

    aggregations = exprs(
        "count(*) AS size",
        "count_if(NOT on_offer) AS visitors",
        "max(shelf) AS last_shelf",
    )
    stats_df = materialize(
        members_df.groupBy("trait")
        .agg(*aggregations)
        .where("visitors BETWEEN 1 AND size - 1")
    )
    is_small = f"size < {_SHARED_BUCKET_ROWS}"
    num_tasks = f"(visitors DIV {_PROGRAMS_PER_TASK} + 1)"
    (num_shared_buckets,) = (
        stats_df.where(is_small)
        .selectExpr(f"coalesce(sum(size), 0) DIV {_SHARED_BUCKET_ROWS} + 1")
        .first()
    )
    assignments_df = lookup(members_df, stats_df, "trait", "inner").selectExpr(
        "program_id",
        "on_offer",
        f"if({is_small}, pmod(trait, {num_shared_buckets}), trait) AS list",
        f"if(on_offer, sequence(0, {num_tasks} - 1), array(pmod(xxhash64(program_id), {num_tasks}))) AS tasks",
        "explode(sequence(shelf, if(on_offer, shelf, last_shelf))) AS shelf",
    )
    return assignments_df.selectExpr("* EXCEPT (tasks)", "explode(tasks) AS task")


def _assign_to_all_buckets(
    queries_df: DataFrame, entries_df: DataFrame, num_buckets: int, num_tasks: int
) -> DataFrame:
    """Assign each query to every bucket. This is the exhaustive counterpart of :func:`_assign_bucket_tasks`."""

    def assign_rows(
        df: DataFrame, shelf: str, task: str, is_candidate: bool
    ) -> DataFrame:
        assignment_exprs = (
            f"{shelf.format(num_buckets)} AS shelf",
            f"{task.format(num_tasks)} AS task",
        )
        return df.selectExpr(
            "program_id", "0 AS list", *assignment_exprs, f"{is_candidate} AS on_offer"
        )

    hashed = "pmod(xxhash64(program_id), {})"
    replicated = "explode(sequence(0, {} - 1))"
    return assign_rows(queries_df, replicated, hashed, False).union(
        assign_rows(
            entries_df.where("next_start IS NOT NULL"), hashed, replicated, True
        )
    )


@runs_on_executors
def _top_candidates(shelf: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` candidates for each query in a task, scored by the dot product of feature weights."""
    sort_keys = [("next_start", "ascending"), ("program_id", "ascending")]
    queries, candidates = (
        _deduplicate_entries(shelf.filter(pc.equal(shelf["on_offer"], is_candidate)))
        for is_candidate in (False, True)
    )
    candidates = candidates.sort_by(sort_keys)
    query_works = queries["work"].to_numpy()
    candidate_works = candidates["work"].to_numpy()
    top_indices, top_scores = (
        np.zeros((len(queries), min(count, len(candidates))), dtype)
        for dtype in (np.int64, np.float64)
    )
    for batch, scores in _batched_dot_products(queries, candidates):
        np.round(scores, 9, out=scores)
        scores[query_works[batch, None] == candidate_works] = 0
        for rank in range(top_indices.shape[1]):
            max_indices = np.arange(len(scores)), scores.argmax(axis=1)
            top_indices[batch, rank], top_scores[batch, rank] = (
                max_indices[1],
                scores[max_indices],
            )
            scores[max_indices] = 0

    rows, ranks = np.nonzero(top_scores)
    return pa.table(
        {
            "program_id": queries["program_id"].take(rows),
            "related_id": candidates["program_id"].take(top_indices[rows, ranks]),
            "score": top_scores[rows, ranks],
            "next_start": candidates["next_start"].take(top_indices[rows, ranks]),
        }
    )


def _deduplicate_entries(entries: pa.Table) -> pa.Table:
    """Deduplicate by ``program_id``, since several features can map a programme to the same shared bucket."""
    return entries.take(
        np.unique(entries["program_id"].to_numpy(), return_index=True)[1]
    )


def _batched_dot_products(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's scores against all candidates. Sparse features update only the pairs that share them."""
    if not len(queries) or not len(candidates):
        return
    combined = pa.concat_tables([queries, candidates]).combine_chunks()
    feature_ids = (
        pc.list_flatten(combined["traits"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_ids = pc.list_parent_indices(combined["traits"]).to_numpy()
    weights = pc.list_flatten(combined["weights"]).to_numpy()
    is_candidate = row_ids >= len(queries)
    query_counts, candidate_counts = (
        np.bincount(feature_ids[mask], minlength=feature_ids.max() + 1)
        for mask in (~is_candidate, is_candidate)
    )

    pair_counts = query_counts * candidate_counts
    dense_features = np.argsort(-pair_counts)[
        : min(
            _MAX_DENSE_FEATURES,
            np.sum(pair_counts > _DENSITY_THRESHOLD * len(queries) * len(candidates)),
        )
    ]
    dense_columns = np.full(len(pair_counts), -1)
    dense_columns[dense_features] = np.arange(len(dense_features))
    is_dense = dense_columns[feature_ids] >= 0
    dense_matrix = np.zeros((len(combined), len(dense_features)))
    dense_matrix[row_ids[is_dense], dense_columns[feature_ids[is_dense]]] = weights[
        is_dense
    ]

    query_entries = np.flatnonzero(~is_dense & ~is_candidate)
    postings = np.flatnonzero(~is_dense & is_candidate)
    postings = postings[np.argsort(feature_ids[postings], kind="stable")]
    posting_offsets = np.searchsorted(
        feature_ids[postings], np.arange(len(pair_counts))
    )
    posting_candidates = row_ids[postings] - len(queries)
    posting_weights = weights[postings]

    batch_starts = np.arange(0, len(queries), _SCORING_BATCH_SIZE)
    for start, batch_entries in zip(
        batch_starts,
        np.split(
            query_entries, np.searchsorted(row_ids[query_entries], batch_starts[1:])
        ),
    ):
        batch = slice(start, min(start + _SCORING_BATCH_SIZE, len(queries)))
        lengths = candidate_counts[feature_ids[batch_entries]]
        scores = dense_matrix[batch] @ dense_matrix[len(queries) :].T
        matches = np.arange(lengths.sum()) + np.repeat(
            posting_offsets[feature_ids[batch_entries]] - (lengths.cumsum() - lengths),
            lengths,
        )
        flat_indices = (
            np.repeat((row_ids[batch_entries] - start) * len(candidates), lengths)
            + posting_candidates[matches]
        )
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            np.repeat(weights[batch_entries], lengths) * posting_weights[matches],
        )
        yield batch, scores
