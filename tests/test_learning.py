"""Tests for the ML models: holdout accuracy, data leakage and sparse input."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from airgrid.learning.channel_profiles import cluster_channels
from airgrid.learning.delivery_risk import predict_delivery_risk
from airgrid.learning.durations import propose_durations
from airgrid.learning.genres import propose_genres
from airgrid.learning.related import (
    _top_candidates,
    build_program_profiles,
    recommend_related_programs,
)
from airgrid.operators.airings import AIR_SECONDS, filter_timed, filter_upcoming
from airgrid.queries import models
from airgrid.queries.snapshot import open_snapshot
from airgrid.sources.scratch import materialize_with_totals
from airgrid.sources.tables import EXPORT, GENRES, PROGRAMS, STAGING, TRACE
from tests.rows import (
    GENRE_ROWS,
    NEWS,
    NOW,
    SETTINGS,
    make_airing_row,
    at,
    make_feed_row,
    frame,
    make_program_row,
    make_trace_row,
    shuffling_less_than,
    values,
)


@pytest.fixture
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def test_genre_predictions_meet_holdout_accuracy_threshold(spark, sample):
    predictions = models.genre_predict(spark, sample).toPandas()
    labeled = predictions.dropna(subset="known_genre_id")
    assert (labeled.known_genre_id == labeled.predicted_genre_id).mean() >= 0.5
    assert predictions.confidence.between(0, 1).all()


def test_blank_programs_get_trained_genre_or_null_without_training_data(spark):
    rows = [
        make_program_row(1, date_created=at("10:00", -9)),
        make_program_row(2, title_en="", title_vi="", genre_id="?", duration=-5),
    ]
    tables = frame(spark, PROGRAMS, rows), frame(spark, GENRES, GENRE_ROWS)
    columns = ("program_id", "known_genre_id", "predicted_genre_id", "confidence")
    assert values(propose_genres(*tables, NOW, SETTINGS), *columns) == [
        (2, None, NEWS, 1.0)
    ]
    untrained_df = propose_genres(*tables, at("10:00", -9), SETTINGS)
    assert values(untrained_df, *columns) == [
        (1, NEWS, None, None),
        (2, None, None, None),
    ]


def test_rare_short_summary_term_determines_genre_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(70_000))
    training_fields = {"date_created": at("10:00", -9)}
    rows = [
        make_program_row(
            1, summary_en=common_text, short_summary_en="ballot", **training_fields
        ),
        make_program_row(
            2,
            summary_en=common_text,
            short_summary_en="zugzwang",
            genre_id="chess",
            **training_fields,
        ),
        make_program_row(3, summary_en="w1", short_summary_en="zugzwang"),
        make_program_row(4, summary_en="w1", subtitle_vi="ballot"),
    ]
    tables = frame(spark, PROGRAMS, rows), frame(
        spark, GENRES, [*GENRE_ROWS, {"genre_id": "chess"}]
    )
    predictions_df = propose_genres(*tables, NOW, SETTINGS)
    assert values(predictions_df, "program_id", "predicted_genre_id") == [
        (3, "chess"),
        (4, NEWS),
    ]


def test_duration_predictions_beat_median_baseline_on_holdout(spark, sample):
    predictions = models.missing_duration_predict(spark, sample).toPandas()
    labels = predictions.known_seconds
    assert (labels - predictions.predicted_seconds).abs().mean() <= 0.5 * (
        labels - labels.median()
    ).abs().mean()
    assert (predictions.predicted_seconds > 0).all()


def test_durations_fall_back_from_code_to_title_to_genre_to_global_median(spark):
    def make_row(
        broadcast_id: str,
        day: int,
        seconds: int | None,
        code: str,
        title: str,
        genre: str,
    ) -> dict:
        return make_feed_row(
            broadcast_id,
            at("10:00", day),
            seconds,
            program_id=code,
            title_en=title,
            genre_id=genre,
        )

    train_rows = [
        make_row("p1", -1, 100, "A", "One", "g"),
        make_row("p2", -1, 300, "B", "One", "g"),
    ]
    train_rows += [
        make_row("p3", -1, 700, "0", "Two", "g"),
        make_row("p4", -1, 900, "D", "Three", "h"),
    ]
    test_rows = [
        make_row("code", 0, 9999, "a", "Two", "h"),
        make_row("title", -1, None, "0", "ONE", "h"),
    ]
    test_rows += [
        make_row("genre", -1, -60, "X", "New", "g"),
        make_row("nothing", 1, 5, "X", "New", "x"),
    ]

    predictions_df = propose_durations(
        frame(spark, STAGING, train_rows + test_rows), SETTINGS.today, SETTINGS
    )
    predictions = dict(values(predictions_df, "broadcast_id", "predicted_seconds"))
    assert predictions == {"code": 100, "title": 200, "genre": 300, "nothing": 500}
    untrained_df = propose_durations(
        frame(spark, STAGING, test_rows), SETTINGS.today, SETTINGS
    )
    assert values(untrained_df, "predicted_seconds") == [None] * 4


def test_airings_are_not_shuffled_once_per_fallback_level(spark, large_data_plans):
    rows = [
        make_feed_row("past", at("10:00", -1), 600),
        *(make_feed_row(f"B{i}") for i in range(500)),
    ]
    with shuffling_less_than(spark, 3 * len(rows), "Records"):
        predictions_df = propose_durations(
            frame(spark, STAGING, rows), SETTINGS.today, SETTINGS
        )
        assert values(predictions_df, "predicted_seconds") == [600] * 500


def test_delivery_risk_meets_holdout_auc_threshold(spark, sample):
    predictions = models.ack_failure_predict(spark, sample).toPandas()
    unprocessed_risks, processed_risks = (
        predictions.risk[predictions.unprocessed == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(unprocessed_risks[:, None] - processed_risks).mean() + 1) / 2 >= 0.7
    assert predictions.risk.between(0, 1).all()


@pytest.mark.parametrize("learn_before", [at("00:00"), at("00:00", -20)])
def test_future_acks_do_not_leak_into_delivery_risk(spark, learn_before):
    history_rows = [
        make_trace_row(day, at("10:00", -day), "PF"[day in (2, 3, 7)])
        for day in range(1, 10)
    ]

    def predict_risks(ack: str | None) -> list[float]:
        trace_df = frame(
            spark,
            TRACE,
            [
                *history_rows,
                make_trace_row(20, NOW, ack),
                make_trace_row(21, NOW, ack, event_count=-4),
            ],
        )
        return values(
            predict_delivery_risk(trace_df, learn_before).where("trace_id >= 20"),
            "risk",
        )

    assert predict_risks("P") == pytest.approx(predict_risks(None))


def test_predicts_delivery_risk_after_session_has_observed_a_metric(spark):
    materialize_with_totals(spark.range(1), rows="count(*)")
    trace_rows = [
        make_trace_row(day, at("10:00", -day), "PF"[day % 2]) for day in range(6)
    ]
    (risk,) = values(
        predict_delivery_risk(frame(spark, TRACE, trace_rows), at("00:00")), "risk"
    )
    assert 0 < risk < 1


def test_clusters_are_compact_and_channels_are_assigned_to_nearest_centroid(
    spark, sample
):
    clusters = (
        models.channel_profile_clusters(spark, sample)
        .toPandas()
        .set_index("channel_id")
        .cluster
    )
    airings_df = filter_timed(open_snapshot(spark, sample).read(EXPORT))
    airtime_df = airings_df.selectExpr("channel_id", "genre_id", f"{AIR_SECONDS} AS s")
    seconds = airtime_df.toPandas().pivot_table(
        "s", "channel_id", "genre_id", "sum", fill_value=0
    )
    profiles = seconds.div(seconds.sum(axis=1), axis=0)

    assigned_sq_dist = (
        (profiles - profiles.groupby(clusters).transform("mean")) ** 2
    ).sum(axis=1)
    centroids = profiles.groupby(clusters).mean().to_numpy()
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert clusters.between(0, 7).all()
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_dist.sum() <= 0.7 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


def test_equal_profiles_share_a_cluster_even_with_few_channels(spark):
    rows = [
        make_airing_row("a"),
        make_airing_row("b", seconds=60, channel_id=2),
        make_airing_row("c", channel_id=3, genre_id="it's other"),
    ]
    clusters = dict(
        values(cluster_channels(frame(spark, EXPORT, rows)), "channel_id", "cluster")
    )
    assert clusters[1] == clusters[2] != clusters[3]
    assert values(cluster_channels(frame(spark, EXPORT, rows[:1])), "cluster") == [0]
    assert cluster_channels(
        frame(spark, EXPORT, [make_airing_row("untimed", seconds=None)])
    ).isEmpty()


def test_disjoint_profiles_get_separate_clusters_with_300_genres(spark):
    rows = [make_airing_row(f"long {i}", genre_id=f"g{i}") for i in range(296)]
    rows += [
        make_airing_row(f"short {n}", seconds=60, channel_id=n, genre_id=f"rare{n}")
        for n in range(2, 6)
    ]
    assert (
        len(set(values(cluster_channels(frame(spark, EXPORT, rows)), "cluster"))) == 5
    )


def find_best_matches_brute_force(programs_df, export_df) -> list[tuple]:
    rows = build_program_profiles(programs_df, export_df, SETTINGS).collect()
    work_by_program = {row.program_id: row.work for row in rows}
    profiles = {row.program_id: dict(zip(row.traits, row.weights)) for row in rows}
    next_airing_by_work = {}
    for start, program_id in values(
        filter_upcoming(export_df, SETTINGS), "unix_start_time", "program_id"
    ):
        if program_id in work_by_program:
            next_airing_by_work.setdefault(
                work_by_program[program_id], (start, program_id)
            )

    expected = []
    for program_id, profile in profiles.items():
        candidates = (
            (start, candidate_id)
            for work, (start, candidate_id) in next_airing_by_work.items()
            if work != work_by_program[program_id]
        )
        scored = [
            (-cosine_similarity(profile, profiles[candidate_id]), start, candidate_id)
            for start, candidate_id in candidates
        ]
        top_ids = [
            candidate_id for score, _, candidate_id in sorted(scored)[:5] if score
        ]
        expected += [
            (program_id, rank, candidate_id)
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return sorted(expected)


def cosine_similarity(left: dict, right: dict) -> float:
    return round(
        sum(left[feature] * right[feature] for feature in left.keys() & right.keys()), 9
    )


def test_single_bucket_recommendations_match_brute_force(spark, awkward_snapshot):
    programs_df, export_df = map(
        open_snapshot(spark, awkward_snapshot).read, (PROGRAMS, EXPORT)
    )
    actual = values(
        recommend_related_programs(programs_df, export_df, SETTINGS),
        "program_id",
        "place",
        "related_id",
    )
    assert actual == find_best_matches_brute_force(programs_df, export_df)


@pytest.mark.parametrize("shelf_works", [20, 3])
def test_recommendation_recall_is_at_least_90_percent_across_bucket_sizes(
    spark, sample, shelf_works
):
    programs_df, export_df = map(open_snapshot(spark, sample).read, (PROGRAMS, EXPORT))
    actual = values(
        recommend_related_programs(
            programs_df, export_df, SETTINGS, shelf_works=shelf_works
        ),
        "program_id",
        "related_id",
    )
    expected = {
        (program_id, related_id)
        for program_id, _, related_id in find_best_matches_brute_force(
            programs_df, export_df
        )
    }
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_bucket_with_many_sparse_features_is_scored_exactly_within_memory_limit():
    rng, size = np.random.default_rng(1), 2000
    features = [
        [*rng.choice(30, 5, False), *30 + rng.choice(20_000, 20, False)]
        for _ in range(size)
    ]
    weights = rng.random((size, 25)).tolist()
    id_columns = dict.fromkeys(("program_id", "work", "next_start"), [*range(size)] * 2)
    bucket = pa.table(
        id_columns
        | {
            "traits": features * 2,
            "weights": weights * 2,
            "on_offer": [False] * size + [True] * size,
        }
    )
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = (
            _top_candidates(bucket, 5),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 << 20

    profiles = [dict(zip(*profile)) for profile in zip(features, weights)]
    for program_id in (0, 63, 64, size - 1):
        scored = sorted(
            (
                -cosine_similarity(profiles[program_id], profiles[candidate_id]),
                candidate_id,
            )
            for candidate_id in range(size)
            if candidate_id != program_id
        )
        related_ids = actual["related_id"].to_numpy()[
            actual["program_id"].to_numpy() == program_id
        ]
        assert related_ids.tolist() == [candidate_id for _, candidate_id in scored[:5]]


def test_recommendations_use_vietnamese_terms_and_third_cast_member(spark):
    def make_row(program_id: int, **text_fields: str) -> dict:
        return make_program_row(
            program_id,
            title_en=f"t{program_id}",
            title_vi=f"v{program_id}",
            genre_id=SETTINGS.default_genre,
            **text_fields,
        )

    rows = [
        make_row(1, subtitle_vi="chợ nổi"),
        make_row(2, summary_vi="chợ quê"),
        make_row(3, cast_list="An, Binh"),
    ]
    rows += [
        make_row(4, cast_list="An, Binh, Chi"),
        make_row(5, cast_list="An, Binh, Chi"),
    ]
    export_df = frame(
        spark,
        EXPORT,
        [
            make_airing_row(str(program_id), program_id=program_id)
            for program_id in (2, 3, 4)
        ],
    )
    actual_df = recommend_related_programs(
        frame(spark, PROGRAMS, rows), export_df, SETTINGS
    ).where("program_id IN (1, 5)")
    assert values(actual_df, "program_id", "place", "related_id") == [
        (1, 1, 2),
        (5, 1, 4),
        (5, 2, 3),
    ]
    assert values(actual_df.where("program_id = 1"), "shared_traits") == ["chợ"]


def test_recommendations_recover_genre_family_when_genre_is_masked(spark, sample):
    programs_df, export_df = map(open_snapshot(spark, sample).read, (PROGRAMS, EXPORT))
    genre_families = dict(values(programs_df, "program_id", "left(genre_id, 3)"))
    masked_df = programs_df.selectExpr(
        "* EXCEPT (genre_id)", f"'{SETTINGS.default_genre}' AS genre_id"
    )
    pairs = values(
        recommend_related_programs(masked_df, export_df, SETTINGS),
        "program_id",
        "related_id",
    )
    random_baseline = np.mean(
        [a == b for a in genre_families.values() for b in genre_families.values()]
    )
    assert (
        np.mean([genre_families[a] == genre_families[b] for a, b in pairs])
        >= 2 * random_baseline
    )
