"""Predict a programme's genre from its text, credits and duration using multinomial naive Bayes.

The model is a table of term counts per genre and is applied with a join, so even the rarest terms are used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import match_key
from airgrid.learning.terms import text_terms
from airgrid.operators.joins import cross_join_values, lookup
from airgrid.operators.repair import apply_default_genre
from airgrid.settings import Settings
from airgrid.sources.scratch import materialize

_SMOOTHING = 0.2


def _feature_terms() -> str:
    """Build an array of text tokens, credited names and a log-scale duration bucket (two buckets per doubling)."""
    credits = match_key("concat_ws(',', director, cast_list)")
    return rf"""concat({text_terms()},
                       regexp_extract_all({credits}, r'[^,\s](?:[^,]*[^,\s])?', 0),
                       array(concat_ws(' ', 'lasts', round(2 * log2(duration)))))"""


def propose_genres(
    programs_df: DataFrame,
    genres_df: DataFrame,
    train_cutoff: datetime,
    settings: Settings,
) -> DataFrame:
    """Train on programmes with a non-default genre created before ``train_cutoff``, and predict the rest.

    ``known_genre_id`` holds the actual genre, if any, for model evaluation. Terms are deduplicated per programme
    because the text fields overlap. Ties are broken by the lowest genre id.
    """
    known_genre = f"nullif(genre_id, {literal(settings.default_genre)})"
    features_df = materialize(
        apply_default_genre(programs_df, genres_df, settings).selectExpr(
            "program_id",
            f"{known_genre} AS known_genre_id",
            f"({known_genre} IS NOT NULL AND date_created < {literal(train_cutoff)}) IS TRUE AS is_example",
            f"array_distinct({_feature_terms()}) AS terms",
        )
    )
    inference_df = features_df.where("NOT is_example")
    scores_df = _log_likelihoods(
        features_df.where("is_example").selectExpr(
            "known_genre_id AS genre_id", "terms"
        ),
        inference_df,
    )
    predictions_df = scores_df.groupBy("program_id").agg(
        *exprs(
            "min(struct(-score AS loss, genre_id)) AS best",
            "collect_list(score) AS scores",
        )
    )
    return inference_df.join(predictions_df, "program_id", "left").selectExpr(
        "program_id",
        "known_genre_id",
        "best.genre_id AS predicted_genre_id",
        "1 / aggregate(scores, 0D, (sum, score) -> sum + exp(score + best.loss)) AS confidence",
    )


def _log_likelihoods(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Score each programme per genre: a baseline treating all terms as unseen in it, plus a gain per seen term."""
    counts_df = materialize(
        train_df.selectExpr("genre_id", "explode(terms) AS term")
        .groupBy("genre_id", "term")
        .count()
    )
    vocabulary_df = counts_df.select("term").distinct()
    unseen_log_prob = f"ln({_SMOOTHING}D / (sum(count) + {_SMOOTHING * vocabulary_df.count()}D)) AS unseen"
    genre_stats_df = (
        counts_df.groupBy("genre_id")
        .agg(*exprs(unseen_log_prob))
        .join(train_df.groupBy("genre_id").count(), "genre_id")
    )

    terms_df = inference_df.selectExpr("program_id", "explode(terms) AS term")
    terms_by_program = lookup(
        terms_df, vocabulary_df.selectExpr("term", "1 AS known"), "term"
    ).groupBy("program_id")
    baselines_df = cross_join_values(
        terms_by_program.agg(*exprs("count(known) AS length")), genre_stats_df
    )
    gains_df = lookup(terms_df, counts_df, "term", "inner").selectExpr(
        "program_id", "genre_id", f"log1p(count / {_SMOOTHING}D)"
    )
    components_df = baselines_df.selectExpr(
        "program_id", "genre_id", "ln(count) + length * unseen AS score"
    ).union(gains_df)
    return components_df.groupBy("program_id", "genre_id").agg(
        *exprs("round(sum(score), 9) AS score")
    )
