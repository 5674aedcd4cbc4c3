"""Accent-insensitive search of upcoming airings by English or Vietnamese title."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, is_in, literal
from airgrid.functions.text import words
from airgrid.operators.airings import filter_upcoming
from airgrid.settings import Settings


def build_title_postings(export: DataFrame, settings: Settings) -> DataFrame:
    """Build an inverted index with one posting per upcoming airing and distinct title word."""
    title_words = words("concat_ws(' ', title_en, title_vi)")
    return filter_upcoming(export, settings).selectExpr(
        f"explode(array_distinct({title_words})) AS word",
        "broadcast_id",
        "channel_id",
        "program_id",
        "unix_start_time",
    )


def build_vocabulary(postings: DataFrame) -> DataFrame:
    """Return the airing count, programme count and next airing for each indexed word."""
    return (
        postings.groupBy("word")
        .agg(
            *exprs(
                "count(*) AS airing_count",
                "count(DISTINCT program_id) AS program_count",
                "min(struct(unix_start_time AS next_start, broadcast_id AS next_id)) AS next",
            )
        )
        .select(
            "word", "airing_count", "program_count", "next.next_id", "next.next_start"
        )
    )


def search_titles(postings: DataFrame, query: str) -> DataFrame:
    """Return the airings whose titles contain every word in ``query``."""
    query_terms = set(
        postings.sparkSession.sql(f"SELECT {words(literal(query))}").first()[0]
    )
    matches = postings.where(is_in("word", sorted(query_terms)))
    match_counts = matches.groupBy(
        "broadcast_id", "channel_id", "program_id", "unix_start_time"
    ).count()
    return match_counts.where(f"count = {len(query_terms)}").drop("count")
