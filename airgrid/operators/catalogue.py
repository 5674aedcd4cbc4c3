"""Credit extraction and duplicate detection for the programme catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.functions.text import is_blank, match_key, tidy
from airgrid.operators.components import connected_components
from airgrid.operators.edit_distance import fuzzy_self_join
from airgrid.operators.joins import lookup, with_group_aggregates
from airgrid.sources.scratch import materialize


def duplicate_codes(programs: DataFrame) -> DataFrame:
    """Return programmes whose code also exists under a lower id, with the lowest id as ``survivor_id``."""
    codes = programs.select("program_id", "program_code", "code_key")
    grouped = with_group_aggregates(
        codes, ["code_key"], "min(program_id) AS survivor_id"
    )
    return grouped.where("program_id <> survivor_id").drop("code_key")


def remap_duplicate_ids(airings: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each duplicate programme's id in ``airings`` with its ``survivor_id``."""
    joined = lookup(
        airings, duplicates.select("program_id", "survivor_id"), "program_id"
    )
    return joined.withColumn(
        "program_id", F.expr("coalesce(survivor_id, program_id)")
    ).drop("survivor_id")


def count_airings(airings: DataFrame, output_col: str) -> DataFrame:
    """Count rows per ``program_id``."""
    return airings.groupBy("program_id").agg(*exprs(f"count(*) AS {output_col}"))


def program_credits(programs: DataFrame) -> DataFrame:
    """Return one row per programme, ``credit`` ('director' or 'cast') and ``person`` (normalized to a match key)."""
    names = f"filter(split(names, ','), piece -> NOT {is_blank('piece')})"
    person_keys = (
        f"array_distinct(transform({names}, piece -> {match_key(tidy('piece'))}))"
    )
    stacked = programs.selectExpr(
        "program_id",
        "stack(2, 'director', director, 'cast', cast_list) AS (credit, names)",
    )
    return stacked.selectExpr(
        "program_id", "credit", f"explode({person_keys}) AS person"
    )


def cluster_duplicate_programs(programs: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Cluster programmes that are transitively linked by a shared code, or by a shared title within a genre."""
    unpivot_expr = "stack(3, 'code', '', program_code, 'en', genre_id, title_en, 'vi', genre_id, title_vi)"
    keys = (
        programs.selectExpr("program_id", f"{unpivot_expr} AS (kind, genre, text)")
        .selectExpr(
            "program_id AS node", "kind", "genre", f"{match_key('text')} AS text"
        )
        .where(f"NOT {is_blank('text')}")
    )
    # Linking each programme to the lowest id with the same key gives the same components as linking every pair.
    edges = with_group_aggregates(keys, ["kind", "genre", "text"], "min(node) AS other")
    components = connected_components(edges).withColumnRenamed("node", "program_id")
    members = (
        programs.select("program_id")
        .join(components, "program_id", "left")
        .join(count_airings(broadcasts, "airings"), "program_id", "left")
        .selectExpr(
            "program_id",
            "coalesce(component, program_id) AS component",
            "coalesce(airings, 0) AS airings",
        )
    )
    cluster_aggs = (
        "min(program_id) AS cluster_id",
        "count(*) AS cluster_size",
        "sum(airings) AS cluster_airings",
    )
    return with_group_aggregates(
        materialize(members), ["component"], *cluster_aggs
    ).drop("component", "airings")


def find_misspelt_titles(
    programs: DataFrame, min_length: int = 8, max_distance: int = 2
) -> DataFrame:
    """Return pairs of same-genre English titles within ``max_distance`` edits, with a programme id for each title."""
    titles = materialize(
        programs.selectExpr(
            "genre_id AS scope", f"{match_key('title_en')} AS text", "program_id"
        )
        .where(f"length(text) >= {min_length}")
        .groupBy("scope", "text")
        .agg(*exprs("min(program_id) AS program_id"))
    )
    others = titles.selectExpr("scope", "text AS other", "program_id AS program_b")
    pairs = lookup(
        lookup(fuzzy_self_join(titles, max_distance), titles, ["scope", "text"]),
        others,
        ["scope", "other"],
    )
    return pairs.selectExpr(
        "scope AS genre_id",
        "text AS title_a",
        "other AS title_b",
        "distance",
        "program_id AS program_a",
        "program_b",
    )
