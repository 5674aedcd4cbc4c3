"""Reports on the programme catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.functions.text import is_blank, match_key, tidy
from airgrid.functions.times import parse_local, seconds_between
from airgrid.operators.airings import filter_upcoming
from airgrid.operators.catalogue import count_airings, program_credits
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import (
    build_skew_condition,
    lag_value,
    with_window_columns,
)
from airgrid.settings import Settings

_TRANSLATED_FIELDS = ("title", "subtitle", "short_summary", "summary")
_TRANSLATION_STATES = ("neither", "en_only", "vi_only", "copied", "translated")


def summarize_reruns(broadcasts: DataFrame, programs: DataFrame) -> DataFrame:
    """Return each programme's premiere, shortest same-channel repeat interval and number of unflagged reruns."""
    channel_starts = (
        broadcasts.where("change_type = 'C' AND channel_id <> 0")
        .groupBy(
            "program_id",
            "channel_id",
            *exprs(f"{parse_local('start_date', 'start_time')} AS start"),
        )
        .agg(
            *exprs(
                "count(*) AS airings",
                "min(broadcast_id) AS first_id",
                "count_if(is_rebroadcast IS DISTINCT FROM 'Y') AS unflagged",
            )
        )
        .where("start IS NOT NULL")
    )
    keys = ["program_id", "channel_id"]
    program_starts = (
        with_window_columns(
            channel_starts,
            keys,
            ["start"],
            build_skew_condition(broadcasts, keys),
            last_start=lag_value("start"),
        )
        .groupBy("program_id", "start")
        .agg(
            *exprs(
                "sum(airings) AS airings",
                "min(first_id) AS first_id",
                "sum(unflagged) AS unflagged",
                "count_if(last_start IS NULL) AS new_channels",
                f"min(if(airings > 1, 0, {seconds_between('last_start', 'start')})) AS pause",
            )
        )
    )
    totals = program_starts.groupBy("program_id").agg(
        *exprs(
            "sum(airings) AS airing_count",
            "sum(new_channels) AS channel_count",
            "min(struct(start, first_id, unflagged)) AS premiere",
            "min(pause) AS shortest_repeat",
            "sum(unflagged) AS unflagged",
        )
    )
    return totals.join(programs, "program_id").selectExpr(
        "program_id",
        "title_en",
        "airing_count",
        "channel_count",
        "premiere.first_id AS premiere_id",
        "premiere.start AS premiere_start",
        "shortest_repeat",
        "unflagged - premiere.unflagged AS unflagged_count",
    )


def count_missing_translations(
    programs: DataFrame, export: DataFrame, settings: Settings
) -> DataFrame:
    """Count programmes by translation state, and the upcoming airings affected, per source and text field."""
    stack_args = ", ".join(
        f"'{field}', {field}_en, {field}_vi" for field in _TRANSLATED_FIELDS
    )
    state_expr = f"""CASE WHEN {is_blank('en')} THEN if({is_blank('vi')}, 'neither', 'vi_only')
                     WHEN {is_blank('vi')} THEN 'en_only'
                     WHEN {match_key(tidy('en'))} = {match_key(tidy('vi'))} THEN 'copied'
                     ELSE 'translated' END"""
    affected_expr = "sum(if(state IN ('neither', 'translated'), 0, coalesce(airings, 0))) AS airings_affected"
    return (
        programs.join(
            count_airings(filter_upcoming(export, settings), "airings"),
            "program_id",
            "left",
        )
        .selectExpr(
            "user_created",
            "airings",
            f"stack({len(_TRANSLATED_FIELDS)}, {stack_args}) AS (text_field, en, vi)",
        )
        .selectExpr("*", f"{state_expr} AS state")
        .groupBy("user_created", "text_field")
        .agg(
            *exprs(
                *(
                    f"count_if(state = '{name}') AS {name}_count"
                    for name in _TRANSLATION_STATES
                ),
                affected_expr,
            )
        )
    )


def build_credits_index(
    programs: DataFrame, export: DataFrame, settings: Settings
) -> DataFrame:
    """Return the programme count, upcoming airing count and next airing for each director and cast member."""
    upcoming_airings = (
        filter_upcoming(export, settings)
        .groupBy("program_id")
        .agg(
            *exprs(
                "count(*) AS airings",
                "min(struct(unix_start_time, broadcast_id)) AS next",
            )
        )
    )
    return (
        lookup(program_credits(programs), upcoming_airings, "program_id")
        .groupBy("person", "credit")
        .agg(
            *exprs(
                "count(*) AS program_count",
                "coalesce(sum(airings), 0) AS airing_count",
                "min(next).broadcast_id AS next_id",
                "min(next).unix_start_time AS next_start",
            )
        )
    )
