"""Consistency checks across the tables that an import keeps in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.times import parse_date
from airgrid.operators.joins import with_match_flag
from airgrid.operators.versions import get_latest_versions, epoch_columns
from airgrid.settings import Settings


def _build_mismatch_condition(column: str) -> str:
    return f"max(if(in_export, {column}, NULL)) IS DISTINCT FROM max(if(NOT in_export, {column}, NULL))"


_IN_BOTH_TABLES = "count(in_export) = 2"

# Each check is an aggregate condition over an airing's rows (up to three). The staging row is null except for its key.
_CONSISTENCY_CHECKS = {
    "not_in_broadcasts": "count_if(NOT in_export) = 0",
    "not_in_export": "bool_or(unexpired) AND count_if(in_export) = 0",
    "times_differ": f"{_IN_BOTH_TABLES} AND ({_build_mismatch_condition('unix_start_time')} OR {_build_mismatch_condition('unix_end_time')})",
    "program_differs": f"{_IN_BOTH_TABLES} AND {_build_mismatch_condition('program_id')}",
    "program_unknown": "NOT bool_and(program_listed)",
    "channel_unknown": "NOT bool_and(channel_listed)",
}


def find_import_inconsistencies(
    staging: DataFrame,
    broadcasts: DataFrame,
    export: DataFrame,
    programs: DataFrame,
    channels: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per airing and failed consistency check."""
    is_unexpired = f"{parse_date('broadcast_date')} >= {literal(settings.days_ago(settings.export_keep_days))}"
    key_columns = ("broadcast_id", "program_id", "channel_id")
    broadcast_rows = broadcasts.selectExpr(
        *key_columns,
        *epoch_columns(settings),
        "false AS in_export",
        f"{is_unexpired} AS unexpired",
    )
    export_rows = export.selectExpr(
        *key_columns, "unix_start_time", "unix_end_time", "true AS in_export"
    )
    imported_ids = (
        get_latest_versions(staging).where("status = '1'").select("broadcast_id")
    )

    combined = broadcast_rows.unionByName(export_rows, allowMissingColumns=True)
    combined = with_match_flag(combined, programs, "program_id", "program_listed")
    combined = with_match_flag(combined, channels, "channel_id", "channel_listed")
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in _CONSISTENCY_CHECKS.items()
    )
    return (
        combined.unionByName(imported_ids, allowMissingColumns=True)
        .groupBy("broadcast_id")
        .agg(*exprs(f"array({checks_sql}) AS problems"))
        .selectExpr("broadcast_id", "explode(problems) AS problem")
        .where("problem IS NOT NULL")
    )
