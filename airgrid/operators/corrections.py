"""Corrections to previously imported airings: repairs, recalls and channel assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs, literal, struct_of
from airgrid.functions.text import match_key
from airgrid.operators.joins import with_match_flag, lookup
from airgrid.operators.repair import (
    IS_CHANNEL_MISSING,
    resolve_channels,
    apply_withdrawal_rules,
)
from airgrid.operators.validation import IS_VALID
from airgrid.operators.versions import (
    VERSION_TIMESTAMP,
    get_latest_versions,
    parse_feed_rows,
)
from airgrid.settings import Settings


def latest_imported_versions(staging: DataFrame, settings: Settings) -> DataFrame:
    """Parse and return the latest valid imported version of each airing (its *original*)."""
    return parse_feed_rows(
        get_latest_versions(staging.where(f"status = '1' AND {IS_VALID}")), settings
    ).drop("is_valid")


def filter_exportable(
    df: DataFrame, export: DataFrame, settings: Settings
) -> DataFrame:
    """Keep rows whose airing is in ``export`` or within its retention period, so repairs never restore expired days."""
    within_retention = (
        f"guide_day >= {literal(settings.days_ago(settings.export_keep_days))}"
    )
    return with_match_flag(df, export, "broadcast_id", "is_exported").where(
        f"is_exported OR {within_retention}"
    )


def recall_outcomes(versions: DataFrame) -> DataFrame:
    """Compute each airing's recall outcome from all of its staged rows, which must have an ``is_recalled`` flag.

    An airing is 'unaffected' unless its latest imported version is recalled. In that case it is 'restored' from the
    latest remaining valid imported version, identified by ``file_id``, or 'withdrawn' if there is none.
    """
    imported = f"if(status = '1', struct({VERSION_TIMESTAMP} AS stamp, file_id, is_recalled), NULL) AS imported"
    outcome = """CASE WHEN last_imported.is_recalled IS NOT TRUE THEN 'unaffected'
                      WHEN original IS NOT NULL THEN 'restored'
                      ELSE 'withdrawn' END"""
    return (
        versions.selectExpr(
            "broadcast_id", "is_recalled", imported, f"{IS_VALID} AS is_valid"
        )
        .groupBy("broadcast_id")
        .agg(
            *exprs(
                "count_if(is_recalled) AS rows_removed",
                "max(imported) AS last_imported",
                "max(imported) FILTER (WHERE is_valid AND NOT is_recalled) AS original",
            )
        )
        .selectExpr(
            "broadcast_id", "rows_removed", f"{outcome} AS outcome", "original.file_id"
        )
        .withColumn("file_id", F.expr("if(outcome = 'restored', file_id, NULL)"))
    )


def assign_channels(staging: DataFrame, channel_names: DataFrame) -> DataFrame:
    """Fill in missing channel ids by looking up ``name_key`` in ``channel_names``, and add an ``is_assigned`` flag.

    If a name maps to several channels, the lowest ``channel_id`` is used.
    """
    channel_lookup = channel_names.groupBy("name_key").agg(
        *exprs("min(channel_id) AS assigned")
    )
    keyed = staging.selectExpr(
        "*", f"if({IS_CHANNEL_MISSING}, {match_key('channel_name')}, NULL) AS name_key"
    )
    # Rows that already have a channel bypass the join; their null join keys would all land in one partition.
    joined = lookup(keyed.where(IS_CHANNEL_MISSING), channel_lookup, "name_key")
    updates = {
        "is_assigned": F.expr("assigned IS NOT NULL"),
        "channel_id": F.coalesce("assigned", "channel_id"),
    }
    combined = keyed.where(f"NOT {IS_CHANNEL_MISSING}").unionByName(
        joined, allowMissingColumns=True
    )
    return combined.withColumns(updates).drop("name_key", "assigned")


def channel_reassignments(
    assigned: DataFrame, services: DataFrame, channels: DataFrame, settings: Settings
) -> DataFrame:
    """Return the channel and change flags an import would set for airings whose original has ``is_assigned`` set."""
    resolved = resolve_channels(
        latest_imported_versions(assigned, settings).where("is_assigned"), services
    )
    reassignments = apply_withdrawal_rules(resolved, channels, settings)
    return reassignments.select(
        "broadcast_id", "channel_id", "change_type", "change_type_ex"
    )


def apply_updates(
    df: DataFrame, changes: DataFrame, condition: str = "true"
) -> DataFrame:
    """Update the rows of ``df`` that satisfy ``condition`` with the values of their matching row in ``changes``.

    ``changes`` must have one row per ``broadcast_id``. Columns that are not in ``df`` are ignored.
    """
    columns = [
        name
        for name in changes.columns
        if name != "broadcast_id" and name in df.columns
    ]
    joined = lookup(
        df,
        changes.selectExpr("broadcast_id", f"{struct_of(columns)} AS new"),
        "broadcast_id",
    )
    updates = {
        name: F.expr(f"if(new IS NOT NULL AND {condition}, new.{name}, {name})")
        for name in columns
    }
    return joined.withColumns(updates).drop("new")
