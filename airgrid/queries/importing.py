"""Queries that run the import end to end or one step at a time."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs, literal
from airgrid.operators.joins import lookup
from airgrid.operators.repair import repair
from airgrid.operators.routing import FEEDS, get_import_backlog, limit_by_earliest_start
from airgrid.operators.versions import get_latest_versions
from airgrid.plans import importing
from airgrid.plans.lookups import locate_airings
from airgrid.plans.runs import RunStopped
from airgrid.queries.snapshot import open_snapshot
from airgrid.reports.consistency import find_import_inconsistencies
from airgrid.reports.feed import count_repairs
from airgrid.sources.scratch import materialize
from airgrid.sources.tables import (
    BROADCASTS,
    CHANNELS,
    EXPORT,
    GENRES,
    PROGRAMS,
    SERVICES,
    STAGING,
)


def _import_feeds(
    spark: SparkSession, data_dir: str, *feeds: str, limit: int | None = None
) -> DataFrame:
    guide = open_snapshot(spark, data_dir)
    importing.run_import(guide, feeds, limit)
    imported_df = guide.read(importing.IMPORT_LEDGER).select(
        "broadcast_id", "program_code"
    )
    written_df = guide.read(EXPORT, f"date_inserted = {literal(guide.settings.now)}")
    return written_df.join(imported_df, "broadcast_id").selectExpr(
        "broadcast_id",
        "channel_id",
        "guide_day AS broadcast_date",
        "unix_start_time",
        "duration",
        "genre_id",
        "program_code",
        "program_id",
        "title_en",
        "title_vi",
        "from_source",
        "change_type",
        "change_type_ex",
    )


def import_inhouse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the in-house feed and return the export rows written."""
    return _import_feeds(spark, data_dir, "inhouse")


def import_national_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the national channels' feed and return the export rows written."""
    return _import_feeds(spark, data_dir, "national")


def import_third_party_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the third-party feed and return the export rows written."""
    return _import_feeds(spark, data_dir, "third_party")


def import_limited_batch(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Import up to ``limit`` rows per feed, earliest start first, and return the export rows written."""
    return _import_feeds(spark, data_dir, *FEEDS, limit=limit)


def import_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all feeds and return the full export table."""
    guide = open_snapshot(spark, data_dir)
    importing.run_import(guide)
    return guide.read(EXPORT).selectExpr(*EXPORT.columns)


def import_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_before: str = "refresh export"
) -> DataFrame:
    """Stop an import between two writes, restart it and return the final state of each ready airing across tables."""
    guide = open_snapshot(spark, data_dir)
    existing_ids_df = guide.read(PROGRAMS).select("program_id")
    with suppress(RunStopped):
        importing.run_import(guide.stopping_before(stop_before))
    importing.run_import(guide)

    ledger_df = PROGRAMS.with_derived(guide.read(importing.IMPORT_LEDGER))
    programs_df = guide.read(PROGRAMS)
    airings_df = ledger_df.select("broadcast_id", "code_key").distinct()
    added_counts_df = (
        programs_df.join(existing_ids_df, "program_id", "left_anti")
        .groupBy("code_key")
        .agg(*exprs("count(*) AS added"))
    )
    broadcast_stats_df = (
        guide.read(BROADCASTS)
        .groupBy("broadcast_id")
        .agg(
            *exprs(
                "count(*) AS broadcast_rows",
                "max(struct(program_id, user_created)) AS stored",
            )
        )
    )
    export_stats_df = (
        guide.read(EXPORT)
        .groupBy("broadcast_id")
        .agg(
            *exprs(
                "count(*) AS export_rows",
                "max(program_id) AS program_id",
                "max(struct(channel_id, change_type_ex)) AS exported",
            )
        )
    )
    for df in (
        broadcast_stats_df,
        export_stats_df,
        get_latest_versions(guide.read(STAGING)).select("broadcast_id", "status"),
    ):
        airings_df = airings_df.join(df, "broadcast_id", "left")
    catalogue_keys_df = programs_df.selectExpr(
        "program_id", "code_key AS catalogue_key"
    )
    return lookup(
        lookup(airings_df, catalogue_keys_df, "program_id"), added_counts_df, "code_key"
    ).selectExpr(
        "broadcast_id",
        "coalesce(broadcast_rows, 0) AS broadcast_rows",
        "coalesce(export_rows, 0) AS export_rows",
        "status",
        "(stored.program_id = program_id AND catalogue_key = code_key) IS TRUE AS linked",
        "coalesce(added, 0) AS programs_added",
        "exported.channel_id",
        "exported.change_type_ex",
        "stored.user_created",
    )


def broadcast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ready rows into the airing table and return it with each row's outcome."""
    guide = open_snapshot(spark, data_dir)
    existing_df = guide.read(BROADCASTS).selectExpr(
        "broadcast_id", "true AS was_stored"
    )
    batch_df = importing.select_batch(guide, guide.read(STAGING)).rows
    linked_batch = importing.LinkedBatch(guide, batch_df)
    linked_batch.draft_programs().publish()
    importing.draft_broadcasts(
        locate_airings(guide.warehouse, batch_df), batch_df, linked_batch.linked
    ).publish()
    outcomes_df = batch_df.join(existing_df, "broadcast_id", "left").selectExpr(
        "broadcast_id", "if(was_stored, 'updated', 'inserted') AS outcome"
    )
    merged_df = (
        guide.read(BROADCASTS)
        .selectExpr(*BROADCASTS.columns)
        .join(outcomes_df, "broadcast_id", "left")
    )
    return merged_df.selectExpr(
        "broadcast_id",
        "coalesce(outcome, 'kept') AS outcome",
        "* EXCEPT (broadcast_id, outcome)",
    )


def program_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ready rows into the catalogue and return it, with a null ``stored_id`` for new programmes."""
    guide = open_snapshot(spark, data_dir)
    existing_df = guide.read(PROGRAMS).selectExpr(
        "program_id", "program_id AS stored_id"
    )
    importing.LinkedBatch(
        guide, importing.select_batch(guide, guide.read(STAGING)).rows
    ).draft_programs().publish()
    merged_df = (
        guide.read(PROGRAMS)
        .selectExpr(*PROGRAMS.columns)
        .join(existing_df, "program_id", "left")
    )
    return merged_df.selectExpr(
        "stored_id", "program_code", "* EXCEPT (stored_id, program_code)"
    )


def staging_mark_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the ready airings as imported in staging and return all staging rows."""
    guide = open_snapshot(spark, data_dir)
    staging_files = guide.warehouse.open(STAGING)
    importing.draft_marked_staging(
        staging_files, importing.select_batch(guide, staging_files.rows).rows
    ).publish()
    return guide.read(STAGING).select(
        "broadcast_id",
        "file_id",
        "status",
        "channel_id",
        "genre_id",
        "program_id",
        "change_type",
    )


def import_next_batch(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Preview the next import batch of up to ``limit`` rows per feed, with each feed's total count of ready rows."""
    guide = open_snapshot(spark, data_dir)
    backlog_df = get_import_backlog(guide.read(STAGING), guide.settings)
    ready_df = materialize(
        backlog_df.where("state = 'ready'").select("feed", "start_day", "broadcast_id")
    )
    return (
        limit_by_earliest_start(ready_df, limit)
        .join(ready_df.groupBy("feed").count(), "feed")
        .selectExpr(
            "feed",
            "CAST(position AS INT) AS position",
            "broadcast_id",
            "start_day AS start_date",
            "count AS waiting",
        )
    )


def import_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an import would select, repair and suppress for each feed."""
    guide = open_snapshot(spark, data_dir)
    ready_df = get_import_backlog(guide.read(STAGING), guide.settings).where(
        "state = 'ready'"
    )
    return count_repairs(
        repair(
            ready_df,
            guide.read(SERVICES),
            guide.read(CHANNELS),
            guide.read(GENRES),
            guide.settings,
        )
    )


def import_replay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the imported tables from the feed alone and return each airing's imports and final export row."""
    guide = open_snapshot(spark, data_dir, without=(PROGRAMS, BROADCASTS, EXPORT))
    imports_df = importing.rebuild_from_feed(guide)
    export_df = guide.read(EXPORT).select(
        "broadcast_id", "channel_id", "genre_id", "unix_start_time", "change_type_ex"
    )
    return imports_df.join(export_df, "broadcast_id")


def reconcile_import_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies left by incomplete imports."""
    guide = open_snapshot(spark, data_dir)
    return find_import_inconsistencies(
        *map(guide.read, (STAGING, BROADCASTS, EXPORT, PROGRAMS, CHANNELS)),
        guide.settings,
    )
