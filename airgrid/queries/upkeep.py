"""Maintenance queries: store migration, data corrections and archival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs, literal
from airgrid.functions.times import parse_local
from airgrid.operators.joins import with_match_flag, lookup
from airgrid.operators.versions import VERSION_TIMESTAMP
from airgrid.plans import corrections, retention
from airgrid.plans.archive import archive_airings
from airgrid.plans.context import Guide
from airgrid.plans.importing import run_import
from airgrid.plans.store import migrate, record_tables
from airgrid.queries.snapshot import open_snapshot
from airgrid.reports.feed import suggest_channel_matches
from airgrid.sources.scratch import new_scratch_path
from airgrid.sources.tables import (
    BROADCASTS,
    EXPORT,
    JOB_LOG,
    PROGRAMS,
    SERVICES,
    STAGING,
    Table,
)
from airgrid.sources.warehouse import Warehouse

_START_LOCAL = f"{parse_local('start_date', 'start_time')} AS start_local"


def migrate_guide_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the guide to a new store, run import and retention, and summarize each airing from the raw Parquet."""
    guide = open_snapshot(spark, data_dir, with_log=True)
    tables = (STAGING, BROADCASTS, PROGRAMS, EXPORT, JOB_LOG)
    migrate(guide, tables)
    run_import(guide)
    retention.apply_retention(guide)
    table_paths = record_tables(guide, tables)

    def read_parquet(table: Table, columns: str) -> DataFrame:
        return spark.read.schema(columns).parquet(table_paths[table.name])

    combined = _union_by_name(
        read_parquet(STAGING, "broadcast_id string, status string").selectExpr(
            "broadcast_id", "struct(status) AS staged"
        ),
        read_parquet(
            BROADCASTS, "broadcast_id string, program_id bigint, guide_day date"
        ).selectExpr("broadcast_id", "struct(guide_day, program_id) AS stored"),
        read_parquet(
            EXPORT, "broadcast_id string, change_type_ex string, guide_day date"
        ).selectExpr("broadcast_id", "struct(guide_day, change_type_ex) AS exported"),
    )
    airings = combined.groupBy("broadcast_id").agg(
        *exprs(
            "count(staged) AS staging_rows",
            "count_if(staged.status = '0') AS waiting_rows",
            "count(stored) AS broadcast_rows",
            "count(exported) AS export_rows",
            "max(stored.guide_day) AS broadcast_day",
            "max(exported.guide_day) AS export_day",
            "max(exported.change_type_ex) AS change_type_ex",
            "max(stored.program_id) AS program_id",
        )
    )
    titles = read_parquet(PROGRAMS, "program_id bigint, title_en string").selectExpr(
        "program_id", "title_en AS program_title"
    )
    return lookup(airings, titles, "program_id").drop("program_id")


def repair_import_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair inconsistencies left by partial imports and return the resulting state of each affected airing."""
    guide = open_snapshot(spark, data_dir)
    affected_airings = corrections.repair_tables(guide).drop("problems")
    with_broadcasts = _join_broadcasts(
        guide,
        affected_airings,
        "channel_id",
        "program_id",
        "user_created",
        _START_LOCAL,
    )
    with_codes = lookup(
        with_broadcasts,
        guide.read(PROGRAMS).select("program_id", "code_key"),
        "program_id",
    )
    return _join_export(guide, with_codes, "unix_start_time")


def recall_supplier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back third-party files dated yesterday or today and return the resulting state of each affected airing."""
    guide = open_snapshot(spark, data_dir)
    source = guide.settings.third_party_source
    yesterday = guide.settings.days_ago(1)
    today = guide.settings.today
    is_recent = (
        f"date({VERSION_TIMESTAMP}) BETWEEN {literal(yesterday)} AND {literal(today)}"
    )
    outcomes = corrections.recall_files(
        guide, guide.read(STAGING, f"from_source = {literal(source)} AND {is_recent}")
    )
    with_broadcasts = _join_broadcasts(
        guide, outcomes, "channel_id", "change_type", _START_LOCAL
    )
    return _join_export(guide, with_broadcasts, "title_en", "unix_start_time")


def reassign_unresolved_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all suggested matches for misspelt channel names and return the resulting state of their airings."""
    guide = open_snapshot(spark, data_dir)
    outcomes = corrections.reassign_airings(
        guide, suggest_channel_matches(guide.read(STAGING), guide.read(SERVICES))
    )
    with_broadcasts = _join_broadcasts(guide, outcomes, "channel_id", "change_type")
    return _join_export(guide, with_broadcasts, "channel_id AS export_channel_id")


def archive_past_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive airings older than 30 days and count archived and retained airings per programme in the archive."""
    guide = open_snapshot(spark, data_dir)
    archive = Warehouse(spark, new_scratch_path(spark))
    archive_airings(guide, archive)

    programs = with_match_flag(
        archive.read(PROGRAMS), guide.read(PROGRAMS), "program_id", "is_catalogued"
    )
    combined = _union_by_name(
        archive.open(BROADCASTS).stored.selectExpr(
            "program_id", "guide_day", "true AS is_archived"
        ),
        guide.read(BROADCASTS).selectExpr("program_id", "false AS is_archived"),
        programs.select("program_id", "title_en", "is_catalogued"),
    )
    totals = combined.groupBy("program_id").agg(
        *exprs(
            "count_if(NOT is_catalogued) > 0 AS retired",
            "count_if(is_archived) AS archived_count",
            "count_if(NOT is_archived) AS kept_count",
            "min(guide_day) AS first_day",
            "max(guide_day) AS last_day",
            "max(title_en) AS title_en",
            "count(is_catalogued) AS copies",
        )
    )
    return totals.where("archived_count + copies > 0").drop("copies")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_broadcasts(guide: Guide, airings: DataFrame, *columns: str) -> DataFrame:
    return airings.join(
        guide.read(BROADCASTS).selectExpr("broadcast_id", *columns),
        "broadcast_id",
        "left",
    )


def _join_export(guide: Guide, airings: DataFrame, *columns: str) -> DataFrame:
    export_rows = guide.read(EXPORT).selectExpr(
        "broadcast_id", *columns, "change_type_ex", "date_inserted"
    )
    return airings.join(export_rows, "broadcast_id", "left")
