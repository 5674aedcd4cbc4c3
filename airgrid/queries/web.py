"""Queries that publish the website tables and diagnose missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup
from airgrid.operators.web import airing_sequence, web_airings
from airgrid.plans import web_export
from airgrid.plans.importing import run_import
from airgrid.plans.web_export import WEB_PROGRAMS, WEB_SCHEDULE
from airgrid.queries.snapshot import EXPORT_DAYS, open_snapshot
from airgrid.reports import web as reports
from airgrid.sources.tables import EXPORT, PROGRAMS, SERVICES, WEB_MAPPINGS, WEB_PAGES


def publish_web_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the web programme table."""
    guide = open_snapshot(spark, data_dir)
    web_export.publish_web(guide, schedule=False)
    return guide.read(WEB_PROGRAMS).drop(
        "guid", "is_deleted", "trailers", "episode", "is_featured", "is_rebroadcast"
    )


def publish_web_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full web export and return the schedule table."""
    guide = open_snapshot(spark, data_dir)
    web_export.publish_web(guide, EXPORT_DAYS)
    return guide.read(WEB_SCHEDULE).drop("is_deleted")


def publish_web_inhouse(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Run the web export for the in-house source only and return each page's showing count and time range."""
    guide = open_snapshot(spark, data_dir)
    web_export.publish_web(guide, days, guide.settings.inhouse_source)
    return (
        guide.read(WEB_SCHEDULE)
        .groupBy("site_id", "page_id")
        .agg(
            *exprs(
                "count(*) AS showing_count",
                "min(showing_time) AS first_showing",
                "max(showing_time) AS last_showing",
            )
        )
    )


def refresh_web_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all sites, import, refresh only the Vietnamese site, and return the schedule with programme names."""
    guide = open_snapshot(spark, data_dir)
    web_export.publish_web(guide, EXPORT_DAYS)
    run_import(guide)
    web_export.publish_web(guide, EXPORT_DAYS, site=guide.settings.vietnamese_site)
    program_names = guide.read(WEB_PROGRAMS).select("site_id", "epg_id", "name")
    return lookup(
        guide.read(WEB_SCHEDULE), program_names, ["site_id", "epg_id"]
    ).select(
        "site_id",
        "page_id",
        "service_type",
        "broadcast_id",
        "showing_time",
        "epg_id",
        "name",
        "epg_broadcast_id",
        "created_on",
        "updated_on",
    )


def publish_web_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both web tables as CSV and return each exported programme with its showing count and first showing."""
    guide = open_snapshot(spark, data_dir)
    web_export.publish_web(guide, EXPORT_DAYS)
    web_export.publish_web_csv(guide)
    showing_stats = (
        web_export.read_web_csv(guide, WEB_SCHEDULE)
        .groupBy("site_id", "epg_id")
        .agg(*exprs("count(*) AS showings", "min(showing_time) AS first_showing"))
    )
    return (
        web_export.read_web_csv(guide, WEB_PROGRAMS)
        .join(showing_stats, ["site_id", "epg_id"], "left")
        .selectExpr(
            "site_id",
            "epg_id",
            "name",
            "description",
            "short_description",
            "cast_list",
            "image_url",
            "updated_on",
            "coalesce(showings, 0) AS schedule_rows",
            "first_showing",
        )
    )


def web_schedule_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all airings eligible for the web export in a single gapless sequence."""
    guide = open_snapshot(spark, data_dir)
    airings = web_airings(guide.read(EXPORT), guide.read(SERVICES))
    return airing_sequence(airings, guide.settings.export_window(EXPORT_DAYS))


def web_channel_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web channels that have guide data, with their pages on each site."""
    guide = open_snapshot(spark, data_dir)
    return reports.check_channel_readiness(
        *map(guide.read, (SERVICES, EXPORT, WEB_MAPPINGS, WEB_PAGES))
    )


def web_unpublished_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active airings missing from a site's schedule, with the reason for each."""
    guide = open_snapshot(spark, data_dir)
    tables = map(guide.read, (EXPORT, SERVICES, PROGRAMS, WEB_MAPPINGS, WEB_PAGES))
    return reports.find_unpublished_airings(
        *tables, guide.settings.export_window(EXPORT_DAYS)
    )
