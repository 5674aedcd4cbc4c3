"""Diagnostic reports on channels and airings that are not published to the web."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.airings import filter_in_window, filter_live
from airgrid.operators.joins import with_match_flag, cross_join_values, lookup
from airgrid.operators.lineup import get_web_channels
from airgrid.operators.web import web_sites
from airgrid.settings import GuideWindow


def _expand_by_site(df: DataFrame, mappings: DataFrame, pages: DataFrame) -> DataFrame:
    """Cross join ``df`` with the sites and add each channel's page stats; ``page_count`` is null if unmapped."""
    channel_codes = mappings.selectExpr(
        "site_id", "channel_id", "channel_code AS epg_id"
    ).distinct()
    # Each page has one code, so pages can be pre-aggregated by code before the join without double counting.
    code_stats = pages.groupBy("site_id", "epg_id").agg(
        *exprs("count(*) AS pages", "max(page_id) AS last_page")
    )
    channel_stats = (
        lookup(channel_codes, code_stats, ["site_id", "epg_id"])
        .groupBy("site_id", "channel_id")
        .agg(
            *exprs(
                "coalesce(sum(pages), 0) AS page_count", "max(last_page) AS max_page_id"
            )
        )
    )
    return lookup(
        cross_join_values(df, web_sites(mappings)),
        channel_stats,
        ["site_id", "channel_id"],
    )


def check_channel_readiness(
    services: DataFrame, export: DataFrame, mappings: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the mapping status and page count per site for each web channel that has guide data."""
    row_counts = export.groupBy("channel_id").agg(*exprs("count(*) AS export_rows"))
    return _expand_by_site(
        row_counts.join(get_web_channels(services), "channel_id"), mappings, pages
    ).selectExpr(
        "site_id",
        "channel_id",
        "export_rows",
        "page_count IS NOT NULL AS mapped",
        "coalesce(page_count, 0) AS page_count",
        "max_page_id",
    )


def find_unpublished_airings(
    export: DataFrame,
    services: DataFrame,
    programs: DataFrame,
    mappings: DataFrame,
    pages: DataFrame,
    window: GuideWindow,
) -> DataFrame:
    """Find live airings missing from a site's schedule, reporting the first failed check as ``reason``."""
    airings = with_match_flag(
        filter_live(filter_in_window(export, window)),
        get_web_channels(services),
        "channel_id",
        "on_web",
    )
    airings = with_match_flag(airings, programs, "program_id", "catalogued")
    reason_expr = """CASE WHEN NOT on_web THEN 'no_web_service'
                     WHEN NOT catalogued THEN 'no_program'
                     WHEN page_count IS NULL THEN 'not_mapped'
                     WHEN page_count = 0 THEN 'no_page' END"""
    return (
        _expand_by_site(
            airings.select("broadcast_id", "channel_id", "on_web", "catalogued"),
            mappings,
            pages,
        )
        .selectExpr("site_id", "broadcast_id", "channel_id", f"{reason_expr} AS reason")
        .where("reason IS NOT NULL")
    )
