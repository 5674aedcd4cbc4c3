"""Queries for channel timelines and schedule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import timeline
from airgrid.operators.airings import AIR_SECONDS, filter_in_window
from airgrid.operators.conflicts import resolve_conflicts
from airgrid.operators.joins import lookup
from airgrid.operators.lineup import inhouse_channels
from airgrid.queries.snapshot import EXPORT_DAYS, open_snapshot
from airgrid.reports import schedule as reports
from airgrid.sources.tables import CHANNELS, EXPORT, GENRES, SERVICES


def timeline_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fillers for the gaps in the in-house channels' schedules during the export week."""
    guide = open_snapshot(spark, data_dir)
    week_airings = filter_in_window(
        guide.read(EXPORT), guide.settings.export_window(EXPORT_DAYS)
    )
    inhouse_airings = lookup(
        week_airings, inhouse_channels(guide.read(CHANNELS)), "channel_id", "left_semi"
    )
    return timeline.holes(inhouse_airings).selectExpr("*", f"{AIR_SECONDS} AS duration")


def timeline_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airings that start while another is still on air."""
    return timeline.overlaps(open_snapshot(spark, data_dir).read(EXPORT))


def timeline_conflict_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicts to determine which airings form each channel's non-overlapping timeline."""
    return resolve_conflicts(open_snapshot(spark, data_dir).read(EXPORT))


def channel_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guide coverage per channel and day."""
    guide = open_snapshot(spark, data_dir)
    return timeline.daily_coverage(guide.read(EXPORT), guide.settings)


def guide_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days ahead each channel's guide is populated."""
    guide = open_snapshot(spark, data_dir)
    return reports.compute_guide_depth(
        guide.read(SERVICES), guide.read(EXPORT), guide.settings
    )


def now_and_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and next airing for each channel."""
    guide = open_snapshot(spark, data_dir)
    return reports.get_now_and_next(
        guide.read(SERVICES), guide.read(EXPORT), guide.settings
    )


def guide_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coming week's schedule grid in half-hour slots."""
    guide = open_snapshot(spark, data_dir)
    return reports.build_schedule_grid(guide.read(EXPORT), guide.settings)


def genre_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up airtime and reruns by source, genre and day, with subtotals."""
    guide = open_snapshot(spark, data_dir)
    return reports.rollup_genre_airtime(guide.read(EXPORT), guide.read(GENRES))


def mirrored_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels with near-duplicate schedules on the same day."""
    return reports.find_mirrored_days(open_snapshot(spark, data_dir).read(EXPORT))


def ott_rights_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upcoming airtime without streaming rights on third-party channels."""
    guide = open_snapshot(spark, data_dir)
    return reports.compute_rights_exposure(
        guide.read(EXPORT), guide.read(CHANNELS), guide.read(SERVICES), guide.settings
    )
