"""Raw feed queries: validation, parsing and supplier data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.registry import register_sql_functions
from airgrid.functions.sql import exprs
from airgrid.operators.repair import IS_CODE_MISSING, apply_default_genre
from airgrid.operators.routing import get_import_backlog
from airgrid.operators.versions import get_pending_rows, build_version_history
from airgrid.plans import intake
from airgrid.queries.snapshot import open_snapshot
from airgrid.reports import estimates
from airgrid.reports import feed as reports
from airgrid.sources.tables import BROADCASTS, GENRES, SERVICES, STAGING


def feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the whole feed and return one row per quarantined version and invalid column."""
    guide = open_snapshot(spark, data_dir)
    intake.screen_feed(guide)
    errors_df = guide.read(intake.QUARANTINE).selectExpr(
        "broadcast_id", "file_id", "inline(faults)"
    )
    return errors_df.groupBy(*errors_df.columns).agg(*exprs("count(*) AS copies"))


def feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending airing's feed and the reason it is or is not ready for import."""
    guide = open_snapshot(spark, data_dir)
    backlog_df = get_import_backlog(guide.read(STAGING), guide.settings)
    return backlog_df.selectExpr(
        "broadcast_id", "file_id", "feed", "state", "start_day AS start_date"
    )


def airing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pending airing's start and end in local, UTC and epoch time using the SQL functions."""
    guide = open_snapshot(spark, data_dir)
    register_sql_functions(
        spark,
        guide.settings,
        "airing_local",
        "airing_utc",
        "airing_epoch",
        "airing_duration",
    )
    return get_pending_rows(guide.read(STAGING)).selectExpr(
        "broadcast_id",
        "airing_local(start_date, start_time) AS start_local",
        "airing_local(end_date, end_time) AS end_local",
        "airing_utc(start_date, start_time) AS start_utc",
        "airing_utc(end_date, end_time) AS end_utc",
        "airing_epoch(start_date, start_time) AS unix_start_time",
        "airing_epoch(end_date, end_time) AS unix_end_time",
        "airing_duration(start_date, start_time, end_date, end_time) AS duration",
    )


def program_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the missing programme codes of pending airings using the SQL functions."""
    guide = open_snapshot(spark, data_dir)
    register_sql_functions(
        spark, guide.settings, "fold_text", "match_key", "derive_program_code"
    )
    missing_code_df = get_pending_rows(guide.read(STAGING)).where(
        f"{IS_CODE_MISSING} AND title_en IS NOT NULL"
    )
    titles_df = (
        apply_default_genre(missing_code_df, guide.read(GENRES), guide.settings)
        .groupBy("title_en", "genre_id")
        .count()
    )
    return titles_df.selectExpr(
        "title_en",
        "genre_id",
        "fold_text(title_en) AS folded_title",
        "derive_program_code(title_en, genre_id) AS program_code",
        "match_key(derive_program_code(title_en, genre_id)) AS code_key",
        "count AS airing_count",
    )


def feed_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each pending row differs from the stored airing."""
    guide = open_snapshot(spark, data_dir)
    return reports.preview_changes(
        guide.read(STAGING), guide.read(BROADCASTS), guide.settings
    )


def broadcast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of every airing with its validity period."""
    return intake.record_version_history(open_snapshot(spark, data_dir))


def last_minute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airings that changed within two days of their start, when viewers may have scheduled a recording."""
    guide = open_snapshot(spark, data_dir)
    return reports.find_last_minute_changes(
        build_version_history(guide.read(STAGING), guide.settings), guide.settings
    )


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicates, errors and late rows in each supplier file."""
    guide = open_snapshot(spark, data_dir)
    return reports.summarize_file_quality(
        guide.read(STAGING), guide.read(GENRES), guide.read(SERVICES), guide.settings
    )


def unknown_channel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely service for each unmatched channel name."""
    guide = open_snapshot(spark, data_dir)
    return reports.suggest_channel_matches(guide.read(STAGING), guide.read(SERVICES))


def approx_distinct_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct programmes each source airs per day and week."""
    return estimates.estimate_distinct_programs(
        open_snapshot(spark, data_dir).read(BROADCASTS)
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead time quantiles for each source's listings and corrections."""
    guide = open_snapshot(spark, data_dir)
    return estimates.estimate_lead_time_quantiles(guide.read(STAGING), guide.settings)


def approx_frequent_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent programme codes (heavy hitters) in each source's feed."""
    return estimates.find_frequent_codes(open_snapshot(spark, data_dir).read(STAGING))
