"""Parse, deduplicate and order the versions of each airing in the feed.

Suppliers resend an airing to correct it, and a file may be loaded twice. Rows with the same ``broadcast_id``
and ``file_id`` are duplicates of one version. Versions are ordered by timestamp, then ``file_id``, and the
latest is the airing's current row, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.text import match_key
from airgrid.functions.times import parse_date, parse_local, to_epoch
from airgrid.operators.ordered import (
    first_per_group,
    lead_value,
    build_skew_condition,
    row_position,
    lag_value,
    with_window_columns,
)
from airgrid.operators.validation import IS_VALID
from airgrid.settings import Settings

VERSION_TIMESTAMP = "coalesce(date_updated, date_created)"
_NEWEST_FIRST = (f"{VERSION_TIMESTAMP} DESC", "file_id DESC")


def epoch_columns(settings: Settings) -> list[str]:
    """Return SQL expressions that derive ``unix_start_time`` and ``unix_end_time`` from date and time strings."""
    offset = settings.utc_offset_seconds
    return [
        f"{to_epoch(parse_local('start_date', 'start_time'), offset)} AS unix_start_time",
        f"{to_epoch(parse_local('end_date', 'end_time'), offset)} AS unix_end_time",
    ]


def parse_feed_rows(staging: DataFrame, settings: Settings) -> DataFrame:
    """Add the version timestamp, validity and lateness flags, parsed dates, epoch times and duration to feed rows."""
    parsed = staging.selectExpr(
        "*",
        f"{VERSION_TIMESTAMP} AS stamp",
        f"{IS_VALID} AS is_valid",
        f"{parse_date('broadcast_date')} AS guide_day",
        f"{parse_date('start_date')} AS start_day",
        f"coalesce({VERSION_TIMESTAMP} > {parse_local('start_date', 'start_time')}, false) AS sent_late",
        *epoch_columns(settings),
    )
    return parsed.selectExpr("*", "unix_end_time - unix_start_time AS duration")


def deduplicate_versions(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per version with the given expressions, which must be equal across its duplicates."""
    return df.selectExpr("broadcast_id", "file_id", *columns).distinct()


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version of each airing, whether or not it is valid."""
    return first_per_group(df, ["broadcast_id"], _NEWEST_FIRST)


def get_pending_rows(staging: DataFrame) -> DataFrame:
    """Return the current rows that are still pending import.

    Imported rows make up most of staging and matter only because they may supersede a pending row, so only their
    version columns are read and shuffled. A version that is reloaded after its import becomes pending again.
    """
    imported = staging.where("NOT is_waiting").select(
        "broadcast_id", "file_id", "date_created", "date_updated"
    )
    candidates = staging.where("is_waiting").unionByName(
        imported, allowMissingColumns=True
    )
    return first_per_group(
        candidates, ["broadcast_id"], [*_NEWEST_FIRST, "is_waiting DESC"]
    ).where("is_waiting")


def build_version_history(staging: DataFrame, settings: Settings) -> DataFrame:
    """Build an SCD Type 2 history with each version's number, validity period and change flags."""
    versions = deduplicate_versions(
        parse_feed_rows(staging, settings),
        "stamp",
        "title_en",
        "change_type",
        "unix_start_time",
        "unix_end_time",
    ).selectExpr(
        "*",
        "array(unix_start_time, unix_end_time) AS span",
        f"{match_key('title_en')} AS title_key",
    )
    windowed = with_window_columns(
        versions,
        ["broadcast_id"],
        ["stamp", "file_id"],
        build_skew_condition(staging, ["broadcast_id"]),
        version_no=row_position(),
        older=lag_value("struct(span, title_key, change_type)"),
        newer=lead_value("struct(stamp)"),
    )
    return windowed.selectExpr(
        "broadcast_id",
        "CAST(version_no AS INT) AS version_no",
        "file_id",
        "stamp AS valid_from",
        "newer.stamp AS valid_to",
        "newer IS NULL AS is_current",
        "title_en",
        "change_type",
        "unix_start_time",
        "older IS NOT NULL AND older.span IS DISTINCT FROM span AS retimed",
        "older IS NOT NULL AND older.title_key IS DISTINCT FROM title_key AS retitled",
        "older IS NOT NULL AND change_type <=> 'D' AND NOT older.change_type <=> 'D' AS withdrawn",
        "older.span[0] AS previous_start",
    )
