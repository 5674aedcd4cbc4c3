"""Route feed rows to importers and determine when they are ready for import."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from airgrid.functions.sql import literal
from airgrid.functions.text import match_key
from airgrid.operators.ordered import top_per_group
from airgrid.operators.versions import parse_feed_rows, get_pending_rows
from airgrid.settings import Settings

# In order of precedence: a row that matches several feeds is routed to the first.
FEEDS = ("inhouse", "national", "third_party")


def _build_feed_conditions(settings: Settings) -> dict[str, str]:
    is_inhouse = f"from_source = {literal(settings.inhouse_source)}"
    national_keys = ", ".join(
        match_key(literal(name)) for name in settings.national_channels
    )
    is_national = f"array_contains(array({national_keys}), {match_key('channel_name')})"
    return {
        "inhouse": f"{is_inhouse} AND duration >= {settings.inhouse_feed_min_seconds}",
        "national": is_national,
        "third_party": f"NOT {is_inhouse} AND NOT {is_national}",
    }


def route(
    staging: DataFrame, settings: Settings, feeds: Collection[str] = FEEDS
) -> DataFrame:
    """Parse feed rows and add the ``feed`` and ``state`` columns.

    ``feed`` is the highest-precedence feed in ``feeds`` that matches a valid row. ``state`` is 'invalid',
    'stranded' (no feed matches), 'late' or 'early' (the start is outside the import horizon), or 'ready'.
    """
    if not feeds or not set(feeds) <= set(FEEDS):
        raise ValueError(f"feeds must be one or more of {FEEDS}, got {feeds!r}")
    conditions = _build_feed_conditions(settings)
    when_clauses = " ".join(
        f"WHEN {conditions[feed]} THEN '{feed}'" for feed in FEEDS if feed in feeds
    )
    state = f"""CASE WHEN NOT is_valid THEN 'invalid'
                     WHEN feed IS NULL THEN 'stranded'
                     WHEN start_day < {literal(settings.horizon.first)} THEN 'late'
                     WHEN start_day > {literal(settings.horizon.last)} THEN 'early'
                     ELSE 'ready' END"""
    return (
        parse_feed_rows(staging, settings)
        .selectExpr("*", f"CASE WHEN NOT is_valid THEN NULL {when_clauses} END AS feed")
        .selectExpr("*", f"{state} AS state")
    )


def get_import_backlog(
    staging: DataFrame, settings: Settings, feeds: Collection[str] = FEEDS
) -> DataFrame:
    """Return the current row of each airing pending import, with its routing columns."""
    return get_pending_rows(route(staging, settings, feeds))


def limit_by_earliest_start(ready_rows: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows per feed with the earliest start day, ranked in ``position``."""
    return top_per_group(
        ready_rows, ["feed"], ["start_day", "broadcast_id"], limit, "position"
    )
