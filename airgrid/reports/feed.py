"""Data quality reports and import previews for supplier feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import is_blank, match_key
from airgrid.functions.times import HOUR, parse_date, to_epoch
from airgrid.operators.edit_distance import fuzzy_join
from airgrid.operators.joins import lookup
from airgrid.operators.lineup import with_name_key
from airgrid.operators.repair import (
    IS_CHANNEL_MISSING,
    apply_default_genre,
    resolve_channels,
)
from airgrid.operators.routing import FEEDS
from airgrid.operators.versions import (
    get_latest_versions,
    epoch_columns,
    parse_feed_rows,
    get_pending_rows,
)
from airgrid.settings import Settings
from airgrid.sources.scratch import materialize

# Maps each count column in the repair report to the flag column it counts.
_REPAIR_COUNTS = {
    "resolved_count": "channel_resolved",
    "unresolved_count": "channel_unresolved",
    "default_genre_count": "genre_defaulted",
    "derived_code_count": "code_derived",
    "spillover_count": "spills_over",
    "short_count": "too_short",
}


def count_repairs(repaired: DataFrame) -> DataFrame:
    """Count the rows affected by each repair per feed, reporting zeros for empty feeds."""
    all_feeds = repaired.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, FEEDS))})) AS feed"
    )
    count_exprs = (
        f"count_if({flag}) AS {name}" for name, flag in _REPAIR_COUNTS.items()
    )
    return (
        repaired.select("feed", "broadcast_id", *_REPAIR_COUNTS.values())
        .unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(*exprs("count(broadcast_id) AS row_count", *count_exprs))
    )


def preview_changes(
    staging: DataFrame, broadcasts: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each valid pending row with the stored airing and return the change kind and start shift in seconds."""
    slot_columns = (
        f"{parse_date('broadcast_date')} AS guide_day",
        "channel_id",
        "change_type",
        *epoch_columns(settings),
    )
    existing = broadcasts.selectExpr(
        "broadcast_id", f"struct({', '.join(slot_columns)}) AS stored"
    )
    change_kind_expr = f"""CASE WHEN stored IS NULL THEN 'new'
                    WHEN change_type = 'D' AND stored.change_type IS DISTINCT FROM 'D' THEN 'withdrawn'
                    WHEN guide_day IS DISTINCT FROM stored.guide_day THEN 'moved'
                    WHEN NOT {IS_CHANNEL_MISSING} AND channel_id IS DISTINCT FROM stored.channel_id THEN 'moved'
                    WHEN unix_start_time IS DISTINCT FROM stored.unix_start_time THEN 'retimed'
                    WHEN unix_end_time IS DISTINCT FROM stored.unix_end_time THEN 'retimed'
                    ELSE 'same_slot' END"""
    pending = get_pending_rows(parse_feed_rows(staging, settings)).where("is_valid")
    return pending.join(existing, "broadcast_id", "left").selectExpr(
        "broadcast_id",
        f"{change_kind_expr} AS change_kind",
        "unix_start_time - stored.unix_start_time AS start_shift",
    )


def find_last_minute_changes(
    history: DataFrame, settings: Settings, notice_hours: int = 48
) -> DataFrame:
    """Find airings in a version history that were retimed, retitled or withdrawn at short notice.

    Notice is the start time minus the correction timestamp, so it is negative after the start. A correction counts if
    its new or previous start is within ``notice_hours`` in either direction. If both are, the earlier start is used.
    """
    correction_epoch = to_epoch("valid_from", settings.utc_offset_seconds)
    lead_times = (
        f"{start_column} - {correction_epoch}"
        for start_column in ("previous_start", "unix_start_time")
    )
    notice_expr = f"least({', '.join(f'if(abs({lead}) < {notice_hours * HOUR}, {lead}, NULL)' for lead in lead_times)})"
    return (
        history.where(
            f"(retimed OR retitled OR withdrawn) AND {notice_expr} IS NOT NULL"
        )
        .groupBy("broadcast_id")
        .agg(
            *exprs(
                "count(*) AS change_count",
                f"min({notice_expr}) AS least_notice",
                "bool_or(retimed) AS retimed",
                "bool_or(retitled) AS retitled",
                "bool_or(withdrawn) AS withdrawn",
            )
        )
    )


def summarize_file_quality(
    staging: DataFrame, genres: DataFrame, services: DataFrame, settings: Settings
) -> DataFrame:
    """Count rows and versions per supplier file, including how many versions are faulty, superseded or late."""
    version_columns = (
        "date_created",
        "date_updated",
        "channel_id",
        "channel_name",
        "genre_id",
        "is_valid",
        "sent_late",
    )
    versions = materialize(
        parse_feed_rows(staging, settings)
        .groupBy("broadcast_id", "file_id", "start_day", *version_columns)
        .agg(*exprs("count(*) AS copies"))
    )
    file_stats = (
        apply_default_genre(resolve_channels(versions, services), genres, settings)
        .groupBy("file_id")
        .agg(
            *exprs(
                "sum(copies) AS row_count",
                "count(*) AS version_count",
                "count_if(NOT is_valid) AS invalid_count",
                "count_if(genre_defaulted) AS unknown_genre_count",
                "count_if(channel_unresolved) AS unresolved_count",
                "count_if(sent_late) AS late_count",
                "min(start_day) AS first_day",
                "max(start_day) AS last_day",
            )
        )
    )
    latest_counts = (
        get_latest_versions(versions)
        .groupBy("file_id")
        .agg(*exprs("count(*) AS current_count"))
    )
    return lookup(file_stats, latest_counts, "file_id", nulls_match=True).selectExpr(
        "file_id",
        "row_count",
        "version_count",
        "invalid_count",
        "version_count - coalesce(current_count, 0) AS superseded_count",
        "unknown_genre_count",
        "unresolved_count",
        "late_count",
        "first_day",
        "last_day",
    )


def suggest_channel_matches(
    staging: DataFrame, services: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return unresolved channel names, each with the closest service within ``max_distance`` edits, if any."""
    service_names = (
        with_name_key(services.where("service_name IS NOT NULL"))
        .groupBy(*exprs("name_key AS text"))
        .agg(*exprs("min(struct(channel_id, service_id)) AS service", "0 AS scope"))
    )
    channel_names = (
        get_latest_versions(staging)
        .where(f"{IS_CHANNEL_MISSING} AND NOT {is_blank('channel_name')}")
        .groupBy(*exprs(f"{match_key('channel_name')} AS text"))
        .agg(*exprs("count(*) AS airing_count", "0 AS scope"))
    )
    unmatched_names = materialize(
        channel_names.join(service_names, "text", "left_anti")
    )
    best_matches = (
        lookup(
            fuzzy_join(service_names, unmatched_names, max_distance),
            service_names,
            ["scope", "text"],
        )
        .groupBy(*exprs("other AS text"))
        .agg(
            *exprs(
                "min(struct(distance, service.channel_id, service.service_id)) AS nearest"
            )
        )
    )
    return unmatched_names.join(best_matches, "text", "left").selectExpr(
        "text AS name_key",
        "airing_count",
        "nearest.service_id",
        "nearest.channel_id",
        "nearest.distance",
    )
