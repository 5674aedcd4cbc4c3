"""Track file deliveries to streaming partners and determine which partners are due a new file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import match_key
from airgrid.functions.times import HOUR, truncate_timestamp, descending_time_key
from airgrid.operators.airings import filter_in_window
from airgrid.operators.joins import cross_join_values, lookup
from airgrid.operators.lineup import with_name_key
from airgrid.operators.ordered import (
    max_preceding,
    min_preceding,
    with_window_columns,
    sum_preceding,
)
from airgrid.settings import GuideWindow, Settings
from airgrid.sources.scratch import materialize

IS_PROCESSED = "(ack <=> 'P')"


def sent_files(trace: DataFrame) -> DataFrame:
    """Return trace rows with ``name_key``, the join key to services."""
    return trace.selectExpr("*", f"{match_key('channel_name')} AS name_key")


def ack_deadline(created_col: str, settings: Settings) -> str:
    """Return SQL for when a pending file times out: the first full hour after its creation hour plus the timeout."""
    return f"({truncate_timestamp(created_col, HOUR)} + INTERVAL {settings.ack_timeout_hours + 1} HOURS)"


def delivery_state(trace: DataFrame) -> DataFrame:
    """Return the latest file (highest trace id) per partner and service name. Supports streaming DataFrames."""
    return (
        sent_files(trace)
        .groupBy("partner", "name_key")
        .agg(
            *exprs(
                "count(*) AS file_count",
                "max(trace_id) AS last_trace_id",
                "max_by(ack, trace_id) AS last_ack",
                "max_by(created, trace_id) AS last_created",
                f"max(if({IS_PROCESSED}, created, NULL)) AS last_processed",
            )
        )
    )


def last_deliveries(services: DataFrame, trace: DataFrame) -> DataFrame:
    """Return the latest delivery for every service and partner. The trace id is 0 if nothing was sent."""
    keyed_services = with_name_key(
        services.select("service_id", "channel_id", "service_name")
    )
    service_partners = cross_join_values(
        keyed_services, trace.select("partner").distinct()
    )
    return lookup(
        service_partners, delivery_state(trace), ["partner", "name_key"]
    ).selectExpr(
        "service_id",
        "channel_id",
        "partner",
        "coalesce(file_count, 0) AS file_count",
        "coalesce(last_trace_id, 0) AS last_trace_id",
        "last_ack",
        "last_created",
    )


def with_change_stats(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the count and the oldest and newest timestamps of the channel's changes since each latest delivery.

    ``changes`` holds row counts per ``channel_id`` and ``date_inserted``. Deliveries and changes are unioned and
    sorted newest first within each channel, so each delivery can aggregate over its preceding rows.
    """
    timeline = materialize(deliveries.unionByName(changes, allowMissingColumns=True))
    event_time = "coalesce(last_created, date_inserted)"
    windowed = with_window_columns(
        timeline,
        ["channel_id"],
        [f"{event_time} IS NULL", descending_time_key(event_time), "date_inserted"],
        unsent_count=sum_preceding("row_count"),
        unsent_deleted=sum_preceding("deleted_count"),
        oldest_change=min_preceding("date_inserted"),
        newest_change=max_preceding("date_inserted"),
    )
    return windowed.where("date_inserted IS NULL").selectExpr(
        *deliveries.columns,
        "unsent_count",
        "unsent_deleted AS deleted_count",
        "oldest_change",
        "newest_change",
    )


def send_decisions(
    services: DataFrame,
    trace: DataFrame,
    export: DataFrame,
    partner: str,
    window: GuideWindow,
    settings: Settings,
) -> DataFrame:
    """Determine for each OTT service whether ``partner`` is due a file (``send``) and how many days it covers.

    A file is due when the guide has changed since the last file and the partner is no longer processing that file.
    If the last file timed out (``stale``), the new one covers a single day.
    """
    last_files = delivery_state(trace.where(f"partner = {literal(partner)}"))
    changes = (
        filter_in_window(export, window)
        .groupBy("channel_id")
        .agg(*exprs("max(date_inserted) AS last_change"))
    )
    has_changed = "coalesce(last_change > last_created, last_change IS NOT NULL)"
    is_stale = f"(last_ack <=> 'I' AND {ack_deadline('last_created', settings)} <= {literal(settings.now)})"
    return lookup(
        lookup(services, last_files, "name_key"), changes, "channel_id"
    ).selectExpr(
        *services.columns,
        "last_ack",
        "last_created",
        f"{has_changed} AS changed",
        f"{is_stale} AS stale",
        f"{has_changed} AND (last_created IS NULL OR last_ack <=> 'P' OR {is_stale}) AS send",
        f"if({is_stale}, 1, {window.days}) AS day_count",
    )
