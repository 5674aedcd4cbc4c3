"""Queries for JSON exports to streaming partners and their delivery status."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs
from airgrid.operators import delivery, ott
from airgrid.operators.joins import lookup
from airgrid.operators.lineup import get_ott_services
from airgrid.plans.json_export import (
    TRACE_DETAIL,
    JsonExport,
    partner_folder,
    publish_json,
)
from airgrid.plans.runs import RunStopped
from airgrid.plans.trace_upkeep import expire_trace, record_answers, read_sent_events
from airgrid.queries.snapshot import (
    CO_DISTRIBUTOR,
    EXPORT_DAYS,
    MAIN_PARTNER,
    open_snapshot,
)
from airgrid.reports import delivery as reports
from airgrid.reports.drift import detect_guide_drift
from airgrid.sources.json_guides import read_json_guides
from airgrid.sources.tables import (
    ANSWERS,
    CHANNELS,
    EXPORT,
    GENRES,
    SENT_EVENTS,
    SERVICES,
    TRACE,
)

_INCREMENTAL_EXPORT = JsonExport(MAIN_PARTNER, EXPORT_DAYS)


def publish_json_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force an export for every service and return the exported events, with filler titles set to null."""
    guide = open_snapshot(spark, data_dir)
    publish_json(guide, JsonExport(MAIN_PARTNER, EXPORT_DAYS, force=True))
    _, events = read_json_guides(spark, partner_folder(guide, MAIN_PARTNER))
    return events.selectExpr(
        "service_id",
        "position",
        "broadcast_id",
        "is_filler",
        "deleted",
        "unix_start_time",
        "unix_end_time",
        "if(is_filler, NULL, title_en) AS title_en",
        "if(is_filler, NULL, title_vi) AS title_vi",
        "short_summary_vi",
        "genre_vi",
        "ott_enabled",
        "image_url",
    )


def publish_json_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental export and return each file's service and new trace row."""
    guide = open_snapshot(spark, data_dir)
    new_trace = publish_json(guide, _INCREMENTAL_EXPORT)
    headers, _ = read_json_guides(spark, partner_folder(guide, MAIN_PARTNER))
    files = headers.select("service_id", "trace_id").join(new_trace, "trace_id")
    return files.selectExpr("service_id", "* EXCEPT (service_id, ack_time)")


def publish_json_without_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one day of a delivery group to a co-distributor that accepts no deletions, and summarize each file."""
    guide = open_snapshot(spark, data_dir)
    publish_json(guide, CO_DISTRIBUTOR)
    headers, events = read_json_guides(
        spark, partner_folder(guide, CO_DISTRIBUTOR.partner)
    )
    event_stats = events.groupBy("trace_id").agg(
        *exprs(
            "count(*) AS event_count",
            "count_if(is_filler) AS filler_count",
            "count_if(ott_enabled = 'N') AS blocked_count",
            "min(unix_start_time) AS first_start",
            "max(unix_end_time) AS last_end",
        )
    )
    files = headers.join(event_stats, "trace_id", "left").drop("trace_id")
    return files.fillna(0, ["event_count", "filler_count", "blocked_count"])


def publish_json_restart(
    spark: SparkSession, data_dir: str, stop_before: str = "trace files"
) -> DataFrame:
    """Interrupt an export between writes, rerun it, and return the traced events with per-service file counts."""
    guide = open_snapshot(spark, data_dir)
    initial_trace = guide.read(TRACE)
    with suppress(RunStopped):
        publish_json(guide.stopping_before(stop_before), _INCREMENTAL_EXPORT)
    publish_json(guide, _INCREMENTAL_EXPORT)

    headers, _ = read_json_guides(spark, partner_folder(guide, MAIN_PARTNER))
    new_trace_counts = (
        guide.read(TRACE)
        .join(initial_trace, "trace_id", "left_anti")
        .groupBy("trace_id")
        .count()
    )
    service_counts = (
        headers.join(new_trace_counts, "trace_id", "left")
        .groupBy("service_id")
        .agg(*exprs("count(*) AS file_count", "coalesce(sum(count), 0) AS trace_count"))
    )
    return lookup(guide.read(TRACE_DETAIL), service_counts, "service_id").select(
        "service_id",
        "position",
        "broadcast_id",
        "unix_start_time",
        "deleted",
        "trace_id",
        "file_count",
        "trace_count",
    )


def ott_send_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each service needs a new file and how many days it should cover."""
    guide = open_snapshot(spark, data_dir)
    services = get_ott_services(guide.read(SERVICES))
    window = guide.settings.export_window(EXPORT_DAYS)
    decisions = delivery.send_decisions(
        services,
        guide.read(TRACE),
        guide.read(EXPORT),
        MAIN_PARTNER,
        window,
        guide.settings,
    )
    return decisions.drop("service_name", "name_key")


def ott_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the events that would be exported for each service."""
    guide = open_snapshot(spark, data_dir)
    window = guide.settings.export_window(EXPORT_DAYS)
    services = get_ott_services(guide.read(SERVICES)).selectExpr(
        "service_id", "channel_id", f"{window.days} AS day_count"
    )
    events = ott.ott_events(
        guide.read(EXPORT),
        services,
        guide.read(CHANNELS),
        guide.read(GENRES),
        window,
        guide.settings,
    )
    return events.drop("channel_id", "day_count", "broadcast_date")


def ott_title_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether missing event titles would block each service's export."""
    guide = open_snapshot(spark, data_dir)
    window = guide.settings.export_window(EXPORT_DAYS)
    return ott.title_check(
        guide.read(EXPORT), get_ott_services(guide.read(SERVICES)), window
    )


def last_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file and acknowledgement per service and partner."""
    guide = open_snapshot(spark, data_dir)
    return delivery.last_deliveries(guide.read(SERVICES), guide.read(TRACE)).drop(
        "channel_id"
    )


def delivery_ack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sent files and acknowledgements per partner and day."""
    return reports.summarize_daily_answers(open_snapshot(spark, data_dir).read(TRACE))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a partner processed none of a service's files."""
    guide = open_snapshot(spark, data_dir)
    return reports.find_outages(guide.read(TRACE), guide.settings)


def publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airing's delivery latency to the main partner."""
    guide = open_snapshot(spark, data_dir)
    return reports.compute_publish_lag(
        *map(guide.read, (EXPORT, SERVICES, TRACE)), MAIN_PARTNER, guide.settings
    )


def partner_guide_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airings in the export week that differ between a partner's guide and the current guide."""
    guide = open_snapshot(spark, data_dir)
    services = get_ott_services(guide.read(SERVICES))
    window = guide.settings.export_window(EXPORT_DAYS)
    return detect_guide_drift(
        services, guide.read(TRACE), read_sent_events(guide), guide.read(EXPORT), window
    )


def record_partner_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all acknowledgements into the trace and return the updated trace with each row's merge outcome."""
    guide = open_snapshot(spark, data_dir)
    outcomes = record_answers(guide, guide.read(ANSWERS))
    return guide.read(TRACE).join(outcomes, "trace_id")


def expire_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old delivery records; count kept and deleted files, events and acks per partner and service."""
    guide = open_snapshot(spark, data_dir)
    tables = {"files": TRACE, "events": SENT_EVENTS, "answers": ANSWERS}

    def count_by_trace_id(is_after: bool) -> list[DataFrame]:
        counts = (
            (kind, guide.read(table).groupBy("trace_id").count())
            for kind, table in tables.items()
        )
        return [
            df.selectExpr("*", f"'{kind}' AS kind", f"{is_after} AS is_after")
            for kind, df in counts
        ]

    files = delivery.sent_files(guide.read(TRACE))
    counts_before = count_by_trace_id(False)
    expire_trace(guide)
    agg_exprs = [
        "min(if(kind = 'files' AND is_after, trace_id, NULL)) AS first_kept_id"
    ]
    for kind in tables:
        sum_after, sum_before = (
            f"sum(if(kind = '{kind}' AND {condition}, count, 0))"
            for condition in ("is_after", "NOT is_after")
        )
        agg_exprs += [
            f"{sum_after} AS {kind}_kept",
            f"{sum_before} - {sum_after} AS {kind}_deleted",
        ]
    all_counts = reduce(DataFrame.union, counts_before + count_by_trace_id(True)).join(
        files, "trace_id"
    )
    return all_counts.groupBy("partner", "name_key").agg(*exprs(*agg_exprs))
