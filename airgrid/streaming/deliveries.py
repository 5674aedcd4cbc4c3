"""Streaming jobs over incoming trace rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airgrid.functions.sql import exprs, literal
from airgrid.operators.delivery import ack_deadline, delivery_state, sent_files
from airgrid.operators.joins import pushdown_predicate
from airgrid.plans.context import Guide
from airgrid.sources.tables import Table
from airgrid.streaming.runner import start_job

_PARTNER_SERVICE_KEY = ("partner", "name_key")

DELIVERY_STATE = Table(
    "delivery_state",
    """partner string, name_key string, file_count bigint, last_trace_id bigint, last_ack string,
    last_created timestamp_ntz, last_processed timestamp_ntz""",
    key=_PARTNER_SERVICE_KEY,
)

# The file with the highest trace id per partner, service and deadline. Files sent in the same hour share a deadline.
HOURLY_FILES = Table(
    "hourly_last_files",
    "partner string, name_key string, deadline timestamp_ntz, trace_id bigint, created timestamp_ntz, ack string",
    key=(*_PARTNER_SERVICE_KEY, "deadline"),
)
ACK_ALERTS = Table(
    "ack_alerts",
    "trace_id bigint, partner string, name_key string, created timestamp_ntz, deadline timestamp_ntz",
    key=_PARTNER_SERVICE_KEY,
)


def track_delivery_state(
    guide: Guide, trace: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track the latest file and acknowledgement for each partner and service."""

    def upsert_state(guide: Guide, state_df: DataFrame, batch_id: int) -> None:
        guide.warehouse.merge(DELIVERY_STATE, state_df)

    return start_job(
        guide,
        "track_delivery_state",
        delivery_state(trace),
        upsert_state,
        every,
        own=(DELIVERY_STATE,),
    )


def watch_ack_timeouts(
    guide: Guide, trace: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each unacknowledged file not superseded by a newer one for its service before the deadline.

    All but the last file of each hour are superseded, so the stream keeps one file per service and hour.
    """
    files_by_hour = sent_files(trace).groupBy(
        *_PARTNER_SERVICE_KEY,
        *exprs(f"{ack_deadline('created', guide.settings)} AS deadline"),
    )
    last_files = files_by_hour.agg(
        *exprs(
            "max(trace_id) AS trace_id",
            "max_by(created, trace_id) AS created",
            "max_by(ack, trace_id) AS ack",
        )
    )
    return start_job(
        guide,
        "watch_ack_timeouts",
        last_files,
        _rebuild_alerts,
        every,
        own=(HOURLY_FILES, ACK_ALERTS),
    )


def _rebuild_alerts(guide: Guide, last_files: DataFrame, batch_id: int) -> None:
    affected_services_df = (
        guide.warehouse.merge(HOURLY_FILES, last_files)
        .select(*_PARTNER_SERVICE_KEY)
        .distinct()
    )
    # Each window partition has one row per hour, regardless of how many files the service has.
    latest_id_by_deadline = f"""max(trace_id) OVER (PARTITION BY partner, name_key ORDER BY deadline
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {guide.settings.ack_timeout_hours} HOURS FOLLOWING)"""
    alerts_df = (
        guide.read(
            HOURLY_FILES,
            pushdown_predicate(affected_services_df, *_PARTNER_SERVICE_KEY),
        )
        .join(affected_services_df, list(_PARTNER_SERVICE_KEY), "left_semi")
        .selectExpr("*", f"{latest_id_by_deadline} AS newest")
        .where("ack = 'I' AND trace_id = newest")
    )
    # Upsert a key-only row for each affected service so its previous alerts are cleared even if it has no new ones.
    guide.warehouse.merge(
        ACK_ALERTS,
        alerts_df.unionByName(affected_services_df, allowMissingColumns=True),
    )


def get_due_alerts(guide: Guide) -> DataFrame:
    """Return the alerts whose deadline has passed. This is evaluated on read, so alerts become due without new input."""
    return guide.read(ACK_ALERTS).where(f"deadline <= {literal(guide.settings.now)}")
