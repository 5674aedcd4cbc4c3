"""Delivery trace maintenance: record partner acknowledgements and expire old records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from airgrid.operators.answers import validate_acks, with_expiry, with_latest_acks
from airgrid.operators.joins import lookup
from airgrid.plans.context import Guide
from airgrid.plans.json_export import OUTBOX, TRACE_DETAIL
from airgrid.plans.runs import logged_run
from airgrid.sources.scratch import materialize, materialize_with_totals
from airgrid.sources.tables import ANSWERS, SENT_EVENTS, TRACE, Table

REJECTED_ANSWERS = Table(
    "unusable_answers",
    f"{ANSWERS.schema}, copies bigint, reasons array<string>",
    key=tuple(ANSWERS.columns),
)


def read_sent_events(guide: Guide) -> DataFrame:
    """Return the events of all traced files, combining the installation's initial events with those sent since."""
    details_df = guide.read(TRACE_DETAIL).selectExpr(
        "*", "position AS detail_id", "if(deleted, 'D', 'C') AS change_type_ex"
    )
    return guide.read(SENT_EVENTS).union(SENT_EVENTS.conform(details_df))


def record_answers(guide: Guide, acks_df: DataFrame) -> DataFrame:
    """Merge acknowledgements (``trace_id``, ``ack``, ``ack_time``) into the trace for use in send decisions.

    Acks with an unknown file, an unknown value or no timestamp are quarantined with their rejection reasons.
    Acks may be duplicated, late or batched in any way. Returns each file's ``previous_ack``, ``changed`` and
    ``answer_count``.
    """
    with logged_run(guide, "record_answers") as run:
        run.step("check answers")
        trace_files = guide.warehouse.open(TRACE)
        validated_df = materialize(validate_acks(acks_df, trace_files.rows))
        guide.warehouse.merge(REJECTED_ANSWERS, validated_df.where("size(reasons) > 0"))

        run.step("update trace")
        updated_trace_df = with_latest_acks(
            trace_files.rows, validated_df.where("size(reasons) = 0")
        )
        updated_trace_df, totals = materialize_with_totals(
            updated_trace_df, files="count_if(changed)"
        )
        if totals["files"]:
            affected_files = trace_files.with_keys(updated_trace_df.where("changed"))
            affected_files.replace(
                affected_files.merged(updated_trace_df.where("changed"))
            )
        run.count(totals["files"])
    return updated_trace_df.select(
        "trace_id", "previous_ack", "changed", "answer_count"
    )


def expire_trace(guide: Guide, keep_days: int = 3) -> None:
    """Delete trace records, and their dependent rows, that no send decision or partner's current guide relies on.

    The trace table is updated last, so after an interruption the next run finds the same records and finishes cleanup.
    """
    settings = guide.settings
    with logged_run(guide, "expire_trace") as run:
        run.step("find expired files")
        trace_df = with_expiry(
            guide.read(TRACE),
            read_sent_events(guide),
            settings.days_ago(keep_days),
            settings.days_ago(1),
        )
        expired_df, totals = materialize_with_totals(
            trace_df.where("expired").select("trace_id"), files="count(*)"
        )

        def delete_expired_rows(table: Table) -> None:
            affected_files = guide.warehouse.open(table).holding(
                lambda df: lookup(df, expired_df, "trace_id", "left_semi")
            )
            affected_files.replace(
                lookup(affected_files.rows, expired_df, "trace_id", "left_anti")
            )

        dependent_tables = filter(
            guide.warehouse.exists, (SENT_EVENTS, TRACE_DETAIL, ANSWERS, OUTBOX)
        )
        steps = {
            f"expire {table.name}": partial(delete_expired_rows, table)
            for table in dependent_tables
        }
        if steps:
            run.together(steps)
        run.step(f"expire {TRACE.name}")
        delete_expired_rows(TRACE)
        run.count(totals["files"])
