"""Partner acknowledgements (acks) of delivered files, and retention of delivery records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.operators.delivery import IS_PROCESSED, sent_files
from airgrid.operators.joins import with_match_flag, with_group_aggregates
from airgrid.sources.tables import GUIDE_DAY

# Valid ack codes in ascending priority. Priority breaks ties between acks with the same timestamp.
_ACK_PRIORITY = "coalesce(array_position(array('I', 'F', 'P'), ack), 0)"
_ACK_STRUCT = f"struct(ack_time, {_ACK_PRIORITY} AS strength, ack)"


def validate_acks(acks: DataFrame, trace: DataFrame) -> DataFrame:
    """Deduplicate acks, adding the number of ``copies`` and any validation failure ``reasons``."""
    deduplicated = acks.groupBy("trace_id", "ack", "ack_time").agg(
        *exprs("count(*) AS copies")
    )
    reasons = f"""array_compact(array(if(is_traced, NULL, 'unknown file'),
                                      if({_ACK_PRIORITY} > 0, NULL, 'unknown answer'),
                                      if(ack_time IS NULL, 'no time', NULL)))"""
    flagged = with_match_flag(deduplicated, trace, "trace_id", "is_traced")
    return flagged.selectExpr("* EXCEPT (is_traced)", f"{reasons} AS reasons")


def with_latest_acks(trace: DataFrame, valid_acks: DataFrame) -> DataFrame:
    """Update each trace row to the latest of its stored ack and ``valid_acks``, even if that overwrites a 'P'.

    Adds ``previous_ack``, a ``changed`` flag and ``answer_count``.
    """
    incoming = valid_acks.groupBy("trace_id").agg(
        *exprs(f"max({_ACK_STRUCT}) AS given", "count(*) AS answers")
    )
    return (
        trace.join(incoming, "trace_id", "left")
        .selectExpr("*", f"greatest(given, {_ACK_STRUCT}) AS latest")
        .selectExpr(
            "* EXCEPT (ack, ack_time, given, answers, latest)",
            "latest.ack",
            "latest.ack_time",
            "ack AS previous_ack",
            f"latest <> {_ACK_STRUCT} AS changed",
            "coalesce(answers, 0) AS answer_count",
        )
    )


def with_expiry(
    trace: DataFrame, events: DataFrame, keep_from: date, shown_from: date
) -> DataFrame:
    """Return each file's id, partner and ``name_key``, flagged as ``expired`` if it precedes all required files.

    A service requires its latest file, its latest processed file, files created on or after ``keep_from``, and files
    with an event on a guide day on or after ``shown_from``. Subsequent files are also retained, because they may have
    purged or corrected such an event.
    """
    shown_ids = (
        events.where(f"{GUIDE_DAY.expression} >= {literal(shown_from)}")
        .select("trace_id")
        .distinct()
    )
    min_retained_id = f"""least(max(trace_id),
                             max(if({IS_PROCESSED}, trace_id, NULL)),
                             min(if(is_shown OR date(created) >= {literal(keep_from)}, trace_id, NULL)))"""
    files = with_match_flag(sent_files(trace), shown_ids, "trace_id", "is_shown")
    return with_group_aggregates(
        files, ["partner", "name_key"], f"{min_retained_id} AS first_needed"
    ).selectExpr(
        "trace_id", "partner", "name_key", "trace_id < first_needed AS expired"
    )
