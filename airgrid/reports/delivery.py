"""Delivery reports for streaming partners: acknowledgements, outages and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.times import (
    descending_time_key,
    parse_date,
    seconds_between,
    to_local,
)
from airgrid.operators.airings import filter_live
from airgrid.operators.delivery import IS_PROCESSED, sent_files
from airgrid.operators.joins import lookup
from airgrid.operators.lineup import get_streaming_services
from airgrid.operators.ordered import min_preceding, with_window_columns, sum_preceding
from airgrid.operators.quantiles import compute_exact_medians
from airgrid.settings import Settings


def summarize_daily_answers(trace: DataFrame) -> DataFrame:
    """Summarize sent files, ack statuses, and median and maximum ack latency per partner and day."""
    group_keys = ["partner", "sent_day"]
    files = sent_files(trace).selectExpr(
        "*",
        "CAST(created AS DATE) AS sent_day",
        f"if({IS_PROCESSED} AND ack_time >= created, {seconds_between('created', 'ack_time')}, NULL) AS wait",
    )
    totals = files.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS file_count",
            "count(DISTINCT name_key) AS service_count",
            f"count_if({IS_PROCESSED}) AS processed_count",
            "count_if(ack = 'I') AS open_count",
            "count_if((ack IN ('P', 'I')) IS NOT TRUE) AS other_count",
            "coalesce(sum(event_count), 0) AS event_total",
            "max(wait) AS longest_wait",
        )
    )
    return totals.join(
        compute_exact_medians(files, group_keys, "wait"), group_keys, "left"
    ).selectExpr(
        "* EXCEPT (median, longest_wait)", "median AS median_wait", "longest_wait"
    )


def find_outages(trace: DataFrame, settings: Settings, min_files: int = 2) -> DataFrame:
    """Find runs of consecutive unprocessed files per partner and service, with the recovery time of each."""
    partition_keys = ["partner", "name_key"]
    # Gaps and islands: a run of failures and the processed file that ends it share a count of prior processed files.
    with_run_ids = with_window_columns(
        sent_files(trace).selectExpr(
            *partition_keys, "created", "trace_id", f"{IS_PROCESSED} AS processed"
        ),
        partition_keys,
        ["created", "trace_id"],
        stretch=sum_preceding("CAST(processed AS INT)"),
    )
    runs = with_run_ids.groupBy(*partition_keys, "stretch").agg(
        *exprs(
            "min(struct(created, trace_id)) AS opening",
            "count_if(NOT processed) AS file_count",
            "max(if(processed, created, NULL)) AS recovered",
        )
    )
    outage_end = f"coalesce(recovered, {literal(settings.now)})"
    return runs.where(f"file_count >= {min_files}").selectExpr(
        "opening.trace_id AS first_trace_id",
        *partition_keys,
        "opening.created AS began",
        "file_count",
        "recovered",
        f"{seconds_between('opening.created', outage_end)} AS outage_seconds",
    )


def compute_publish_lag(
    export: DataFrame,
    services: DataFrame,
    trace: DataFrame,
    partner: str,
    settings: Settings,
) -> DataFrame:
    """Compute the lag to the first processed file delivering each active airing to ``partner``, per streaming service.

    This is an as-of join, implemented as a union and a window to avoid joining every airing to every file. Rows are
    partitioned by service name and guide day and sorted newest first; each airing takes the oldest preceding file.
    """
    partition_keys = ["name_key", "guide_day"]
    airings = lookup(
        filter_live(export), get_streaming_services(services), "channel_id", "inner"
    ).selectExpr(
        *partition_keys,
        "date_inserted AS instant",
        "service_id",
        "broadcast_id",
        "unix_start_time",
    )
    processed_files = sent_files(
        trace.where(f"partner = {literal(partner)} AND {IS_PROCESSED}")
    )
    file_ranges = processed_files.selectExpr(
        "*", f"{parse_date('from_date')} AS first_day"
    )
    files = (
        lookup(
            file_ranges, airings.select(*partition_keys).distinct(), "name_key", "inner"
        )
        .where("datediff(guide_day, first_day) BETWEEN 0 AND day_count")
        .selectExpr(
            *partition_keys, "created AS instant", "struct(created, trace_id) AS file"
        )
    )
    combined = airings.unionByName(files, allowMissingColumns=True)
    # Files have a null broadcast_id, so they sort before airings with the same timestamp and can match them.
    matched = with_window_columns(
        combined,
        partition_keys,
        [descending_time_key("instant"), "broadcast_id"],
        carrier=min_preceding("file"),
    )
    local_start = to_local("unix_start_time", settings.utc_offset_seconds)
    return matched.where("file IS NULL").selectExpr(
        "service_id",
        "broadcast_id",
        "carrier.trace_id",
        f"{seconds_between('instant', 'carrier.created')} AS lag_seconds",
        f"coalesce(carrier.created < {local_start}, false) AS in_time",
    )
