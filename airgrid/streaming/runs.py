"""Streaming job that tracks job runs from incoming log events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airgrid.operators.runs import pair_run_events
from airgrid.plans.context import Guide
from airgrid.sources.tables import Table
from airgrid.streaming.runner import start_job

JOB_RUNS = Table(
    "job_runs",
    "job string, run_id bigint, started timestamp_ntz, ended timestamp_ntz, ending string, row_count bigint",
    key=("job", "run_id"),
)


def monitor_runs(
    guide: Guide, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per run, pairing its start event with its first terminal event regardless of arrival order."""

    def upsert_runs(guide: Guide, runs_df: DataFrame, batch_id: int) -> None:
        guide.warehouse.merge(JOB_RUNS, runs_df)

    return start_job(
        guide, "monitor_runs", pair_run_events(log), upsert_runs, every, own=(JOB_RUNS,)
    )
