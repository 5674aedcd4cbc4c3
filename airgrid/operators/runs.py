"""Aggregate job log events into runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.times import seconds_between
from airgrid.settings import Settings


def pair_run_events(log: DataFrame) -> DataFrame:
    """Pair each run's start with the time, kind (``ending``) and row count of its first terminal event.

    Supports streaming DataFrames.
    """
    terminal_event = "struct(created AS ended, log_id, kind AS ending, row_count)"
    return (
        log.where(
            "run_id IS NOT NULL AND created IS NOT NULL AND kind IN ('start', 'finish', 'error', 'skipped')"
        )
        .groupBy("job", "run_id")
        .agg(
            *exprs(
                "min(if(kind = 'start', created, NULL)) AS started",
                f"min(if(kind <> 'start', {terminal_event}, NULL)) AS closing",
            )
        )
        .select(
            "job",
            "run_id",
            "started",
            "closing.ended",
            "closing.ending",
            "closing.row_count",
        )
    )


def with_run_outcomes(runs: DataFrame, settings: Settings) -> DataFrame:
    """Add the duration and ``outcome`` to paired runs. Unfinished runs are 'running', or 'stuck' after the timeout."""
    stuck_cutoff = literal(
        settings.now - timedelta(seconds=settings.stuck_after_seconds)
    )
    return runs.selectExpr(
        "job",
        "run_id",
        "started",
        "ended",
        f"coalesce(ending, if(started < {stuck_cutoff}, 'stuck', 'running')) AS outcome",
        "row_count",
        f"{seconds_between('started', 'ended')} AS run_seconds",
    )
