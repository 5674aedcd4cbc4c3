"""Reports on job runs and failures, built from the job log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup

# Maps each count column in the run report to the kind of log entry a run needs in order to be counted.
_RUN_COUNTS = {
    "started": "start",
    "finished": "finish",
    "failed": "error",
    "skipped": "skipped",
}


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return each job's running status, run counts by outcome, rows processed and latest error.

    A job is running if its latest log entry is a start or a heartbeat from a long run.
    """
    runs = log.groupBy("job", "run_id").agg(
        *exprs(
            *(
                f"bool_or(kind = '{kind}') AS {name}"
                for name, kind in _RUN_COUNTS.items()
            ),
            "max(struct(created, log_id, kind)) AS line",
            "max(struct(created, log_id, row_count)) FILTER (WHERE kind = 'finish') AS finish",
            "max(struct(created, log_id, message)) FILTER (WHERE kind = 'error') AS error",
        )
    )
    return runs.groupBy("job").agg(
        *exprs(
            "(max(line).kind IN ('start', 'alive')) IS TRUE AS is_running",
            *(f"count(if({name}, run_id, NULL)) AS {name}" for name in _RUN_COUNTS),
            "sum(if(run_id IS NULL, 0, greatest(finish.row_count, 0))) AS rows_done",
            "max(error).message AS last_error",
            "max(error).created AS last_error_at",
        )
    )


def rank_failure_steps(log: DataFrame) -> DataFrame:
    """Rank each job's failing steps and error codes by the number of failed runs."""
    step_expr = "if(contains(message, ': '), substring_index(message, ': ', 1), 'unknown') AS step"
    failures = (
        log.where("kind = 'error'")
        .groupBy("job", *exprs(step_expr), "log_code")
        .agg(
            *exprs(
                "count(*) AS line_count",
                "count(DISTINCT run_id) AS run_count",
                "min(created) AS first_seen",
                "max(created) AS last_seen",
            )
        )
    )
    # Rank the distinct run counts to keep the window small: n log entries yield at most about sqrt(2n) of them.
    cumulative_count = "sum(count) OVER (PARTITION BY job ORDER BY run_count DESC)"
    ranks = (
        failures.groupBy("job", "run_count")
        .count()
        .selectExpr(
            "job", "run_count", f"CAST({cumulative_count} - count + 1 AS INT) AS place"
        )
    )
    return lookup(failures, ranks, ["job", "run_count"])
