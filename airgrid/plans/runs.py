"""Run tracking in the job log: each run's start, followed by its row count or the step that failed."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from datetime import timedelta
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException

from airgrid.functions.sql import exprs, is_in, literal
from airgrid.plans.context import Guide
from airgrid.sources.tables import JOB_LOG
from airgrid.sources.warehouse import StagedWrite

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# A staged write in progress, or a function that stages it on demand.
PendingWrite = Future[StagedWrite] | Callable[[], StagedWrite]

# These jobs rewrite the same tables, so they must not run concurrently.
_CORE_JOBS = frozenset(
    """import_inhouse import_national import_third_party import_replay retention merge_programs repair_tables
    recall_files reassign_airings archive_airings reindex gather_files""".split()
)

_MAX_THREADS = 8


class RunStopped(RuntimeError):
    """The run was asked to stop before one of its steps."""


class AlreadyRunning(RuntimeError):
    """Another run that writes the same tables is in progress."""


class Run:
    """A single run of one or more jobs that succeed or fail together."""

    def __init__(self, guide: Guide, jobs: Sequence[str]) -> None:
        self._guide = guide
        self._ids = {
            job: run_id for run_id, job in enumerate(jobs, start=time.time_ns())
        }
        self._row_counts = dict.fromkeys(jobs, 0)
        self.threads = ThreadPoolExecutor(_MAX_THREADS)
        self.current_step = "start"

    def step(self, name: str) -> None:
        """Begin the next step, or raise :class:`RunStopped` if a stop was requested."""
        self.current_step = name
        if self._guide.stop_requested and self._guide.stop_requested(name):
            raise RunStopped("stopped on request")
        logger.info("%s: %s", ", ".join(self._ids), name)

    def start(self, func: Callable[..., Result], *args, **kwargs) -> Future[Result]:
        """Run ``func`` in a background thread so that one job's straggler tasks do not leave the cluster idle."""
        thread_target = inheritable_thread_target(self._guide.spark)(func)
        return self.threads.submit(copy_context().run, thread_target, *args, **kwargs)

    def together(self, steps: Mapping[str, Callable[[], Result]]) -> list[Result]:
        """Run independent steps concurrently."""
        futures = {}
        for name, func in steps.items():
            self.step(name)
            futures[name] = self.start(func)
        return self._results(futures)

    def publish_in_turn(self, pending_writes: Mapping[str, PendingWrite]) -> None:
        """Wait for all background writes to be staged, then publish each write in order as its own step.

        If a background write fails, no table is modified. A callable is only invoked in its own step, so a run that
        ends earlier avoids writing files it would never publish.
        """
        self._results(
            {
                name: write
                for name, write in pending_writes.items()
                if isinstance(write, Future)
            }
        )
        for name, write in pending_writes.items():
            self.step(name)
            (write.result() if isinstance(write, Future) else write()).publish()

    def _results(self, futures: Mapping[str, Future[Result]]) -> list[Result]:
        wait(futures.values())
        for name, future in futures.items():
            if future.exception():
                self.current_step = name
                raise future.exception()
        return [future.result() for future in futures.values()]

    def count(self, row_count: int, job: str | None = None) -> None:
        """Add ``row_count`` to the total for ``job``, which defaults to the run's first job."""
        self._row_counts[job or next(iter(self._ids))] += row_count

    def log(
        self, kind: str, code: str | None = None, message: str | None = None
    ) -> None:
        """Append one log record per job. Ids are timestamps, so concurrent jobs need no shared counter."""
        created = self._guide.wall_clock()
        records = [
            (
                log_id,
                run_id,
                job,
                kind,
                -1 if kind == "error" else self._row_counts[job],
                code,
                message,
                created,
            )
            for log_id, (job, run_id) in enumerate(
                self._ids.items(), start=time.time_ns()
            )
        ]
        self._guide.warehouse.append_records(JOB_LOG, created.date(), records)

    def has_rival(self) -> bool:
        """Return whether another unfinished run writes the same tables and recently logged a start or heartbeat.

        Only log files within the timeout window are read. Log ids come from the system clock, so the check works
        regardless of either run's ``now`` setting.
        """
        settings = self._guide.settings
        jobs = self._ids if _CORE_JOBS.isdisjoint(self._ids) else _CORE_JOBS
        heartbeat_cutoff = time.time() - settings.stuck_after_seconds
        start_cutoff = literal(
            settings.now - timedelta(seconds=settings.stuck_after_seconds)
        )
        is_alive = f"log_id >= {int(heartbeat_cutoff * 10**9)} OR (kind = 'start' AND created >= {start_cutoff})"
        is_open = f"any({is_alive}) AND every(kind IN ('start', 'alive')) AS is_open"
        log_df = self._guide.warehouse.read_recent(JOB_LOG, heartbeat_cutoff)
        other_runs_df = log_df.where(
            f"{is_in('job', jobs)} AND NOT {is_in('run_id', self._ids.values())}"
        )
        return (
            not other_runs_df.groupBy("job", "run_id")
            .agg(*exprs(is_open))
            .where("is_open")
            .isEmpty()
        )

    @contextmanager
    def heartbeat(self) -> Iterator[None]:
        """Log an 'alive' record three times per ``stuck_after_seconds`` so that the run is not treated as stale."""
        stop_event = threading.Event()

        def emit_heartbeats() -> None:
            while not stop_event.wait(self._guide.settings.stuck_after_seconds / 3):
                try:
                    self.log("alive", message=self.current_step)
                except Exception:
                    logger.exception(
                        "a heartbeat of %s could not be logged", ", ".join(self._ids)
                    )

        thread = threading.Thread(target=emit_heartbeats, daemon=True)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()


@contextmanager
def logged_run(guide: Guide, *jobs: str, exclusive: bool = False) -> Iterator[Run]:
    """Log the start and outcome of the enclosed block. Errors are logged and re-raised.

    On a shared guide, or if ``exclusive`` is set, raise :class:`AlreadyRunning` while a conflicting run is active.
    A run logs its start before checking for conflicts, so if two start simultaneously at most one proceeds.
    """
    run = Run(guide, jobs)
    run.log("start")
    if (exclusive or guide.is_shared) and run.has_rival():
        run.log("skipped", "BUSY", "another run is in progress")
        raise AlreadyRunning(f"{', '.join(jobs)} is already running")
    try:
        with run.heartbeat(), run.threads:
            yield run
    except BaseException as error:
        try:
            run.log("error", _get_error_code(error), f"{run.current_step}: {error}")
        except Exception:
            logger.exception("the failure of %s could not be logged", ", ".join(jobs))
        raise
    run.log("finish")


def log_export_disabled(guide: Guide, job: str) -> None:
    Run(guide, [job]).log("skipped", "SERV", "export is switched off")


def _get_error_code(error: BaseException) -> str:
    """Return ``STOP`` for a stopped run, otherwise the error's SQLSTATE, defaulting to ``HY000`` (general error)."""
    if isinstance(error, RunStopped):
        return "STOP"
    return (
        error.getSqlState() if isinstance(error, PySparkException) else None
    ) or "HY000"
