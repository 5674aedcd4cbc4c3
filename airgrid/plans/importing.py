"""Import pending feed rows into the programme, airing and export tables.

New files are written concurrently and then committed one table at a time, and each of these steps is idempotent.
Staging is updated last, so an interrupted run leaves its rows pending and the next run picks them up. In a bulk import,
the export and staging writes, which account for most of the bytes, are deferred until their commit step so that an
interruption wastes neither.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from airgrid.functions.sql import literal, struct_of
from airgrid.operators import merging
from airgrid.operators.bulk import is_bulk, apply_selection
from airgrid.operators.joins import lookup
from airgrid.operators.repair import repair
from airgrid.operators.replay import get_last_imported_versions, simulate_daily_imports
from airgrid.operators.routing import (
    FEEDS,
    get_import_backlog,
    limit_by_earliest_start,
    route,
)
from airgrid.operators.versions import parse_feed_rows
from airgrid.plans import lookups
from airgrid.plans.context import Guide
from airgrid.plans.intake import QUARANTINE, draft_quarantine
from airgrid.plans.lookups import AiringLocations, locate_airings
from airgrid.plans.runs import PendingWrite, Run, logged_run
from airgrid.sources.scratch import materialize, materialize_with_totals, scratch_scope
from airgrid.sources.tables import (
    BROADCASTS,
    CHANNELS,
    EXPORT,
    GENRES,
    PROGRAMS,
    SERVICES,
    STAGING,
    DerivedColumn,
    Table,
)
from airgrid.sources.warehouse import StagedWrite, FileSet

# Records which version of an airing each run imported. A retried step may write duplicate entries.
IMPORT_LEDGER = Table(
    "import_ledger",
    "broadcast_id string, file_id string, feed string, program_code string, imported_at timestamp_ntz",
    part=DerivedColumn("imported_on", "date", "date(imported_at)"),
)

# The streamed versions that have been released for import.
IMPORT_QUEUE = Table(
    "import_queue",
    f"{STAGING.schema}, feed string, released_on date",
    part="released_on",
    order=STAGING.key,
)

# Columns modified by the repair step. Invalid rows are quarantined with their original values.
_REPAIRED_COLUMNS = ("channel_id", "genre_id", "program_id", "change_type")


@dataclass(frozen=True)
class ImportBatch:
    """The repaired rows to import (one per airing), their counts by feed, and any invalid rows."""

    rows: DataFrame
    counts: dict[str, int]
    invalid: DataFrame | None


class LinkedBatch:
    """Repaired rows whose programme codes are resolved in one catalogue lookup. ``linked`` has their ``program_id``."""

    def __init__(self, guide: Guide, rows: DataFrame) -> None:
        self._warehouse = guide.warehouse
        self._rows = rows
        self._buckets, existing_programs = lookups.find_in_buckets(
            guide.warehouse, PROGRAMS, rows
        )
        self._ids = merging.assign_program_ids(
            rows, existing_programs, lookups.get_max_program_id(guide.warehouse) + 1
        )
        self.linked = merging.link_programs(rows, self._ids)

    def draft_programs(self, update_existing: bool = True) -> StagedWrite:
        """Stage a catalogue write that inserts new programmes and, if ``update_existing``, updates existing ones."""
        if self._warehouse.exists(lookups.MAX_PROGRAM_ID):
            lookups.reserve_program_ids(self._warehouse, self._ids)
        ids = self._ids if update_existing else self._ids.where("stored_origin IS NULL")
        affected_files = self._buckets.with_keys(ids)
        return affected_files.draft(
            affected_files.merged(merging.build_program_rows(self._rows, ids), ids)
        )


def run_import(
    guide: Guide,
    feeds: Sequence[str] = FEEDS,
    limit: int | None = None,
    arrivals: DataFrame | None = None,
) -> int:
    """Import the ready rows of ``feeds`` and return the row count. Only the affected day partitions are rewritten.

    ``limit`` caps the rows per feed, earliest start day first. ``arrivals`` are feed rows not yet in staging. If given,
    only their airings are read and imported, and the rows are added to staging, ready or not, in the final step.
    """
    warehouse = guide.warehouse
    with logged_run(guide, *(f"import_{feed}" for feed in feeds)) as run, scratch_scope(
        guide.spark
    ):
        run.step("select rows")
        if arrivals is None:
            airings = None
            staged, versions = _find_pending_versions(guide, feeds)
        else:
            lookups.ensure_lookups(warehouse)
            arrivals = materialize(STAGING.conform(arrivals))
            airings = locate_airings(warehouse, arrivals)
            staged = airings.files(STAGING)
            versions = materialize(
                merging.append_new_versions(airings.among(staged.rows), arrivals)
            )
        batch = select_batch(guide, versions, feeds, limit)

        quarantine_steps = {}
        staging_steps = {}
        is_bulk_import = is_bulk(versions)
        schedule_write = partial if is_bulk_import else run.start
        if batch.invalid is not None:
            quarantine_steps["set invalid rows aside"] = run.start(
                draft_quarantine, guide, batch.invalid
            )
        if airings is not None:
            marked_versions = merging.mark_imported(versions, batch.rows)
            staging_steps["mark staging"] = schedule_write(
                staged.draft, marked_versions, kept=staged.without(airings.ids)
            )
        elif batch.counts:
            staging_steps["mark staging"] = schedule_write(
                draft_marked_staging, staged, batch.rows
            )
        merge_steps = (
            _start_merging(guide, run, batch.rows, airings, is_bulk_import)
            if batch.counts
            else {}
        )
        run.publish_in_turn(quarantine_steps | merge_steps | staging_steps)
        for feed, row_count in batch.counts.items():
            run.count(row_count, f"import_{feed}")
    return sum(batch.counts.values())


def rebuild_from_feed(guide: Guide) -> DataFrame:
    """Rebuild lost programme, airing and export tables by simulating daily imports of the staged feed.

    Returns each imported airing's import count, first and last import dates, and last imported ``file_id``.
    """
    with logged_run(guide, "import_replay") as run:
        run.step("select rows")
        staging = guide.read(STAGING)
        imports, totals = materialize_with_totals(
            simulate_daily_imports(staging, guide.settings), airings="count(*)"
        )
        end_of_day = (
            "CAST(last_import AS TIMESTAMP_NTZ) + INTERVAL '23:59:59' HOUR TO SECOND"
        )
        imported_at = f"least({end_of_day}, {literal(guide.settings.now)})"
        versions = parse_feed_rows(
            get_last_imported_versions(staging, imports, guide.settings), guide.settings
        ).drop("is_valid")
        rows = materialize(
            repair_for_import(
                guide, versions.selectExpr("*", "'replay' AS feed"), imported_at
            )
        )
        run.publish_in_turn(_start_merging(guide, run, rows))
        run.count(totals["airings"])
    return imports


def select_batch(
    guide: Guide,
    staging: DataFrame,
    feeds: Sequence[str] = FEEDS,
    limit: int | None = None,
) -> ImportBatch:
    """Select and repair the ready rows of ``staging``. Bulk input is filtered first to avoid shuffling text columns."""

    def select_due(df: DataFrame) -> DataFrame:
        return get_import_backlog(df, guide.settings, feeds).where(
            "state IN ('ready', 'invalid')"
        )

    if limit is not None:
        ready_rows = get_import_backlog(staging, guide.settings, feeds).where(
            "state = 'ready'"
        )
        priority_ids = materialize(
            limit_by_earliest_start(ready_rows, limit).select("broadcast_id")
        )
        staging = materialize(
            lookup(staging, priority_ids, "broadcast_id", "left_semi")
        )
    pending = (
        route(apply_selection(staging, select_due), guide.settings, feeds)
        if is_bulk(staging)
        else select_due(staging)
    )
    repaired, counts = materialize_with_totals(
        repair_for_import(
            guide, pending.selectExpr("*", f"{struct_of(_REPAIRED_COLUMNS)} AS sent")
        ),
        invalid="count_if(state = 'invalid')",
        **{feed: f"count_if(feed = '{feed}')" for feed in feeds},
    )
    has_invalid = counts.pop("invalid") > 0
    invalid = (
        repaired.where("state = 'invalid'")
        .drop(*_REPAIRED_COLUMNS)
        .select("*", "sent.*")
        if has_invalid
        else None
    )
    return ImportBatch(
        repaired.where("state = 'ready'"),
        {feed: count for feed, count in counts.items() if count},
        invalid,
    )


def repair_for_import(
    guide: Guide, rows: DataFrame, imported_at: str | None = None
) -> DataFrame:
    """Repair parsed feed rows and add ``imported_at``, which defaults to ``settings.now``."""
    rows = repair(
        rows,
        guide.read(SERVICES),
        guide.read(CHANNELS),
        guide.read(GENRES),
        guide.settings,
    )
    return rows.selectExpr(
        "*", f"{imported_at or literal(guide.settings.now)} AS imported_at"
    )


def draft_broadcasts(
    airings: AiringLocations, rows: DataFrame, linked: DataFrame
) -> StagedWrite:
    existing_files = airings.files(BROADCASTS)
    return existing_files.draft(
        merging.build_broadcast_rows(linked, existing_files.rows),
        kept=existing_files.without(rows),
    )


def draft_export(
    airings: AiringLocations, rows: DataFrame, linked: DataFrame
) -> StagedWrite:
    existing_files = airings.files(EXPORT)
    return existing_files.draft(
        merging.build_export_rows(linked), kept=existing_files.without(rows)
    )


def draft_marked_staging(staged: FileSet, rows: DataFrame) -> StagedWrite:
    """Stage a write that marks the airings in ``rows`` as imported.

    Rows loaded after ``staged`` was opened remain pending.
    """
    affected_files = staged.with_keys(rows)
    if not is_bulk(affected_files.rows):
        return affected_files.draft(merging.mark_imported(affected_files.rows, rows))
    retained_rows, repaired_rows = merging.mark_imported_in_bulk(
        affected_files.rows, rows
    )
    return affected_files.draft(repaired_rows, kept=retained_rows)


def _find_pending_versions(
    guide: Guide, feeds: Sequence[str]
) -> tuple[FileSet, DataFrame]:
    """Return staging files and rows that cover every version of the airings to import or quarantine.

    Staging is sorted by status, so pending rows can be found without scanning imported ones. The lookup table then
    gives the day partitions containing those airings' other versions. Without it, this falls back to a full scan.
    """
    warehouse = guide.warehouse
    version_key = ["broadcast_id", "file_id"]
    staged = warehouse.open(STAGING)
    if staged.is_seed or not warehouse.exists(lookups.AIRING_DAYS):
        return staged, staged.rows

    routed = route(staged.rows.where("is_waiting"), guide.settings, feeds)
    pending = materialize(
        routed.select(*version_key, "broadcast_date", "guide_day", "state")
    )
    quarantined = (
        warehouse.open(QUARANTINE).stored.select(*version_key, "guide_day").distinct()
    )
    invalid = lookup(
        pending.where("state = 'invalid'"),
        quarantined,
        quarantined.columns,
        "left_anti",
        nulls_match=True,
    )
    due_ids = materialize(
        pending.where("state = 'ready'")
        .unionByName(invalid)
        .select("broadcast_id")
        .distinct()
    )

    filter_due = partial(
        lookup, table=due_ids, on="broadcast_id", how="left_semi", nulls_match=True
    )
    staged = warehouse.open(
        STAGING, locate_airings(warehouse, filter_due(pending)).days
    )
    return staged, (
        materialize(apply_selection(staged.rows, filter_due))
        if is_bulk(staged.rows)
        else filter_due(staged.rows)
    )


def _start_merging(
    guide: Guide,
    run: Run,
    rows: DataFrame,
    airings: AiringLocations | None = None,
    defer_export: bool = False,
) -> dict[str, PendingWrite]:
    """Schedule the merge writes and return them in commit order.

    Programmes are committed first, so that a stored airing never references a missing programme.
    """
    ledger_write = run.start(guide.warehouse.no_files(IMPORT_LEDGER).draft, rows)
    run.step("link programmes")
    airings = airings or locate_airings(guide.warehouse, rows)
    linked_batch = LinkedBatch(guide, rows)
    return {
        "merge programmes": run.start(linked_batch.draft_programs),
        "merge airings": run.start(
            draft_broadcasts, airings, rows, linked_batch.linked
        ),
        "refresh export": (partial if defer_export else run.start)(
            draft_export, airings, rows, linked_batch.linked
        ),
        "note versions": ledger_write,
    }
