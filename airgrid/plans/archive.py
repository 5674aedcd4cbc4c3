"""Archive old airings and unused programmes, which expiry does not remove.

The archive is a separate warehouse with ``broadcasts`` and ``programs`` tables. It contains the programme of every
archived airing, so it can be queried independently of the guide.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from airgrid.functions.sql import literal
from airgrid.operators.joins import with_match_flag, lookup
from airgrid.operators.versions import VERSION_TIMESTAMP, get_pending_rows
from airgrid.plans import lookups
from airgrid.plans.context import Guide
from airgrid.plans.runs import logged_run
from airgrid.sources.scratch import materialize_with_totals, scratch_scope
from airgrid.sources.tables import BROADCASTS, EXPORT, GUIDE_DAY, PROGRAMS, STAGING
from airgrid.sources.warehouse import StagedWrite, FileSet, Warehouse


def archive_airings(guide: Guide, archive: Warehouse, retention_days: int = 30) -> None:
    """Move airings whose guide day is more than ``retention_days`` ago, and unused programmes, to ``archive``.

    An airing is retained while it has an export row or a pending correction. Rows are upserted into the archive
    before they are deleted from the guide, so restarting an interrupted run neither loses nor duplicates rows.
    """
    warehouse = guide.warehouse
    cutoff = guide.settings.days_ago(retention_days)
    if archive.location == warehouse.location:
        raise ValueError("the archive needs a folder of its own")

    is_before_cutoff = f"guide_day < {literal(cutoff)}"
    with logged_run(guide, "archive_airings") as run, scratch_scope(guide.spark):
        run.step("find past airings")
        broadcasts = warehouse.open(BROADCASTS)
        export = guide.read(EXPORT)
        catalogue = warehouse.open(PROGRAMS)
        referenced_ids = export.select("broadcast_id").union(
            get_pending_rows(guide.read(STAGING)).select("broadcast_id")
        )
        old_airings = broadcasts.stored.where(is_before_cutoff).join(
            referenced_ids, "broadcast_id", "left_anti"
        )
        old_airings, airing_totals = materialize_with_totals(
            old_airings, count="count(*)", days=f"collect_set(string({GUIDE_DAY.name}))"
        )

        run.step("find disused programmes")
        retained_airings = broadcasts.rows.join(
            old_airings, "broadcast_id", "left_anti"
        )
        active_program_ids = retained_airings.select("program_id").union(
            export.select("program_id")
        )
        programs_to_archive, program_totals = materialize_with_totals(
            select_programs_to_archive(
                catalogue.rows, old_airings, active_program_ids, cutoff
            ),
            count="count(*)",
            retired="count_if(is_retired)",
        )

        steps = {}
        if program_totals["count"]:
            steps["archive programmes"] = run.start(
                _stage_upsert, archive.open(PROGRAMS), programs_to_archive
            )
        if airing_totals["count"]:
            # An archived airing may reference the highest programme id, which must not be reused for a new programme.
            lookups.reserve_program_ids(warehouse)
            steps["archive airings"] = run.start(
                _stage_upsert,
                archive.open(BROADCASTS, airing_totals["days"]),
                old_airings,
            )
            steps["remove airings"] = run.start(
                _stage_delete,
                warehouse.open(BROADCASTS, airing_totals["days"]),
                old_airings,
            )
        if program_totals["retired"]:
            steps["remove programmes"] = run.start(
                _stage_delete, catalogue, programs_to_archive.where("is_retired")
            )
        run.publish_in_turn(steps)
        run.count(airing_totals["count"] + program_totals["retired"])

        if airing_totals["count"] and warehouse.exists(lookups.AIRING_DAYS):
            run.step("forget past days")
            lookups.rebuild_airing_days(warehouse, is_before_cutoff)


def select_programs_to_archive(
    programs: DataFrame,
    old_airings: DataFrame,
    active_program_ids: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the programmes referenced by ``old_airings``, plus those to delete from the catalogue (``is_retired``).

    A programme is retired if it is not in ``active_program_ids`` and was last modified before ``cutoff``. The
    programme with the highest id is never retired.
    """
    (max_id,) = programs.selectExpr("max(program_id)").first()
    flagged = with_match_flag(
        programs,
        active_program_ids.select("program_id").distinct(),
        "program_id",
        "is_aired",
    )
    flagged = with_match_flag(
        flagged, old_airings.select("program_id").distinct(), "program_id", "was_aired"
    )
    is_retired = f"(NOT is_aired AND date({VERSION_TIMESTAMP}) < {literal(cutoff)} AND program_id < {literal(max_id)}) IS TRUE"
    return flagged.selectExpr("*", f"{is_retired} AS is_retired").where(
        "is_retired OR was_aired"
    )


def _stage_upsert(files: FileSet, rows: DataFrame) -> StagedWrite:
    affected_files = files.with_keys(rows)
    return affected_files.draft(affected_files.merged(rows))


def _stage_delete(files: FileSet, rows: DataFrame) -> StagedWrite:
    affected_files = files.with_keys(rows)
    key_columns = files.table.key
    return affected_files.draft(
        lookup(affected_files.rows, rows.select(*key_columns), key_columns, "left_anti")
    )
