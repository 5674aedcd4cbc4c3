"""Maintenance jobs for the programme catalogue and its search index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.operators.catalogue import duplicate_codes, remap_duplicate_ids
from airgrid.operators.joins import lookup
from airgrid.operators.search import build_title_postings
from airgrid.plans.context import Guide
from airgrid.plans.runs import logged_run
from airgrid.sources.scratch import materialize_with_totals
from airgrid.sources.tables import BROADCASTS, EXPORT, PROGRAMS, Table
from airgrid.sources.warehouse import FileSet

TITLE_INDEX = Table(
    "title_index",
    "word string, broadcast_id string, channel_id bigint, program_id bigint, unix_start_time bigint",
)


def merge_duplicate_programs(guide: Guide) -> DataFrame:
    """Deduplicate programmes by code and return the removed ones with their ``survivor_id``.

    Airings are remapped first, so an interrupted run leaves the duplicates in the catalogue for the next run to find.
    """
    with logged_run(guide, "merge_programs") as run:
        run.step("find duplicates")
        duplicates, totals = materialize_with_totals(
            duplicate_codes(guide.read(PROGRAMS)), removed="count(*)"
        )

        def find_affected_files(table: Table) -> FileSet:
            return guide.warehouse.open(table).holding(
                lambda df: lookup(df, duplicates, "program_id", "left_semi")
            )

        if totals["removed"]:
            for table in (BROADCASTS, EXPORT):
                run.step(f"relink {table.name}")
                airing_files = find_affected_files(table)
                airing_files.replace(remap_duplicate_ids(airing_files.rows, duplicates))
            run.step("remove duplicates")
            program_files = find_affected_files(PROGRAMS)
            program_files.replace(
                program_files.rows.join(duplicates, "program_id", "left_anti")
            )
        run.count(totals["removed"])
    return duplicates


def build_title_index(guide: Guide) -> DataFrame:
    """Rebuild and return the title index, which is stored sorted by word so that searches can skip most files."""
    with logged_run(guide, "title_index") as run:
        run.step("write index")
        sort_keys = ("word", "unix_start_time", "broadcast_id")
        postings = build_title_postings(guide.read(EXPORT), guide.settings)
        index = guide.warehouse.replace(
            TITLE_INDEX,
            postings.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        )
        run.count(index.count)
    return index.rows
