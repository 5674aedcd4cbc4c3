"""Raw feed jobs: load supplier files, validate rows and record each airing's version history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from airgrid.functions.sql import literal
from airgrid.operators.bulk import is_bulk, apply_selection
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import first_per_group
from airgrid.operators.validation import IS_VALID, with_validation_errors
from airgrid.operators.versions import build_version_history
from airgrid.plans.context import Guide
from airgrid.plans.lookups import locate_airings
from airgrid.plans.runs import logged_run
from airgrid.session import FEW_PARTITIONS_CONF, lent_settings
from airgrid.sources.inbox import InboxFile, list_inbox, read_inbox
from airgrid.sources.scratch import materialize, scratch_scope
from airgrid.sources.tables import GUIDE_DAY, STAGING, DerivedColumn, Table
from airgrid.sources.warehouse import StagedWrite

Result = TypeVar("Result")

_VERSION_KEY = ["broadcast_id", "file_id"]
_FEED_WITHOUT_STATUS = Table("feed_file", STAGING.schema.replace(" status string,", ""))
_SOURCE_FILE_SCHEMA = "source_file string, source_path string, loaded_on date"

# Every file seen by a load, with its row counts or its rejection reason.
INBOX_FILES = Table(
    "inbox_files",
    f"{_SOURCE_FILE_SCHEMA}, size bigint, reason string, row_count bigint, unparsed_count bigint",
    key=("source_path",),
    part="loaded_on",
)
UNPARSED = Table(
    "feed_unparsed",
    f"{_SOURCE_FILE_SCHEMA}, unparsed string, {STAGING.schema}",
    key=("source_path",),
    part="loaded_on",
)
SCREENED = Table(
    "feed_screened",
    STAGING.schema,
    derived=DerivedColumn("is_valid", "boolean", IS_VALID),
    part="is_valid",
)
QUARANTINE = Table(
    "feed_quarantine",
    f"{STAGING.schema}, faults array<struct<column_name: string, reason: string, value_length: int>>",
    part=GUIDE_DAY,
    order=("broadcast_id",),
)
# Versions counted by the arrivals monitor. Duplicates share a timestamp, so deduplication only reads that day.
COUNTED_VERSIONS = Table(
    "feed_counted",
    "broadcast_id string, file_id string, stamp_hour timestamp_ntz, batch_id bigint, counted_on date",
    derived=DerivedColumn("stamp_day", "date", "date(stamp_hour)"),
    part="stamp_day",
)
# The latest known version of each airing. Pending versions that start beyond the horizon are the rows on hold.
LATEST_VERSIONS = Table(
    "feed_latest",
    f"{STAGING.schema}, feed string, start_day date",
    key=STAGING.key,
    part="start_day",
    order=STAGING.key,
)
VERSION_HISTORY = Table(
    "broadcast_versions",
    """broadcast_id string, version_no int, file_id string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, title_en string, change_type string,
    unix_start_time bigint, retimed boolean, retitled boolean""",
)


def load_feed_files(
    guide: Guide,
    folder: str,
    file_format: str,
    default_status: str | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Append the supplier files under ``folder`` to staging unchanged and return the loaded rows.

    Set ``default_status`` to supply a status for files without that column. Reloading a folder appends duplicates,
    which all downstream steps count once. With ``only_new``, append one row per version not already in staging.
    """
    with logged_run(guide, "load_feed") as run, scratch_scope(guide.spark):

        def append_to_staging(df: DataFrame) -> StagedWrite:
            run.step("write staging")
            locations = locate_airings(guide.warehouse, df)
            if only_new:
                df = _select_new_versions(
                    df, guide.warehouse.open(STAGING, locations.days).rows
                )
            return guide.warehouse.append(STAGING, df)

        run.step("check files")
        loaded = ingest_files(
            guide,
            list_inbox(guide.spark, folder),
            file_format,
            default_status,
            append_to_staging,
        )
        run.count(loaded.count)
    return loaded.rows


def _select_new_versions(df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each version that is not in ``staging_df``."""

    def deduplicate(incoming_df: DataFrame) -> DataFrame:
        new_df = lookup(
            incoming_df,
            staging_df.select(*_VERSION_KEY).distinct(),
            _VERSION_KEY,
            "left_anti",
            nulls_match=True,
        )
        return first_per_group(new_df, _VERSION_KEY, ["source_path"])

    return (
        apply_selection(materialize(df), deduplicate)
        if is_bulk(df)
        else deduplicate(df)
    )


def ingest_files(
    guide: Guide,
    files: Sequence[InboxFile],
    file_format: str,
    default_status: str | None,
    write_rows: Callable[[DataFrame], Result],
) -> Result:
    """Pass the parsed rows of ``files`` to ``write_rows``, then log each file in ``inbox_files`` as loaded or rejected.

    Malformed records are written to ``feed_unparsed`` with their file name and any fields that could be parsed.
    """
    input_table = STAGING if default_status is None else _FEED_WITHOUT_STATUS
    records_df, file_results_df = read_inbox(
        guide.spark, input_table, files, file_format
    )
    if default_status is not None:
        records_df = records_df.selectExpr("*", f"{literal(default_status)} AS status")
    loaded_on = f"{literal(guide.settings.today)} AS loaded_on"
    guide.warehouse.merge(
        UNPARSED, records_df.where("unparsed IS NOT NULL").selectExpr("*", loaded_on)
    )
    result = write_rows(records_df.where("unparsed IS NULL"))
    guide.warehouse.merge(INBOX_FILES, file_results_df.selectExpr("*", loaded_on))
    return result


def get_rejected_files(guide: Guide) -> DataFrame:
    """Return the files that were rejected entirely on their latest load attempt."""
    return guide.read(INBOX_FILES, "reason IS NOT NULL")


def screen_feed(guide: Guide) -> DataFrame:
    """Validate all staging rows in one pass, quarantine the invalid ones and return the stored valid rows."""
    with logged_run(guide, "screen_feed") as run:
        run.step("check rows")
        with lent_settings(guide.spark, FEW_PARTITIONS_CONF):
            screened = guide.warehouse.replace(
                SCREENED, guide.read(STAGING), counted="is_valid"
            )
        run.step("set invalid rows aside")
        draft_quarantine(guide, screened.rows.where("NOT is_valid")).publish()
        run.count(screened.count)
    return screened.rows.where("is_valid").drop("is_valid")


def draft_quarantine(guide: Guide, invalid: DataFrame) -> StagedWrite:
    """Stage a write of full invalid rows and their errors, skipping versions already quarantined for the same day."""
    if guide.warehouse.exists(QUARANTINE):
        days = [
            day
            for (day,) in invalid.selectExpr(f"string({GUIDE_DAY.expression})")
            .distinct()
            .collect()
        ]
        existing_keys_df = (
            guide.warehouse.open(QUARANTINE, days).rows.select(*_VERSION_KEY).distinct()
        )
        invalid = lookup(
            invalid, existing_keys_df, _VERSION_KEY, "left_anti", nulls_match=True
        )
    return guide.warehouse.no_files(QUARANTINE).draft(with_validation_errors(invalid))


def record_version_history(guide: Guide) -> DataFrame:
    """Rebuild the version history of every airing in staging and return the stored rows."""
    with logged_run(guide, "version_history") as run:
        run.step("write history")
        history = guide.warehouse.replace(
            VERSION_HISTORY, build_version_history(guide.read(STAGING), guide.settings)
        )
        run.count(history.count)
    return history.rows
