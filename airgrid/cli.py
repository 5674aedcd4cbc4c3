"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from airgrid.functions.text import match_key
from airgrid.operators.routing import FEEDS
from airgrid.plans.archive import archive_airings
from airgrid.plans.catalogue import build_title_index, merge_duplicate_programs
from airgrid.plans.context import Guide
from airgrid.plans.corrections import reassign_airings, recall_files, repair_tables
from airgrid.plans.daily_cycle import run_daily_cycle
from airgrid.plans.destinations import DESTINATION_TYPES, publish_to_destinations
from airgrid.plans.importing import rebuild_from_feed, run_import
from airgrid.plans.intake import load_feed_files, record_version_history, screen_feed
from airgrid.plans.json_export import JsonExport, publish_json
from airgrid.plans.onboarding import onboard_channels
from airgrid.plans.retention import apply_retention
from airgrid.plans.store import gather_small_files, migrate, reindex
from airgrid.plans.trace_upkeep import expire_trace, record_answers
from airgrid.plans.web_export import publish_web, publish_web_csv
from airgrid.plans.xml_export import publish_xml
from airgrid.session import build_session
from airgrid.settings import Settings
from airgrid.sources.flat_files import FORMATS, read_files
from airgrid.sources.tables import (
    ANSWERS,
    CHANNEL_REQUESTS,
    EXPORT,
    JOB_LOG,
    STAGING,
    TRACE,
    Table,
)
from airgrid.sources.warehouse import Warehouse, find_seed_tables
from airgrid.streaming import changes, deliveries, feed, runs
from airgrid.streaming.runner import read_stream

# Maps each streaming job name to its function and input table.
_STREAMING_JOBS = {
    "import": (feed.import_continuously, STAGING),
    "hold-early-rows": (feed.hold_early_rows, STAGING),
    "arrivals": (feed.count_arrivals, STAGING),
    "xml": (changes.keep_xml_current, EXPORT),
    "unsent-changes": (changes.track_unsent_changes, EXPORT),
    "bursts": (changes.track_bursts, EXPORT),
    "delivery-state": (deliveries.track_delivery_state, TRACE),
    "ack-timeouts": (deliveries.watch_ack_timeouts, TRACE),
    "runs": (runs.monitor_runs, JOB_LOG),
}
_ACCEPTED_NAMES = Table("accepted_names", "channel_name string, channel_id bigint")
_INTERVAL_HELP = (
    "keep running at this interval, such as '1 minute' (default: catch up and end)"
)
_FOLDER_HELP = "where the files go (default: a subfolder of the outbound folder)"
_STATUS_HELP = (
    "the files have no status column; give their rows this one, such as 0 for waiting"
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, root, seed, outbound = (
        options.pop(name) for name in ("job", "warehouse", "seed", "outbound")
    )
    settings = load_settings(options.pop("settings"), options.pop("now"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airgrid").setLevel(logging.INFO)
    spark = build_session("airgrid")
    warehouse = Warehouse(spark, root, find_seed_tables(spark, seed) if seed else None)
    job(Guide(warehouse, outbound or f"{warehouse.root}/outbound", settings), **options)


def load_settings(path: Path | None, now: datetime | None) -> Settings:
    """Load :class:`Settings` from a TOML file keyed by field name. ``now`` defaults to the current local time."""
    config = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    offset = timedelta(
        seconds=config.get("utc_offset_seconds", Settings.utc_offset_seconds)
    )
    return Settings(
        now or (datetime.now(UTC) + offset).replace(tzinfo=None, microsecond=0),
        **config,
    )


def _publish_json(guide: Guide, **request) -> None:
    publish_json(guide, JsonExport(**request))


def _record_answers(guide: Guide, folder: str, file_format: str) -> None:
    record_answers(
        guide, read_files(guide.spark, ANSWERS, folder, file_format, strict=False)
    )


def _run_daily_cycle(guide: Guide, partners: Sequence[str], days: int) -> None:
    run_daily_cycle(guide, [JsonExport(partner, days) for partner in partners], days)


def _deliver(guide: Guide, destinations: Path) -> None:
    config = tomllib.loads(destinations.read_text(encoding="utf-8"))
    exports = {
        name: DESTINATION_TYPES[options.pop("outlet")](**options)
        for name, options in config.items()
    }
    if failures := publish_to_destinations(guide, exports):
        raise SystemExit(f"could not serve {', '.join(failures)}")


def _onboard(guide: Guide) -> None:
    onboard_channels(guide, guide.read(CHANNEL_REQUESTS)).outcomes.groupBy(
        "outcome"
    ).count().show()


def _repair(guide: Guide) -> None:
    repair_tables(guide).groupBy("problems", "repaired").count().show(truncate=False)


def _recall(guide: Guide, file_ids: Sequence[str]) -> None:
    files_df = guide.spark.createDataFrame(
        [(file_id,) for file_id in file_ids], "file_id string"
    )
    recall_files(guide, files_df).groupBy("outcome").count().show()


def _reassign(guide: Guide, names: str) -> None:
    accepted_df = read_files(guide.spark, _ACCEPTED_NAMES, names, "csv")
    mapping_df = accepted_df.selectExpr(
        f"{match_key('channel_name')} AS name_key", "channel_id"
    )
    reassign_airings(guide, mapping_df).groupBy("moved").count().show()


def _archive(guide: Guide, folder: str, keep_days: int) -> None:
    archive_airings(guide, Warehouse(guide.spark, folder), keep_days)


def _watch(
    guide: Guide,
    folder: str,
    file_format: str,
    every: str | None,
    default_status: str | None,
) -> None:
    feed.import_arriving_files(
        guide, folder, file_format, every, default_status
    ).awaitTermination()


def _run_stream(
    guide: Guide, name: str, folder: str, every: str | None, files_per_batch: int | None
) -> None:
    job, table = _STREAMING_JOBS[name]
    job(
        guide, read_stream(guide.spark, table, folder, files_per_batch), every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airgrid", description="Import, check and publish television schedules."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder in which the jobs keep their tables"
    )
    parser.add_argument(
        "--seed",
        help="folder of <table>.parquet data to start from, until migrated; it is only read",
    )
    parser.add_argument(
        "--outbound",
        help="folder for published files (default: outbound in the warehouse)",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="TOML file with business rules and export switches",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="local time of the run (default: the present)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable[..., object], summary: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_arg = add_command("load", load_feed_files, "append supplier files to staging")
    add_arg("folder")
    add_arg("--format", dest="file_format", choices=FORMATS, default="csv")
    add_arg("--default-status", help=_STATUS_HELP)
    add_arg(
        "--only-new",
        action="store_true",
        help="add only the versions that staging lacks",
    )

    add_arg = add_command("import", run_import, "import the ready feed rows")
    add_arg("--feeds", nargs="+", choices=FEEDS, default=FEEDS)
    add_arg(
        "--limit", type=int, help="take only this many of each feed's most urgent rows"
    )

    add_arg = add_command("publish-web", publish_web, "rebuild the web tables")
    add_arg("--days", type=int)
    add_arg("--source")
    add_arg("--site", type=int, help="rebuild only this site's rows")

    add_arg = add_command(
        "publish-csv", publish_web_csv, "hand the web tables over as CSV"
    )
    add_arg("--folder", help=_FOLDER_HELP)

    add_arg = add_command("publish-xml", publish_xml, "write the set-top boxes' files")
    add_arg("--days", type=int)
    add_arg("--source")
    add_arg("--name")
    add_arg("--folder", help=_FOLDER_HELP)

    add_arg = add_command(
        "publish-json", _publish_json, "send a streaming partner's files"
    )
    add_arg("partner")
    add_arg("--days", type=int)
    for flag in ("--force", "--purge", "--remove-deleted"):
        add_arg(flag, action="store_true")
    for service_filter in ("--source", "--group", "--name", "--service-type"):
        add_arg(service_filter)
    add_arg("--folder", help=_FOLDER_HELP)

    add_arg = add_command(
        "deliver", _deliver, "serve several outlets, each in its own folder"
    )
    add_arg(
        "destinations",
        type=Path,
        help="TOML file with a table per destination: its outlet, folder and terms",
    )

    add_arg = add_command(
        "expire-trace",
        expire_trace,
        "expire old delivery records with their events and answers",
    )
    add_arg("--keep-days", type=int, default=3)

    add_arg = add_command(
        "answers",
        _record_answers,
        "record the partners' answers (trace_id, ack, ack_time)",
    )
    add_arg("folder")
    add_arg("--format", dest="file_format", choices=FORMATS, default="csv")

    add_arg = add_command(
        "daily-cycle", _run_daily_cycle, "import, expire and publish to every outlet"
    )
    add_arg("--partners", nargs="*", default=())
    add_arg("--days", type=int, default=7)

    add_arg = add_command(
        "watch", _watch, "load and import the supplier files that arrive in a folder"
    )
    add_arg("folder")
    add_arg("--format", dest="file_format", choices=FORMATS, default="csv")
    add_arg("--default-status", help=_STATUS_HELP)
    add_arg("--every", help=_INTERVAL_HELP)

    add_arg = add_command(
        "stream",
        _run_stream,
        "run a streaming job on the Parquet files that arrive in a folder",
    )
    add_arg("name", choices=_STREAMING_JOBS)
    add_arg("folder")
    add_arg("--every", help=_INTERVAL_HELP)
    add_arg("--files-per-batch", type=int)

    add_arg = add_command(
        "recall", _recall, "take supplier files back out of the guide"
    )
    add_arg("file_ids", nargs="+")

    add_arg = add_command(
        "reassign",
        _reassign,
        "put the airings of misspelt channel names on their channels",
    )
    add_arg("names", help="CSV file with the header channel_name,channel_id")

    add_arg = add_command(
        "archive",
        _archive,
        "move long-past airings and disused programmes to an archive",
    )
    add_arg("folder")
    add_arg("--keep-days", type=int, default=30)

    add_command(
        "migrate", migrate, "copy the seed's tables into the warehouse and check them"
    )
    add_command(
        "reindex",
        reindex,
        "rebuild the lookup tables after rows were added by other means",
    )
    add_command("gather-files", gather_small_files, "rewrite many small files as few")
    add_command(
        "repair", _repair, "import the airings again about which the tables disagree"
    )
    add_command(
        "screen", screen_feed, "sort staging into valid rows and the quarantine"
    )
    add_command(
        "history", record_version_history, "rebuild every airing's version history"
    )
    add_command("rebuild", rebuild_from_feed, "rebuild lost tables from the raw feed")
    add_command(
        "release",
        feed.release_due_rows,
        "queue the held rows that the horizon has reached",
    )
    add_command("expire", apply_retention, "expire old rows")
    add_command("onboard", _onboard, "set up the requested channels")
    add_command(
        "merge-programs", merge_duplicate_programs, "merge programmes that share a code"
    )
    add_command("index-titles", build_title_index, "rebuild the title search index")
    return parser
