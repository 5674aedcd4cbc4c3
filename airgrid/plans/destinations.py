"""Publish to multiple destinations in one run, each with its own folder and options."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target

from airgrid.plans.context import Guide
from airgrid.plans.json_export import JsonExport, publish_json
from airgrid.plans.runs import RunStopped, logged_run
from airgrid.plans.web_export import publish_web, publish_web_csv
from airgrid.plans.xml_export import publish_xml

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class XmlExport:
    """Options for the set-top box XML export. ``source`` and ``name`` filter the channels."""

    folder: str | None = None
    days: int | None = None
    source: str | None = None
    name: str | None = None


@dataclass(frozen=True)
class WebExport:
    """Options for rebuilding the web tables and exporting them as CSV."""

    folder: str | None = None
    days: int | None = None
    source: str | None = None


Destination = JsonExport | XmlExport | WebExport
DESTINATION_TYPES = {"json": JsonExport, "xml": XmlExport, "web": WebExport}


def publish_to_destinations(
    guide: Guide, destinations: Mapping[str, Destination]
) -> dict[str, Exception]:
    """Publish to each destination and return any exceptions, keyed by destination name.

    A failure is logged as a run of the ``serve_<name>`` job and does not block the other destinations. A disabled
    export only produces a log entry.

    Export types run concurrently. Destinations of the same type share tables, so they run sequentially.
    """
    folders = [
        destination.folder.rstrip("/")
        for destination in destinations.values()
        if destination.folder
    ]
    if len(set(folders)) < len(folders):
        raise ValueError("each destination needs a folder of its own")

    by_type: dict[type, dict[str, Destination]] = {}
    for name, destination in destinations.items():
        by_type.setdefault(type(destination), {})[name] = destination
    with ThreadPoolExecutor(len(DESTINATION_TYPES)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(guide.spark)(_publish_sequentially),
                guide,
                group,
            )
            for group in by_type.values()
        ]
    failures = {
        name: error for future in futures for name, error in future.result().items()
    }
    return {name: failures[name] for name in destinations if name in failures}


def _publish_sequentially(
    guide: Guide, destinations: Mapping[str, Destination]
) -> dict[str, Exception]:
    failures = {}
    for name, destination in destinations.items():
        try:
            with logged_run(guide, f"serve_{name}") as run:
                run.step("publish")
                _publish_to_destination(guide, destination)
        except RunStopped:
            raise
        except Exception as error:
            logger.exception("%s could not be served", name)
            failures[name] = error
    return failures


def _publish_to_destination(guide: Guide, destination: Destination) -> None:
    match destination:
        case JsonExport():
            publish_json(guide, destination)
        case XmlExport():
            publish_xml(guide, **asdict(destination))
        case WebExport(folder, days, source):
            publish_web(guide, days, source)
            publish_web_csv(guide, folder)
        case _:
            raise TypeError(f"not a destination: {destination!r}")
