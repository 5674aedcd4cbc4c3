"""Bulk onboarding of requested channels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airgrid.operators.onboarding import (
    accept_requests,
    build_new_channels,
    build_new_services,
    get_request_outcomes,
)
from airgrid.plans.context import Guide
from airgrid.plans.runs import logged_run
from airgrid.sources.tables import CHANNELS, SERVICES, Table

LAST_CHANNEL_IDS = Table("last_onboarded_channels", "channel_id bigint")


@dataclass(frozen=True)
class OnboardingResult:
    """Each request's outcome, and the channel and service rows that were written."""

    outcomes: DataFrame
    channels: DataFrame
    services: DataFrame


def onboard_channels(guide: Guide, requests_df: DataFrame) -> OnboardingResult:
    """Add a channel and a service for each request whose name is not already taken.

    The services table determines which names are taken, so it is written last. The new channel ids are recorded first:
    if a run stops between the channel and service writes, a retry reuses the ids and overwrites those channel rows.
    """
    with logged_run(guide, "onboard_channels") as run:
        run.step("check requests")
        services_df = guide.read(SERVICES)
        committed_channels_df = guide.read(CHANNELS).join(
            guide.read(LAST_CHANNEL_IDS), "channel_id", "left_anti"
        )
        accepted_df = accept_requests(requests_df, services_df, committed_channels_df)

        channel_files = guide.warehouse.open(CHANNELS).with_keys(accepted_df)
        services_future = run.start(
            guide.warehouse.no_files(SERVICES).draft,
            build_new_services(accepted_df, services_df, guide.settings),
        )
        run.publish_in_turn(
            {
                "note channel ids": run.start(
                    guide.warehouse.open(LAST_CHANNEL_IDS).draft, accepted_df
                ),
                "add channels": run.start(
                    channel_files.draft,
                    channel_files.merged(build_new_channels(accepted_df)),
                ),
                "add services": services_future,
            }
        )
        run.count(services_future.result().count)
    written_dfs = (
        guide.read(table).join(accepted_df, list(table.key), "left_semi")
        for table in (CHANNELS, SERVICES)
    )
    return OnboardingResult(
        get_request_outcomes(requests_df, accepted_df), *written_dfs
    )
