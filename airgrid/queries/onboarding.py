"""Channel onboarding queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators.joins import lookup
from airgrid.operators.onboarding import explode_channel_texts
from airgrid.plans import onboarding
from airgrid.queries.snapshot import open_snapshot
from airgrid.sources.tables import CHANNEL_REQUESTS, CHANNELS


def onboard_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all channel requests and return each outcome with the channel and service written for it."""
    guide = open_snapshot(spark, data_dir)
    result = onboarding.onboard_channels(guide, guide.read(CHANNEL_REQUESTS))
    new_services = result.services.join(result.channels, "channel_id")
    return lookup(result.outcomes, new_services, ["channel_id", "service_id"]).select(
        *result.outcomes.columns,
        "service_name",
        "service_type",
        "ott_enabled",
        "web_enabled",
        "home_made",
        "sat_enabled",
        "sending_updated",
        "feed_source",
        "logo_url",
        "ott_group",
    )


def onboard_zap_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all channel requests and return each new channel's zap number per set-top box type."""
    guide = open_snapshot(spark, data_dir)
    result = onboarding.onboard_channels(guide, guide.read(CHANNEL_REQUESTS))
    services = result.outcomes.join(result.services, ["channel_id", "service_id"])
    return services.selectExpr(
        "request_id", "inline(zaps)", "channel_id", "service_name", "service_type"
    )


def onboard_channel_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all channel requests and return the texts of both existing and new channels."""
    guide = open_snapshot(spark, data_dir)
    existing_texts = explode_channel_texts(guide.read(CHANNELS)).selectExpr(
        "*", "false AS is_new"
    )
    result = onboarding.onboard_channels(guide, guide.read(CHANNEL_REQUESTS))
    return existing_texts.unionByName(
        explode_channel_texts(result.channels).selectExpr("*", "true AS is_new")
    )
