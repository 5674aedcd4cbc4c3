"""Onboard requested channels in a batch, with the same result as processing the requests sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import is_blank, match_key
from airgrid.operators.joins import lookup
from airgrid.operators.lineup import with_name_key
from airgrid.operators.ordered import first_per_group, number_rows
from airgrid.settings import Settings


def accept_requests(
    requests: DataFrame, services: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the first request per unused name, with a sequence number (``nth``) and ids above all existing ones."""
    valid_requests = requests.where(f"NOT {is_blank('channel_name')}")
    keyed_requests = valid_requests.selectExpr(
        "*", f"{match_key('channel_name')} AS name_key"
    )
    deduplicated = first_per_group(keyed_requests, ["name_key"], ["request_id"])
    new_requests = lookup(
        deduplicated,
        with_name_key(services).select("name_key").distinct(),
        "name_key",
        "left_anti",
    )
    existing_ids = services.select("channel_id", "service_id").union(
        channels.selectExpr("channel_id", "NULL")
    )
    max_channel_id, max_service_id = existing_ids.selectExpr(
        "max(channel_id)", "max(service_id)"
    ).first()
    return number_rows(new_requests, ["request_id"], "nth").selectExpr(
        "*",
        f"nth + {max_channel_id or 0} AS channel_id",
        f"nth + {max_service_id or 0} AS service_id",
    )


def get_request_outcomes(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each request's outcome: 'DONE' (with the new ids), 'INVALID' (blank name) or 'EXISTS'."""
    outcome = f"""CASE WHEN service_id IS NOT NULL THEN 'DONE'
                       WHEN {is_blank('channel_name')} THEN 'INVALID'
                       ELSE 'EXISTS' END"""
    assigned_ids = accepted.select("request_id", "channel_id", "service_id")
    return requests.join(assigned_ids, "request_id", "left").selectExpr(
        "request_id", f"{outcome} AS outcome", "channel_id", "service_id"
    )


def build_new_channels(accepted: DataFrame) -> DataFrame:
    """Build a third-party channel with Vietnamese and English texts for each accepted request."""
    texts = ", ".join(
        f"struct('{lang}' AS lang, channel_name AS title, short_summary_{lang} AS short_summary, '' AS full_summary)"
        for lang in ("vi", "en")
    )
    return accepted.selectExpr(
        "channel_id",
        "'N' AS home_made",
        f"array({texts}) AS texts",
        "array() AS ott_denied_genres",
    )


def build_new_services(
    accepted: DataFrame, services: DataFrame, settings: Settings
) -> DataFrame:
    """Build a service per accepted request, with satellite disabled and the next number for each set-top box type.

    The collected list of box types is only as long as the ``zaps`` array of a single new service.
    """
    max_zap_numbers = (
        services.selectExpr("inline(zaps)")
        .where("stb_type IS NOT NULL")
        .groupBy("stb_type")
        .agg(*exprs("coalesce(max(zap_number), 0) AS highest"))
        .selectExpr("sort_array(collect_list(struct(stb_type, highest)))")
    )
    return accepted.withColumn("boxes", max_zap_numbers.scalar()).selectExpr(
        "service_id",
        "channel_id",
        "channel_name AS service_name",
        "service_type",
        "'' AS logo_url",
        "ott_enabled",
        "'N' AS sat_enabled",
        "web_enabled",
        f"{literal(settings.third_party_source)} AS feed_source",
        "'N' AS sending_updated",
        "'' AS ott_group",
        "transform(boxes, box -> struct(box.stb_type AS stb_type, box.highest + nth AS zap_number)) AS zaps",
    )


def explode_channel_texts(channels: DataFrame) -> DataFrame:
    """Return one row per channel and non-null text."""
    exploded = channels.selectExpr("channel_id", "explode(texts) AS text")
    return exploded.where("text IS NOT NULL").select("channel_id", "text.*")
