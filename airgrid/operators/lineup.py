"""Select the channels and services that each outlet carries.

An omitted optional filter still excludes nulls: a service with a null source, type, group or
name is not fully configured and is never published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import is_blank, match_key
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import row_position, with_window_columns

# Services whose name contains this marker are never sent to streaming partners.
_UNSENT_MARK = "usp"


def _column_predicate(column: str, value: str | None) -> str:
    return f"{column} IS NOT NULL" if value is None else f"{column} = {literal(value)}"


def _service_name_predicate(name: str | None) -> str:
    return (
        "service_name IS NOT NULL"
        if name is None
        else f"name_key = {match_key(literal(name))}"
    )


def with_name_key(services: DataFrame) -> DataFrame:
    return services.selectExpr("*", f"{match_key('service_name')} AS name_key")


def inhouse_channels(channels: DataFrame) -> DataFrame:
    return channels.where("home_made = 'Y'").select("channel_id")


def unlicensed_genres(channels: DataFrame) -> DataFrame:
    """Return the distinct channel and genre pairs that may not be streamed. In-house channels are unrestricted."""
    third_party = channels.where("home_made IS DISTINCT FROM 'Y'")
    return third_party.selectExpr(
        "channel_id", "explode(array_distinct(ott_denied_genres)) AS genre_id"
    )


def get_streaming_services(services: DataFrame) -> DataFrame:
    """Return the services enabled for streaming partners, with their ``name_key``."""
    return with_name_key(services).where(
        f"ott_enabled = 'Y' AND NOT contains(name_key, '{_UNSENT_MARK}')"
    )


def get_ott_services(
    services: DataFrame,
    source: str | None = None,
    group: str | None = None,
    name: str | None = None,
    service_type: str | None = None,
) -> DataFrame:
    """Return the streaming services that match the given JSON export filters."""
    filters = (
        _column_predicate("feed_source", source),
        _column_predicate("ott_group", group),
        _column_predicate("service_type", service_type),
        _service_name_predicate(name),
    )
    filtered = get_streaming_services(services).where(" AND ".join(filters))
    return filtered.select("service_id", "channel_id", "service_name", "name_key")


def get_satellite_channels(
    services: DataFrame, source: str | None = None, name: str | None = None
) -> DataFrame:
    """Return the channels for an XML export. ``xml_name`` comes from the channel's named service with the lowest id."""
    is_carried = f"sat_enabled = 'Y' AND {_column_predicate('feed_source', source)} AND {_service_name_predicate(name)}"
    return (
        with_name_key(services.where("service_name IS NOT NULL"))
        .groupBy("channel_id")
        .agg(
            *exprs(
                "min_by(service_name, service_id) AS xml_name",
                f"bool_or({is_carried}) AS carried",
            )
        )
        .where("carried")
        .drop("carried")
    )


def get_web_channels(services: DataFrame, source: str | None = None) -> DataFrame:
    """Return the channels that have a web-enabled service."""
    return (
        services.where(
            f"web_enabled = 'Y' AND {_column_predicate('feed_source', source)}"
        )
        .select("channel_id")
        .distinct()
    )


def build_set_top_box_lineups(services: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the numbered channel lineup for each set-top box type. ``clash`` flags duplicate channel numbers."""
    entries = (
        services.where("sat_enabled = 'Y'")
        .selectExpr(
            "service_id", "channel_id", "service_name", "inline(array_distinct(zaps))"
        )
        .where("stb_type IS NOT NULL AND zap_number IS NOT NULL")
    )
    zap_numbers = entries.groupBy("stb_type", "zap_number").agg(
        *exprs("count(*) > 1 AS clash")
    )
    ranked = with_window_columns(
        zap_numbers, ["stb_type"], ["zap_number"], position=row_position()
    )
    languages = ("vi", "en")
    titles = channels.selectExpr(
        "channel_id",
        *(
            f"get(filter(texts, text -> text.lang = '{lang}'), 0).title AS {lang}"
            for lang in languages
        ),
    )
    return lookup(
        lookup(entries, ranked, ["stb_type", "zap_number"]), titles, "channel_id"
    ).selectExpr(
        "stb_type",
        "zap_number",
        "service_id",
        "channel_id",
        "position",
        "clash",
        *(
            f"if({is_blank(lang)}, service_name, {lang}) AS title_{lang}"
            for lang in languages
        ),
    )
