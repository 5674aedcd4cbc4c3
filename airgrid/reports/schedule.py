"""Reports on the schedule: listings, guide coverage and airtime breakdowns."""

from __future__ import annotations

from datetime import datetime, time
from fractions import Fraction

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.functions.times import DAY, descending_time_key, to_epoch
from airgrid.operators.airings import (
    AIR_SECONDS,
    filter_live,
    filter_timed,
    filter_upcoming,
)
from airgrid.operators.joins import lookup, with_group_aggregates
from airgrid.operators.lineup import unlicensed_genres
from airgrid.operators.set_similarity import find_similar_sets
from airgrid.settings import Settings
from airgrid.sources.scratch import materialize


def compute_guide_depth(
    services: DataFrame, export: DataFrame, settings: Settings
) -> DataFrame:
    """Count each channel's consecutive days of guide data from today, and its missing days within the horizon."""
    today = literal(settings.today)
    horizon_days = settings.horizon_days
    filled_days = (
        filter_live(export)
        .selectExpr("channel_id", f"datediff(guide_day, {today}) AS ahead")
        .distinct()
    )
    # One row per channel and day. Up to the first gap, the nth filled day from today is n - 1 days ahead.
    day_rank = "row_number() OVER (PARTITION BY channel_id ORDER BY if(ahead >= 0, ahead, NULL) NULLS LAST)"
    depths = (
        filled_days.selectExpr("*", f"ahead = {day_rank} - 1 AS unbroken")
        .groupBy("channel_id")
        .agg(
            *exprs(
                "CAST(count_if(unbroken) AS INT) AS unbroken",
                f"CAST(count_if(ahead BETWEEN 0 AND {horizon_days}) AS INT) AS in_horizon",
                "max(ahead) AS furthest",
            )
        )
    )
    return (
        services.select("channel_id")
        .distinct()
        .join(depths, "channel_id", "left")
        .selectExpr(
            "channel_id",
            f"date_add({today}, coalesce(unbroken, 0)) AS first_empty_day",
            "coalesce(unbroken, 0) AS days_ahead",
            f"{horizon_days + 1} - coalesce(in_horizon, 0) AS missing_days",
            f"date_add({today}, furthest) AS last_filled_day",
        )
    )


def get_now_and_next(
    services: DataFrame, export: DataFrame, settings: Settings
) -> DataFrame:
    """Return each channel's current and next airing. If several qualify, use the one starting closest to now."""
    now = settings.now_epoch
    candidate = f"""struct(abs(unix_start_time - {now}) AS gap, {descending_time_key('date_inserted')} AS age,
                        broadcast_id AS id, title_vi AS title, unix_start_time AS opens, unix_end_time AS closes)"""
    now_and_next = (
        filter_timed(export)
        .where(f"unix_end_time > {now}")
        .groupBy("channel_id")
        .agg(
            *exprs(
                f"min({candidate}) FILTER (WHERE unix_start_time <= {now}) AS present",
                f"min({candidate}) FILTER (WHERE unix_start_time > {now}) AS next",
            )
        )
    )
    return (
        services.select("channel_id")
        .distinct()
        .join(now_and_next, "channel_id", "left")
        .selectExpr(
            "channel_id",
            "present.id AS now_id",
            "present.title AS now_title",
            "present.closes AS now_end",
            "present.gap / (present.closes - present.opens) AS progress",
            "next.id AS next_id",
            "next.title AS next_title",
            "next.opens AS next_start",
        )
    )


def build_schedule_grid(
    export: DataFrame, settings: Settings, days: int = 7, slot_seconds: int = 1800
) -> DataFrame:
    """Build the on-screen grid from today, assigning each channel's slots the airing with the largest overlap."""
    midnight = literal(datetime.combine(settings.today, time.min))
    grid_start = to_epoch(midnight, settings.utc_offset_seconds)
    grid_seconds = days * DAY
    intervals = (
        filter_timed(export)
        .where(
            f"unix_end_time > {grid_start} AND unix_start_time < {grid_start} + {grid_seconds}"
        )
        .selectExpr(
            "*",
            f"greatest(unix_start_time - {grid_start}, 0) AS opens",
            f"least(unix_end_time - {grid_start}, {grid_seconds}) AS closes",
        )
    )
    overlap_seconds = f"least(closes, (slot + 1) * {slot_seconds}) - greatest(opens, slot * {slot_seconds})"
    candidate = f"struct(-({overlap_seconds}) AS most_first, unix_start_time, broadcast_id, title_vi)"
    cells = (
        intervals.selectExpr(
            "*",
            f"explode(sequence(opens DIV {slot_seconds}, (closes - 1) DIV {slot_seconds})) AS slot",
        )
        .groupBy("channel_id", "slot")
        .agg(*exprs(f"min({candidate}) AS shown", "count(*) AS airing_count"))
    )
    # Each window partition holds at most one row per grid slot.
    previous_cell = "lag(struct(slot + 1 AS slot, shown.broadcast_id)) OVER (PARTITION BY channel_id ORDER BY slot)"
    return cells.selectExpr(
        "channel_id",
        f"{midnight} + slot * INTERVAL {slot_seconds} SECONDS AS slot_start",
        "shown.broadcast_id",
        "shown.title_vi",
        "-shown.most_first AS seconds_covered",
        "airing_count",
        f"{previous_cell} <=> struct(slot, shown.broadcast_id) AS continued",
    )


def rollup_genre_airtime(export: DataFrame, genres: DataFrame) -> DataFrame:
    """Roll up airtime from source, genre and day (level 3) to the grand total (level 0).

    Each row includes its share of the parent level's airtime.
    """
    keys = ("from_source", "genre_id", "guide_day")
    daily_airtime = (
        filter_timed(export)
        .groupBy(*keys)
        .agg(
            *exprs(
                "count(*) AS airing_count",
                f"sum({AIR_SECONDS}) AS air_seconds",
                f"sum(if(is_rebroadcast = 'Y', {AIR_SECONDS}, 0)) AS rerun_seconds",
            )
        )
    )
    measures = (
        f"sum({name}) AS {name}"
        for name in ("airing_count", "air_seconds", "rerun_seconds")
    )
    totals = materialize(
        daily_airtime.rollup(*keys).agg(
            *exprs("3 - bit_count(grouping_id()) AS level", *measures)
        )
    )
    parents = totals.selectExpr(
        "level + 1 AS level",
        "from_source AS parent_source",
        "genre_id AS parent_genre",
        "air_seconds AS whole",
    )
    children = lookup(totals, genres, "genre_id").selectExpr(
        "*",
        "if(level > 1, from_source, NULL) AS parent_source",
        "if(level > 2, genre_id, NULL) AS parent_genre",
    )
    return lookup(
        children, parents, ["level", "parent_source", "parent_genre"], nulls_match=True
    ).selectExpr(
        "level",
        "from_source",
        "genre_id",
        "guide_day AS broadcast_date",
        "label_en",
        "airing_count",
        "air_seconds",
        "rerun_seconds",
        "air_seconds / coalesce(whole, air_seconds) AS share",
    )


def find_mirrored_days(
    export: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_shared: int = 3
) -> DataFrame:
    """Find pairs of channels that air largely the same programmes at the same times on a guide day."""
    slots = (
        filter_timed(export)
        .where("program_id IS NOT NULL AND guide_day IS NOT NULL")
        .selectExpr(
            "guide_day AS scope",
            "channel_id AS set_id",
            "struct(unix_start_time, program_id) AS token",
        )
        .distinct()
    )
    return find_similar_sets(slots, min_similarity, min_shared).withColumnsRenamed(
        {"scope": "broadcast_date", "set_a": "channel_a", "set_b": "channel_b"}
    )


def compute_rights_exposure(
    export: DataFrame, channels: DataFrame, services: DataFrame, settings: Settings
) -> DataFrame:
    """Return each OTT channel's upcoming airtime in unlicensed genres, and how many such airings are OTT-enabled."""
    airtime = (
        filter_timed(filter_upcoming(export, settings))
        .groupBy("channel_id", "genre_id")
        .agg(
            *exprs(
                "count(*) AS airing_count",
                f"sum({AIR_SECONDS}) AS air_seconds",
                "count_if(ott_enabled = 'Y') AS offered_count",
            )
        )
    )
    ott_channels = services.where("ott_enabled = 'Y'").select("channel_id").distinct()
    unlicensed = unlicensed_genres(
        channels.join(ott_channels, "channel_id", "left_semi")
    )
    return (
        with_group_aggregates(airtime, ["channel_id"], "sum(air_seconds) AS whole")
        .join(unlicensed, ["channel_id", "genre_id"], "left_semi")
        .selectExpr("* EXCEPT (whole)", "air_seconds / whole AS share")
    )
