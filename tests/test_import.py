"""Test boundary conditions of the import rules, and repeated or interrupted imports."""

from __future__ import annotations

from dataclasses import replace

import pytest

from airgrid.operators.repair import repair
from airgrid.operators.routing import get_import_backlog, limit_by_earliest_start, route
from airgrid.plans.importing import IMPORT_LEDGER, run_import
from airgrid.plans.intake import QUARANTINE
from airgrid.sources.tables import CHANNELS, GENRES, SERVICES, STAGING
from tests.rows import (
    GENRE_ROWS,
    IMPORTED_TABLES,
    SETTINGS,
    make_airing_row,
    at,
    to_multiset,
    make_feed_row,
    frame,
    make_program_row,
    service,
    values,
)

INHOUSE_CHANNEL_ID = 5
LINEUP = {
    "genres": GENRE_ROWS,
    "channels": [{"channel_id": INHOUSE_CHANNEL_ID, "home_made": "Y"}],
    "channel_service": [
        service(9, service_name="Phim Việt"),
        service(8, service_name="PHIM VIET "),
    ],
}
TABLES = LINEUP | {
    "programs": [
        make_program_row(1),
        make_program_row(4, program_code="p1 "),
        make_program_row(6),
    ],
    "broadcasts": [
        make_airing_row(
            "moved", at("10:00", -1), image_url="old.jpg", user_created="AGENCY"
        ),
        make_airing_row("lost", program_id=20),
    ],
    "epg_export": [make_airing_row("moved", at("10:00", -1)), make_airing_row("kept")],
    "epg_record": [
        make_feed_row("moved", title_en="Old", file_id="f0", status="1"),
        *[
            make_feed_row(
                "moved", at("10:00", 2), title_en="Corrected", date_updated=at("07:00")
            )
        ]
        * 2,
        make_feed_row(
            "new1", program_id="News_g", title_en="First", from_source="HDVN"
        ),
        make_feed_row(
            "new2",
            program_id="NEWS_g",
            title_en="Last",
            channel_id=0,
            channel_name="phim viet",
            genre_id="?",
        ),
        make_feed_row("early", at("00:00", 9)),
        make_feed_row("bad", start_time="25:00:00", genre_id="?", program_id="0"),
    ],
}


@pytest.fixture
def repaired(spark):
    def route_and_repair(*rows: dict):
        lookup_dfs = (
            frame(spark, table, LINEUP[table.name])
            for table in (SERVICES, CHANNELS, GENRES)
        )
        return repair(
            route(frame(spark, STAGING, list(rows)), SETTINGS), *lookup_dfs, SETTINGS
        )

    return route_and_repair


def collect_imported_tables(guide) -> list:
    return [to_multiset(guide.read(table)) for table in IMPORTED_TABLES]


def test_import_horizon_covers_today_and_next_eight_days(spark):
    staging_df = frame(
        spark,
        STAGING,
        [make_feed_row(str(day), at("00:00", day)) for day in (-1, 0, 8, 9)],
    )
    actual = values(get_import_backlog(staging_df, SETTINGS), "broadcast_id", "state")
    assert actual == [("-1", "late"), ("0", "ready"), ("8", "ready"), ("9", "early")]


def test_rows_are_routed_to_first_matching_feed(spark):
    rows = [
        make_feed_row("a", seconds=180, from_source="HDVN", channel_name="VTV1"),
        make_feed_row("b", seconds=179, from_source="HDVN", channel_name="vtv1 "),
        make_feed_row("c", seconds=179, from_source="HDVN"),
        make_feed_row("d", seconds=1, channel_name="VTV10"),
        make_feed_row("e", channel_name=None),
    ]
    staging_df = frame(spark, STAGING, rows)
    feeds = [
        feed
        for _, feed in values(
            get_import_backlog(staging_df, SETTINGS), "broadcast_id", "feed"
        )
    ]
    assert feeds == ["inhouse", "national", None, "third_party", None]
    assert values(
        get_import_backlog(staging_df, SETTINGS, ["national"]).where("state = 'ready'"),
        "broadcast_id",
    ) == ["a", "b"]
    with pytest.raises(ValueError):
        get_import_backlog(staging_df, SETTINGS, ["regional"])


def test_imported_version_supersedes_older_pending_version(spark):
    rows = [
        make_feed_row("a", file_id="f9"),
        make_feed_row("a", status="1", date_updated=at("07:00")),
    ]
    assert get_import_backlog(frame(spark, STAGING, rows), SETTINGS).isEmpty()


def test_version_reloaded_after_import_returns_to_backlog(spark):
    rows = [
        make_feed_row("a", status="1"),
        make_feed_row("a"),
        make_feed_row("a", status="1"),
    ]
    assert values(
        get_import_backlog(frame(spark, STAGING, rows), SETTINGS), "state"
    ) == ["ready"]


def test_limit_selects_earliest_start_across_month_boundary(spark):
    staging_df = frame(
        spark,
        STAGING,
        [
            make_feed_row("february", at("10:00", 4)),
            make_feed_row("january", at("10:00")),
        ],
    )
    assert values(
        limit_by_earliest_start(get_import_backlog(staging_df, SETTINGS), 1),
        "broadcast_id",
    ) == ["january"]


def test_only_missing_channel_ids_are_resolved(repaired):
    rows = [
        make_feed_row(str(channel_id), channel_id=channel_id, channel_name="Phim viet")
        for channel_id in (None, 0, 7)
    ]
    actual = values(
        repaired(*rows, make_feed_row("unknown", channel_id=0)),
        "broadcast_id",
        "channel_id",
    )
    assert actual == [("0", 8), ("7", 7), ("None", 8), ("unknown", 0)]


def test_derived_program_code_uses_repaired_genre(repaired):
    rows = [
        make_feed_row(str(code), program_id=code, title_en="Thời sự", genre_id="?")
        for code in (None, "0", "")
    ]
    assert values(repaired(*rows), "program_code") == [
        "",
        "Thoi su_0x0_0x0_0",
        "Thoi su_0x0_0x0_0",
    ]


def test_short_airings_are_hidden_and_date_spillovers_are_withdrawn(repaired):
    rows = [
        make_feed_row(f"own {seconds}", seconds=seconds, channel_id=INHOUSE_CHANNEL_ID)
        for seconds in (179, 180)
    ]
    rows += [
        make_feed_row(f"other {seconds}", seconds=seconds) for seconds in (60, 61, None)
    ]
    rows += [
        make_feed_row(
            f"spill {channel_id}", channel_id=channel_id, broadcast_date="27/1/2024"
        )
        for channel_id in (1, INHOUSE_CHANNEL_ID)
    ]
    hidden_df = repaired(*rows).where("change_type_ex = 'D'")
    assert values(hidden_df, "broadcast_id", "change_type") == [
        ("other 60", "C"),
        ("own 179", "C"),
        ("spill 1", "D"),
    ]
