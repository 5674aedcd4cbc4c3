"""Test the feed and import reports against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from airgrid.queries import feed, importing
from tests.rows import (
    GENRE_ROWS,
    NEWS,
    NOW,
    make_airing_row,
    at,
    to_epoch_seconds,
    make_feed_row,
    make_program_row,
    service,
)


def test_changes_are_classified_by_first_matching_rule(ask):
    incoming = [
        make_feed_row("new"),
        make_feed_row("withdrawn", at("21:00"), change_type="D"),
        make_feed_row("other day", at("20:00", 1)),
        make_feed_row("other channel", channel_id=2),
        make_feed_row("end lost", seconds=None),
        make_feed_row(
            "respelt", start_date="28/1/2024", start_time="20:0:0", channel_id=0
        ),
        make_feed_row("still withdrawn", change_type="D"),
        make_feed_row("invalid", title_en=None),
        make_feed_row("imported", status="1"),
    ]
    existing = [make_airing_row(row["broadcast_id"]) for row in incoming[1:6]] + [
        make_airing_row("still withdrawn", change_type="D")
    ]
    assert ask(feed.feed_change_preview, epg_record=incoming, broadcasts=existing) == [
        ("end lost", "retimed", 0),
        ("new", "new", None),
        ("other channel", "moved", 0),
        ("other day", "moved", 86400),
        ("respelt", "same_slot", 0),
        ("still withdrawn", "same_slot", 0),
        ("withdrawn", "withdrawn", 3600),
    ]


def test_versions_are_deduplicated_and_ordered_by_timestamp_then_file(ask):
    updated_at = at("07:00")
    start = to_epoch_seconds(at("20:00"))
    rows = [
        make_feed_row(
            "a", seconds=None, file_id="f3", date_updated=updated_at, title_en="Sport"
        ),
        *[make_feed_row("a", file_id="f2", date_updated=updated_at, title_en="NEWS ")]
        * 2,
        make_feed_row("a", file_id="f9", date_created=None),
    ]
    assert ask(feed.broadcast_version_history, epg_record=rows) == [
        ("a", 1, "f9", None, updated_at, False, "News", "C", start, False, False),
        (
            "a",
            2,
            "f2",
            updated_at,
            updated_at,
            False,
            "NEWS ",
            "C",
            start,
            False,
            False,
        ),
        ("a", 3, "f3", updated_at, None, True, "Sport", "C", start, True, True),
    ]


def test_change_is_last_minute_when_close_to_old_or_new_start_time(ask):
    def make_correction(
        broadcast_id: str, start, updated_at, file_id: str = "f2", **overrides
    ) -> dict:
        return make_feed_row(
            broadcast_id, start, file_id=file_id, date_updated=updated_at, **overrides
        )

    tonight, next_week = at("20:00"), at("20:00", 7)
    rows = [
        *(
            make_feed_row(broadcast_id)
            for broadcast_id in (
                "postponed",
                "long after",
                "just after",
                "withdrawn",
                "at the limit",
            )
        ),
        make_feed_row("advanced", next_week),
        make_correction("postponed", next_week, at("19:00")),
        make_correction("advanced", tonight, at("18:00")),
        make_correction("long after", tonight, at("20:00", 3), title_en="Other"),
        make_correction("just after", tonight, at("20:10"), title_en="Other"),
        make_correction("at the limit", tonight, at("20:00", -2), title_en="Other"),
        make_correction("withdrawn", tonight, at("10:00"), change_type="D"),
        make_correction("withdrawn", tonight, at("19:00"), "f3", change_type="D"),
    ]
    assert ask(feed.last_minute_changes, epg_record=rows) == [
        ("advanced", 1, 7200, True, False, False),
        ("just after", 1, -600, False, True, False),
        ("postponed", 1, 3600, True, False, False),
        ("withdrawn", 1, 36000, False, False, True),
    ]


def test_file_quality_issues_are_counted_over_distinct_versions(ask):
    rows = [
        *[make_feed_row("a", genre_id="?")] * 2,
        make_feed_row("b", at("10:00", -4), channel_id=0),
        make_feed_row("c", at("09:00", -3), channel_id=None, channel_name="SERVICE 1 "),
        make_feed_row("a", file_id=None, date_updated=at("07:00"), start_date="?"),
    ]
    assert ask(
        feed.feed_file_quality,
        epg_record=rows,
        genres=GENRE_ROWS,
        channel_service=[service(1)],
    ) == [
        (None, 1, 1, 1, 0, 0, 0, 0, None, None),
        ("f1", 4, 3, 0, 1, 1, 1, 1, date(2024, 1, 24), date(2024, 1, 28)),
    ]


def test_repairs_are_counted_per_feed_with_zeros_for_empty_feeds(ask):
    rows = [
        make_feed_row(
            "own",
            seconds=180,
            from_source="HDVN",
            channel_id=7,
            broadcast_date="27/01/2024",
        ),
        make_feed_row(
            "resolved and short", seconds=179, channel_id=0, channel_name="service 7"
        ),
        make_feed_row(
            "unresolved and short", seconds=60, channel_id=None, program_id="0"
        ),
        make_feed_row("spills", seconds=61, broadcast_date="27/01/2024", genre_id="?"),
        make_feed_row("open", seconds=None, program_id=None),
        make_feed_row("too early", at("10:00", 9), genre_id="?"),
    ]
    lineup = {
        "channel_service": [service(7)],
        "channels": [{"channel_id": 7, "home_made": "Y"}],
    }
    assert ask(
        importing.import_repair_report, epg_record=rows, genres=GENRE_ROWS, **lineup
    ) == [
        ("inhouse", 1, 0, 0, 0, 0, 0, 0),
        ("national", 0, 0, 0, 0, 0, 0, 0),
        ("third_party", 4, 1, 1, 1, 2, 1, 2),
    ]


def test_reconciliation_detects_all_inconsistencies_from_partial_import(ask):
    staging_rows = [make_feed_row("marked", status="1"), make_feed_row("waiting")]
    shared_rows = [
        make_airing_row("sound", seconds=None),
        make_airing_row("homeless", channel_id=None),
    ]
    broadcast_rows = [
        make_airing_row("due", at("10:00", -3)),
        make_airing_row("expired", at("10:00", -4)),
        make_airing_row("split", program_id=None),
    ]
    export_rows = [
        make_airing_row("only exported"),
        make_airing_row("split", seconds=None),
    ]
    tables = {
        "broadcasts": shared_rows + broadcast_rows,
        "epg_export": shared_rows + export_rows,
        "channels": [{"channel_id": 1}],
    }
    assert ask(
        importing.reconcile_import_tables,
        epg_record=staging_rows,
        programs=[make_program_row(1)],
        **tables,
    ) == [
        ("due", "not_in_export"),
        ("homeless", "channel_unknown"),
        ("marked", "not_in_broadcasts"),
        ("only exported", "not_in_broadcasts"),
        ("split", "program_differs"),
        ("split", "program_unknown"),
        ("split", "times_differ"),
    ]


def test_replay_matches_end_of_day_imports(ask):
    rng = Random(1)
    versions = [
        (
            f"B{rng.randrange(60)}",
            at(f"1{rng.randrange(2)}:00", rng.randint(-12, 1)),
            f"f{index}",
        )
        + (at("20:00", rng.randint(-12, 11)), rng.random() > 0.2)
        for index in range(200)
    ]
    imports = {}
    for day in (NOW.date() - timedelta(days_ago) for days_ago in range(12, -1, -1)):
        latest_versions = {
            version[0]: version
            for version in sorted(versions)
            if version[1].date() <= day
        }
        for broadcast_id, _, file_id, start, is_valid in latest_versions.values():
            if is_valid and 0 <= (start.date() - day).days <= 8:
                imports.setdefault(broadcast_id, {}).setdefault(
                    file_id, (day, file_id, start)
                )

    expected = []
    for broadcast_id, imports_by_file in sorted(imports.items()):
        (first_day, *_), (last_day, file_id, start) = min(
            imports_by_file.values()
        ), max(imports_by_file.values())
        expected.append(
            (
                broadcast_id,
                len(imports_by_file),
                first_day,
                last_day,
                file_id,
                1,
                NEWS,
                to_epoch_seconds(start),
                "C",
            )
        )
    rows = [
        make_feed_row(
            broadcast_id,
            start,
            date_created=created_at,
            file_id=file_id,
            title_en="News" if is_valid else None,
            status="1",
        )
        for broadcast_id, created_at, file_id, start, is_valid in versions
    ]
    assert (
        ask(importing.import_replay_days, epg_record=rows, genres=GENRE_ROWS)
        == expected
    )
