"""Tests for schedule and catalogue reports against hand-computed results."""

from __future__ import annotations

from datetime import date

from airgrid.queries import catalogue, schedule
from tests.rows import (
    GENRE_ROWS,
    NEWS,
    NOW,
    make_airing_row,
    at,
    to_epoch_seconds,
    make_program_row,
    service,
)

TITLE = "Thời sự"


def test_guide_depth_ends_at_first_day_without_active_airing(ask):
    rows = [make_airing_row(f"day {day}", at("10:00", day)) for day in (0, 1, 3, 9)]
    rows += [
        make_airing_row("deleted", at("10:00", 2), change_type_ex="D"),
        make_airing_row("past", at("10:00", -1), channel_id=2),
    ]
    assert ask(
        schedule.guide_depth,
        epg_export=rows,
        channel_service=[service(n) for n in (1, 2, 3)],
    ) == [
        (1, date(2024, 1, 30), 2, 6, date(2024, 2, 6)),
        (2, date(2024, 1, 28), 0, 9, date(2024, 1, 27)),
        (3, date(2024, 1, 28), 0, 9, None),
    ]


def test_now_and_next_uses_latest_start_and_breaks_ties_by_newest_row(ask):
    rows = [
        make_airing_row("long", at("10:00"), 4 * 3600),
        *(
            make_airing_row(broadcast_id, at("11:45"), 3600)
            for broadcast_id in ("y", "x")
        ),
        make_airing_row("just ended", at("11:50"), 600),
        make_airing_row("a", at("13:00")),
        make_airing_row("b", at("13:00"), date_inserted=at("09:00")),
        make_airing_row("starting", NOW, channel_id=2),
    ]
    assert ask(
        schedule.now_and_next,
        epg_export=rows,
        channel_service=[service(n) for n in (1, 2, 3)],
    ) == [
        (
            1,
            "x",
            TITLE,
            to_epoch_seconds(at("12:45")),
            0.25,
            "b",
            TITLE,
            to_epoch_seconds(at("13:00")),
        ),
        (2, "starting", TITLE, to_epoch_seconds(at("12:30")), 0, None, None, None),
        (3, *[None] * 7),
    ]


def test_grid_slot_shows_airing_with_largest_overlap(ask):
    rows = [
        make_airing_row("overnight", at("23:00", -1), 6300),
        make_airing_row("next", at("00:45"), 901),
    ]
    rows.append(make_airing_row("late", at("02:10"), 60))
    assert ask(schedule.guide_grid, epg_export=rows) == [
        (1, at("00:00"), "overnight", TITLE, 1800, 1, False),
        (1, at("00:30"), "overnight", TITLE, 900, 2, True),
        (1, at("01:00"), "next", TITLE, 1, 1, False),
        (1, at("02:00"), "late", TITLE, 60, 1, False),
    ]


def test_airtime_shares_are_relative_to_parent_subtotal(ask):
    rows = [
        make_airing_row("a", seconds=100, is_rebroadcast="Y"),
        make_airing_row("undated", seconds=300, broadcast_date="?"),
    ]
    rows += [
        make_airing_row("film", seconds=400, genre_id="film"),
        make_airing_row("untimed", seconds=0),
    ]
    assert ask(schedule.genre_airtime, epg_export=rows, genres=GENRE_ROWS) == [
        (0, None, None, None, None, 3, 800, 100, 1),
        (1, "3RD", None, None, None, 3, 800, 100, 1),
        (2, "3RD", NEWS, None, "News", 2, 400, 100, 0.5),
        (2, "3RD", "film", None, None, 1, 400, 0, 0.5),
        (3, "3RD", NEWS, None, "News", 1, 300, 0, 0.75),
        (3, "3RD", NEWS, NOW.date(), "News", 1, 100, 100, 0.25),
        (3, "3RD", "film", NOW.date(), None, 1, 400, 0, 1),
    ]


def test_rights_exposure_is_denied_share_of_upcoming_airtime(ask):
    channels = [
        {"channel_id": n, "home_made": "NY"[n - 1], "ott_denied_genres": [NEWS, NEWS]}
        for n in (1, 2)
    ]
    rows = [
        make_airing_row("offered", NOW, 100, ott_enabled="Y"),
        make_airing_row("held", seconds=100),
        make_airing_row("begun", at("11:59")),
    ]
    rows += [
        make_airing_row("film", seconds=600, genre_id="film"),
        make_airing_row("own", channel_id=2),
    ]
    services = [service(1), service(2), service(3, channel_id=1)]
    actual = ask(
        schedule.ott_rights_exposure,
        epg_export=rows,
        channels=channels,
        channel_service=services,
    )
    assert actual == [(1, NEWS, 2, 200, 1, 0.25)]


def test_reruns_are_measured_per_channel_and_simulcast_premiere_needs_no_rebroadcast_flag(
    ask,
):
    rows = [
        make_airing_row("b", at("10:00")),
        make_airing_row("a", at("10:00"), channel_id=2),
        make_airing_row("c", at("10:05"), channel_id=3),
    ]
    rows += [
        make_airing_row("d", at("12:00"), is_rebroadcast="Y"),
        make_airing_row("withdrawn", at("09:00"), change_type="D"),
    ]
    rows += [
        make_airing_row("once", program_id=2),
        make_airing_row("unknown", program_id=3),
    ]
    assert ask(
        catalogue.program_reruns,
        broadcasts=rows,
        programs=[make_program_row(1), make_program_row(2)],
    ) == [
        (1, "Programme 1", 4, 3, "a", at("10:00"), 7200, 1),
        (2, "Programme 2", 1, 1, "once", at("20:00"), None, 0),
    ]


def test_translation_gap_categories_are_mutually_exclusive(ask):
    programs = [
        make_program_row(1, title_en=" Pho  bo", title_vi="Phở bò", subtitle_en="One"),
        make_program_row(2, summary_vi="Hai"),
    ]
    rows = [
        make_airing_row("now", NOW),
        make_airing_row("past", at("11:00")),
        make_airing_row("x", program_id=2),
        make_airing_row("y", program_id=2),
    ]
    assert ask(catalogue.translation_gaps, programs=programs, epg_export=rows) == [
        ("3RD", "short_summary", 2, 0, 0, 0, 0, 0),
        ("3RD", "subtitle", 1, 1, 0, 0, 0, 1),
        ("3RD", "summary", 1, 0, 1, 0, 0, 2),
        ("3RD", "title", 0, 0, 0, 1, 1, 1),
    ]


def test_credits_are_deduplicated_per_program_by_normalized_name(ask):
    programs = [
        make_program_row(1, cast_list="Lê  Văn, le van , ,"),
        make_program_row(2, cast_list="LE VAN"),
    ]
    programs.append(make_program_row(3, director="Lê Văn"))
    rows = [
        make_airing_row("b"),
        make_airing_row("a", program_id=2),
        make_airing_row("past", at("11:00"), program_id=3),
    ]
    assert ask(catalogue.credits_index, programs=programs, epg_export=rows) == [
        ("le van", "cast", 2, 2, "a", to_epoch_seconds(at("20:00"))),
        ("le van", "director", 1, 0, None, None),
    ]
