"""Tests for partner, set-top box, website and job reports against hand-computed results."""

from __future__ import annotations

from datetime import date

from airgrid.queries import boxes, partners, web
from tests.rows import (
    NEWS,
    make_airing_row,
    at,
    to_epoch_seconds,
    make_program_row,
    make_trace_row,
    service,
)

SITES = {
    "web_channel_mapping": [
        *[{"site_id": 1, "channel_id": 1, "channel_code": "A", "web_enabled": "N"}] * 2,
        {"site_id": 1, "channel_id": 2, "channel_code": "a", "web_enabled": "Y"},
        {"site_id": 2, "channel_id": 1, "channel_code": "A", "web_enabled": "N"},
    ],
    "web_document": [
        {"page_id": page_id, "site_id": 1, "epg_id": "A"} for page_id in (5, 8)
    ],
    "channel_service": [
        *map(service, (1, 2, 3)),
        service(4, feed_source=None),
        service(9, channel_id=1),
    ],
}


def test_file_is_blocked_only_by_events_missing_both_titles(ask):
    blank_titles = {"title_en": " \n", "title_vi": ""}
    rows = [
        make_airing_row("half", title_en=""),
        make_airing_row("beyond", at("20:00", 7), **blank_titles),
        make_airing_row("deleted", channel_id=2, change_type_ex="D", **blank_titles),
        *(
            make_airing_row(
                broadcast_id, channel_id=3, change_type_ex=None, **blank_titles
            )
            for broadcast_id in ("y", "x")
        ),
        make_airing_row("a", at("21:00"), channel_id=3, **blank_titles),
    ]
    assert ask(
        partners.ott_title_gate,
        epg_export=rows,
        channel_service=[service(n) for n in (1, 2, 3, 4)],
    ) == [
        (1, 1, 1, 0, False, False, None),
        (2, 2, 1, 1, True, False, "deleted"),
        (3, 3, 3, 3, True, True, "x"),
        (4, 4, 0, 0, False, False, None),
    ]


def test_denied_genre_disables_ott_except_on_inhouse_channels(ask):
    channels = [
        {"channel_id": 1, "home_made": None, "ott_denied_genres": [NEWS, NEWS]},
        {"channel_id": 2, "home_made": "Y", "ott_denied_genres": [NEWS]},
        {"channel_id": 3, "home_made": "N", "ott_denied_genres": None},
    ]
    rows = [
        make_airing_row(f"on {channel_id}", channel_id=channel_id, ott_enabled="Y")
        for channel_id in (1, 2, 3)
    ]
    rows += [
        make_airing_row("unstated"),
        make_airing_row("other genre", genre_id="film"),
    ]
    tables = {
        "epg_export": rows,
        "channels": channels,
        "channel_service": [service(n) for n in (1, 2, 3)],
    }
    actual = ask(partners.ott_event_rows, "broadcast_id", "ott_enabled", **tables)
    assert actual == [
        ("on 1", "N"),
        ("on 2", "Y"),
        ("on 3", "Y"),
        ("other genre", None),
        ("unstated", "N"),
    ]


def test_last_delivery_uses_highest_trace_id(ask):
    trace_rows = [
        make_trace_row(1, at("11:00")),
        make_trace_row(2, at("09:00"), None, channel_name="SÉRVICE 1 "),
    ]
    trace_rows.append(
        make_trace_row(3, at("08:00"), partner="partner_b", channel_name="Gone")
    )
    assert ask(
        partners.last_delivery,
        ott_trace=trace_rows,
        channel_service=[service(1, ott_enabled="N")],
    ) == [
        (1, "partner_a", 2, 2, None, at("09:00")),
        (1, "partner_b", 0, 0, None, None),
    ]


def test_ack_latency_includes_only_files_processed_after_creation(ask):
    trace_rows = [
        make_trace_row(1, at("08:00:00.9"), ack_time=at("08:00:10.1"), event_count=4),
        make_trace_row(
            2, at("08:00"), ack_time=at("08:00:15"), channel_name="service 1"
        ),
        make_trace_row(3, at("08:00"), ack_time=at("07:00"), channel_name="Other"),
        make_trace_row(4, at("08:00"), "F", ack_time=at("11:00"), event_count=3),
        make_trace_row(5, at("23:59", -1), "I"),
        make_trace_row(6, at("23:59", -1), None),
    ]
    assert ask(partners.delivery_ack_report, ott_trace=trace_rows) == [
        ("partner_a", date(2024, 1, 27), 2, 1, 0, 1, 1, 0, None, None),
        ("partner_a", date(2024, 1, 28), 4, 2, 3, 0, 1, 7, 12.5, 15),
    ]


def test_outage_requires_two_consecutive_unprocessed_files(ask):
    acks = ["F", "P", "I", None, "F", "P", "I", "I"]
    trace_rows = [
        make_trace_row(20 - hour, at(f"0{hour}:00"), ack)
        for hour, ack in enumerate(acks)
    ]
    assert ask(partners.delivery_outages, ott_trace=trace_rows) == [
        (14, "partner_a", "service 1", at("06:00"), 2, None, 6 * 3600),
        (18, "partner_a", "service 1", at("02:00"), 3, at("05:00"), 3 * 3600),
    ]


def test_publish_lag_uses_first_processed_file_covering_the_day(ask):
    date_range = {"from_date": "27/01/2024", "day_count": 1}
    trace_rows = [
        make_trace_row(1, at("07:59"), **date_range),
        make_trace_row(2, at("08:00"), "F", **date_range),
        make_trace_row(3, at("08:30")),
    ]
    trace_rows += [make_trace_row(n, at("09:00"), **date_range) for n in (5, 4)]
    trace_rows.append(make_trace_row(6, at("10:00"), **date_range | {"day_count": 2}))
    rows = [
        make_airing_row("aired", at("09:00")),
        make_airing_row("tomorrow", at("20:00", 1)),
        make_airing_row("uncovered", at("20:00", 2)),
    ]
    assert ask(
        partners.publish_lag,
        epg_export=rows,
        ott_trace=trace_rows,
        channel_service=[service(1)],
    ) == [
        (1, "aired", 4, 3600, False),
        (1, "tomorrow", 6, 7200, True),
        (1, "uncovered", None, None, False),
    ]


def test_lineup_has_no_gaps_and_flags_duplicate_zap_numbers(ask):
    def make_zaps(*zap_numbers: int | None) -> list[dict]:
        return [
            {"stb_type": "BOX", "zap_number": zap_number} for zap_number in zap_numbers
        ]

    services = [
        service(1, zaps=make_zaps(40, 40, 7, None)),
        service(2, zaps=make_zaps(7)),
    ]
    services.append(service(3, zaps=make_zaps(1, 40), sat_enabled="N"))
    texts = [
        {"lang": "vi", "title": "Một"},
        {"lang": "en", "title": " "},
        {"lang": "en", "title": "Second"},
    ]
    assert ask(
        boxes.stb_lineup,
        channel_service=services,
        channels=[{"channel_id": 1, "texts": texts}],
    ) == [
        ("BOX", 7, 1, 1, 1, True, "Một", "Service 1"),
        ("BOX", 7, 2, 2, 1, True, "Service 2", "Service 2"),
        ("BOX", 40, 1, 1, 2, False, "Một", "Service 1"),
    ]


def test_web_airings_are_numbered_by_channel_start_and_id(ask):
    rows = [
        make_airing_row("second channel", at("06:00"), channel_id=2),
        make_airing_row("b"),
        make_airing_row("a"),
    ]
    rows += [
        make_airing_row("untimed", unix_start_time=None),
        make_airing_row("off", channel_id=4),
        make_airing_row("beyond", at("20:00", 7)),
    ]
    assert ask(web.web_schedule_sequence, epg_export=rows, **SITES) == [
        ("a", 300002, 1, to_epoch_seconds(at("20:00"))),
        ("b", 300003, 1, to_epoch_seconds(at("20:00"))),
        ("second channel", 300004, 2, to_epoch_seconds(at("06:00"))),
        ("untimed", 300001, 1, None),
    ]


def test_readiness_counts_distinct_pages_on_enabled_sites(ask):
    rows = [make_airing_row(f"on {n}", channel_id=n) for n in (1, 2, 3, 4)]
    rows.append(make_airing_row("old", at("10:00", -9), change_type_ex="D"))
    actual = ask(web.web_channel_readiness, epg_export=rows, **SITES)
    assert actual == [
        (1, 1, 2, True, 2, 8),
        (1, 2, 1, True, 0, None),
        (1, 3, 1, False, 0, None),
    ]


def test_unpublished_airings_report_first_matching_reason(ask):
    rows = [
        make_airing_row(f"on {channel_id}", channel_id=channel_id)
        for channel_id in (1, 2, 3, 4, None)
    ]
    rows += [
        make_airing_row("uncatalogued", channel_id=3, program_id=9),
        make_airing_row("deleted", channel_id=4, change_type_ex="D"),
    ]
    assert ask(
        web.web_unpublished_airings,
        epg_export=rows,
        programs=[make_program_row(1)],
        **SITES,
    ) == [
        (1, "on 2", 2, "no_page"),
        (1, "on 3", 3, "not_mapped"),
        (1, "on 4", 4, "no_web_service"),
        (1, "on None", None, "no_web_service"),
        (1, "uncatalogued", 3, "no_program"),
    ]
