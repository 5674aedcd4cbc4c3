"""Test partner JSON exports, send decisions and the delivery trace."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from airgrid.operators.delivery import send_decisions
from airgrid.operators.lineup import get_ott_services
from airgrid.settings import Settings
from airgrid.sources.tables import EXPORT, SERVICES, TRACE
from tests.rows import NOW, make_airing_row, at, frame, make_trace_row, service, values

# Synthetic title with special characters chosen to exercise JSON escaping.
SPECIAL_CHARS_TEXT = '"]}, \\ \x00\x1a \N{LINE SEPARATOR} Đời \U0001f3ac'
TABLES = {
    "channels": [{"channel_id": 1, "home_made": "Y"}],
    "channel_service": [
        service(1, service_name=f"{SPECIAL_CHARS_TEXT}\n}}"),
        service(2),
        service(3),
    ],
    "ott_trace": [make_trace_row(40, at("01:00"), channel_name="Gone")],
    "epg_export": [
        make_airing_row("late", at("11:00"), title_en=SPECIAL_CHARS_TEXT),
        make_airing_row("early", at("10:00"), title_en=" "),
        make_airing_row("dropped", at("23:45", 3), change_type_ex="D"),
        make_airing_row("titled", channel_id=3),
        make_airing_row(
            "untitled", channel_id=3, title_en="", title_vi="\t", change_type_ex="D"
        ),
    ],
}


def test_partially_configured_services_are_excluded_even_without_filters(spark):
    rows = [
        service(1),
        service(2, ott_group=None),
        service(3, service_name="SUSPENSE"),
        service(4, service_type="HD"),
    ]
    services_df = frame(spark, SERVICES, rows)
    assert values(get_ott_services(services_df), "service_id") == [1, 4]
    assert values(
        get_ott_services(services_df, source="3RD", group="G1", service_type="HD"),
        "service_id",
    ) == [4]


@pytest.mark.parametrize(
    ("now", "created", "ack", "decision"),
    [
        (NOW, at("11:00"), "P", (True, 7)),
        (NOW, at("09:00"), "I", (False, 7)),
        (NOW, at("08:59"), "I", (True, 1)),
        (NOW, at("01:00"), "F", (False, 7)),
        (at("00:10"), at("23:30", -1), "I", (False, 7)),
    ],
)
def test_latest_ack_determines_send_flag_and_day_count(
    spark, now, created, ack, decision
):
    settings = Settings(now)
    services_df = get_ott_services(frame(spark, SERVICES, [service(1)]))
    trace_df = frame(spark, TRACE, [make_trace_row(1, created, ack)])
    export_df = frame(spark, EXPORT, [make_airing_row("a", date_inserted=now)])
    decisions_df = send_decisions(
        services_df,
        trace_df,
        export_df,
        "partner_a",
        settings.export_window(7),
        settings,
    )
    assert values(decisions_df, "send", "day_count") == [decision]
