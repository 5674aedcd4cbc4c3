"""Tests for the web tables and their CSV exports."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from airgrid.queries.web import refresh_web_site
from tests.rows import (
    GENRE_ROWS,
    make_airing_row,
    at,
    make_feed_row,
    make_program_row,
    service,
    values,
)

SUMMARY = ' "Quoted", with\r\na break \\ '
TABLES = {
    "genres": GENRE_ROWS,
    "programs": [
        make_program_row(5, summary_en=SUMMARY, cast_list=""),
        make_program_row(9, title_en=" Đời sống "),
    ],
    "channel_service": [service(1), service(2, feed_source="HDVN")],
    "web_channel_mapping": [
        {
            "site_id": 1,
            "channel_id": 1,
            "channel_code": "sd",
            "service_type": "SD",
            "web_enabled": "Y",
        },
        {
            "site_id": 1,
            "channel_id": 1,
            "channel_code": "hd",
            "service_type": "HD",
            "web_enabled": "N",
        },
        {
            "site_id": 2,
            "channel_id": 1,
            "channel_code": "no page",
            "service_type": "SD",
            "web_enabled": "Y",
        },
    ],
    "web_document": [
        {"page_id": 11, "site_id": 1, "epg_id": "sd"},
        {"page_id": 12, "site_id": 1, "epg_id": "hd"},
    ],
    "epg_export": [
        make_airing_row("B1", at("06:30:45", 1), program_id=5),
        make_airing_row("uncatalogued", program_id=7),
        make_airing_row("beyond", at("10:00", 2), program_id=9),
    ],
}


def test_imported_changes_appear_only_on_refreshed_site(ask):
    channel_mappings = [
        {"site_id": site_id, "channel_id": 1, "channel_code": "W", "web_enabled": "Y"}
        for site_id in (1, 2)
    ]
    tables = {
        "epg_record": [
            make_feed_row("moved", at("21:00"), title_vi="Mới"),
            make_feed_row("gone", change_type="D"),
        ],
        "epg_export": [make_airing_row("moved"), make_airing_row("gone")],
        "programs": [make_program_row(1)],
        "channel_service": [service(1)],
        "web_channel_mapping": channel_mappings,
        "web_document": [
            {"page_id": site_id, "site_id": site_id, "epg_id": "W"}
            for site_id in (1, 2)
        ],
    }
    assert ask(
        refresh_web_site, "site_id", "broadcast_id", "showing_time", "name", **tables
    ) == [
        (1, "moved", at("21:00"), "Mới"),
        (2, "gone", at("20:00"), "Programme 1"),
        (2, "moved", at("20:00"), "Programme 1"),
    ]
