"""Test the scalar text, time and identifier functions."""

from __future__ import annotations

import unicodedata
import uuid
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from airgrid.functions import identifiers, text, times
from airgrid.functions.registry import register_sql_functions
from airgrid.functions.sql import literal
from airgrid.settings import Settings
from tests.awkward import EDGE_CASE_TEXTS
from tests.rows import SETTINGS, session_settings


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-argument SQL expression builder on each input value."""
    return lambda func, *inputs: list(
        spark.range(1).selectExpr(*(func(literal(value)) for value in inputs)).first()
    )


def test_sql_literals_round_trip_edge_case_strings(apply):
    assert apply(str, *EDGE_CASE_TEXTS) == EDGE_CASE_TEXTS


def test_accent_folding_preserves_case_spaces_and_non_vietnamese_letters(apply):
    composed = " Đời SỐNG ñ "
    decomposed = unicodedata.normalize("NFD", "Đời sống")
    assert apply(text.fold, composed, decomposed, None) == [
        " Doi SONG ñ ",
        "Doi song",
        None,
    ]


def test_accent_folding_is_idempotent(apply):
    assert apply(lambda value: text.fold(text.fold(value)), *EDGE_CASE_TEXTS) == apply(
        text.fold, *EDGE_CASE_TEXTS
    )


def test_match_key_trims_only_trailing_spaces(apply):
    assert apply(text.match_key, " PHIM Việt  ", "a\t") == [" phim viet", "a\t"]


def test_only_spaces_tabs_and_line_breaks_count_as_whitespace(apply):
    other_whitespace = "a\x0bb\N{NO-BREAK SPACE}"
    assert apply(text.tidy, " a \t b\r\nc\td ", other_whitespace) == [
        "a b c d",
        other_whitespace,
    ]
    assert apply(text.is_blank, None, "", " \t\r\n", "\x0b", " a") == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_parse_date_accepts_only_valid_dates_in_feed_format(apply):
    assert apply(times.parse_date, "1/2/2024", "29/02/2024") == [
        date(2024, 2, 1),
        date(2024, 2, 29),
    ]
    invalid_dates = [
        "29/02/2023",
        "2024-01-28",
        "1/1/24",
        "1/1/2024\n",
        " 1/1/2024",
        "1/1/20240",
        "00/00/0000",
        "",
        None,
    ]
    assert apply(times.parse_date, *invalid_dates) == [None] * len(invalid_dates)


def test_is_time_rejects_out_of_range_and_incomplete_times(apply):
    assert apply(times.is_time, "0:0:0", "23:59:59") == [True] * 2
    assert (
        apply(times.is_time, "24:00:00", "1:60:00", "1:00:60", "20:15") == [False] * 4
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_conversions_ignore_session_time_zone_and_dst_gaps(spark, zone):
    local_expr = times.parse_local("'10/3/2024'", "'2:30:45'")
    epoch_expr = times.to_epoch(local_expr, SETTINGS.utc_offset_seconds)
    timestamp_exprs = (
        times.to_local(epoch_expr, SETTINGS.utc_offset_seconds),
        times.truncate_timestamp(local_expr, times.HOUR),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = (
            spark.range(1)
            .selectExpr(
                epoch_expr, *(f"CAST({expr} AS STRING)" for expr in timestamp_exprs)
            )
            .first()
        )
    assert tuple(actual) == (1710012645, "2024-03-10 02:30:45", "2024-03-10 02:00:00")


def test_host_is_prepended_only_to_relative_image_urls(apply):
    urls = apply(
        lambda url: identifiers.resolve_image_url(url, "https://h.test"),
        "//a.jpg",
        "a.jpg",
        "HTTP://x",
        "",
        None,
    )
    assert urls == [
        "https://h.test/a.jpg",
        "https://h.test/a.jpg",
        "HTTP://x",
        "",
        None,
    ]


def test_row_uuids_are_valid_and_distinct_for_similar_keys(spark):
    keys_df = spark.sql(
        "VALUES ('a/', 'b'), ('a', '/b'), ('', NULL), (NULL, ''), (NULL, NULL), ('', '') AS t(x, y)"
    )
    uuids = {
        uuid.UUID(row[0])
        for row in keys_df.selectExpr(identifiers.row_uuid("t", "x", "y")).collect()
    }
    assert len(uuids) == 6
    assert {value.version for value in uuids} == {3}


def test_registered_sql_functions_are_callable_and_use_configured_utc_offset(spark):
    register_sql_functions(spark, SETTINGS)
    actual = spark.sql(
        """SELECT airing_epoch('29/1/2024', '6:30:45'), CAST(airing_utc('29/1/2024', '6:30:45') AS STRING),
                  airing_duration('31/1/2024', '23:00:00', '1/2/2024', '0:30:00'), feed_date('soon'),
                  derive_program_code('Thời sự', '0x0_0x0_0'), match_key(tidy_text(' A  Đ '))"""
    ).first()
    assert tuple(actual) == (
        1706484645,
        "2024-01-28 23:30:45",
        5400,
        None,
        "Thoi su_0x0_0x0_0",
        "a d",
    )

    register_sql_functions(
        spark, replace(SETTINGS, utc_offset_seconds=-3600), "airing_epoch"
    )
    assert spark.sql("SELECT airing_epoch('1/1/1970', '0:0:0')").first()[0] == 3600


def test_export_window_starts_yesterday_and_spans_at_least_one_day():
    assert (
        SETTINGS.export_window(None)
        == SETTINGS.export_window(0)
        == SETTINGS.export_window(1)
    )
    assert SETTINGS.export_window(2).dates == [
        date(2024, 1, day) for day in (27, 28, 29)
    ]
    with pytest.raises(ValueError):
        SETTINGS.export_window(-1)


def test_settings_reject_timezone_aware_datetime():
    with pytest.raises(ValueError):
        Settings(datetime(2024, 1, 28, tzinfo=UTC))
