"""Tests for physical plans when tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from airgrid.queries import feed, schedule
from tests.rows import get_explain_output, session_settings


def test_scan_of_imported_staging_rows_prunes_payload_columns(spark, awkward_snapshot):
    plan = get_explain_output(feed.feed_route(spark, awkward_snapshot))
    scans = re.findall(r"PushedFilters: \[(.*)\]\nReadSchema: struct<(.*)>", plan)
    column_counts = {filters: len(schema.split(",")) for filters, schema in scans}
    assert column_counts.keys() == {
        "EqualNullSafe(status,0)",
        "Not(EqualNullSafe(status,0))",
    }
    assert column_counts["Not(EqualNullSafe(status,0))"] == 5


def test_timeline_report_pushes_down_active_filter_and_reads_four_columns(
    spark, awkward_snapshot
):
    plan = get_explain_output(schedule.channel_day_coverage(spark, awkward_snapshot))
    assert "EqualTo(change_type_ex,C)" in plan
    assert [
        len(schema.split(","))
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ] == [4]


def test_routing_codegen_stays_below_jit_method_size_limit(spark, awkward_snapshot):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen_output = get_explain_output(
            feed.feed_route(spark, awkward_snapshot), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000
