"""Tests for gaps, overlaps and conflicts on synthetic timelines."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from airgrid.operators.conflicts import resolve_conflicts
from airgrid.operators.ordered import SKEW_THRESHOLD_SETTING
from airgrid.sources.tables import EXPORT
from tests.rows import make_airing_row, at, frame, session_settings, values


@pytest.fixture
def morning(spark):
    """Return a schedule with 10:30-11:00 nested in 10:00-12:00, a gap, then two back-to-back airings."""
    rows = [
        make_airing_row("long", at("10:00"), 7200),
        make_airing_row("inner", at("10:30")),
        make_airing_row("hidden", at("12:00"), change_type_ex="D"),
        make_airing_row("open", at("12:10"), None),
        make_airing_row("noon", at("12:30")),
        make_airing_row("touching", at("13:00")),
    ]
    return frame(spark, EXPORT, rows)


@pytest.mark.parametrize("hot_group_rows", ["3", "200", "1000"])
def test_conflict_resolution_matches_sequential_scan_per_channel(
    spark, large_data_plans, hot_group_rows
):
    rng = Random(5)
    rows = [
        make_airing_row(
            f"B{i:03}",
            at(
                f"{rng.randrange(24):02}:{rng.choice([0, 20, 45]):02}", rng.randrange(9)
            ),
            (
                rng.choice([600, 1500, 3600, 3600, 9000, 9000, 9000, 150_000])
                if i < 100
                else 4200
            ),
            channel_id=rng.choice([1, 1, 2, 3]),
        )
        for i in range(600)
    ]
    expected, accepted_by_channel = [], {}
    for row in sorted(rows, key=lambda row: row["unix_start_time"]):
        accepted = accepted_by_channel.setdefault(row["channel_id"], [])
        if accepted and row["unix_start_time"] < accepted[-1]["unix_end_time"]:
            expected.append((row["broadcast_id"], None, accepted[-1]["broadcast_id"]))
        else:
            accepted.append(row)
            expected.append((row["broadcast_id"], len(accepted), None))

    spark_conf = {
        SKEW_THRESHOLD_SETTING: hot_group_rows,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, spark_conf):
        resolved_df = resolve_conflicts(frame(spark, EXPORT, rows))
        assert values(resolved_df, "broadcast_id", "position", "blocked_by") == sorted(
            expected
        )
