"""Test approximate aggregates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from airgrid.reports import estimates
from airgrid.sources.tables import BROADCASTS, STAGING
from tests.rows import SETTINGS, make_airing_row, at, make_feed_row, frame, values


def test_daily_and_weekly_distinct_program_estimates_are_within_five_percent(spark):
    rng = Random(6)
    ids_by_day = {
        day: [rng.randrange(1, 9000) for _ in range(rng.choice([3, 2500]))]
        for day in (0, 1, 2, 6, 7, 8, 20)
    }
    rows = [
        make_airing_row("a", at("10:00", day), program_id=program_id)
        for day, ids in ids_by_day.items()
        for program_id in ids
    ]
    excluded_cases = [
        {"program_id": 0},
        {"program_id": None},
        {"change_type": "D"},
        {"broadcast_date": "?"},
    ]
    result_df = estimates.estimate_distinct_programs(
        frame(
            spark,
            BROADCASTS,
            rows + [make_airing_row("b", **overrides) for overrides in excluded_cases],
        )
    )

    columns = ("broadcast_date", "airing_count", "day_programs", "week_programs")
    for day, (date, airing_count, daily, weekly) in zip(
        ids_by_day, values(result_df, *columns), strict=True
    ):
        week_ids = {
            program_id
            for window_day in range(day - 6, day + 1)
            for program_id in ids_by_day.get(window_day, ())
        }
        assert (date, airing_count) == (at("10:00", day).date(), len(ids_by_day[day]))
        assert (daily, weekly) == pytest.approx(
            (len(set(ids_by_day[day])), len(week_ids)), rel=0.05
        )


def test_lead_time_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = Random(7)
    lead_times = sorted(int(rng.expovariate(1 / 90_000)) - 9000 for _ in range(3000))
    rows = [
        make_feed_row(str(n), date_created=at("20:00") - timedelta(seconds=lead_time))
        for n, lead_time in enumerate(lead_times)
    ]
    rows += [rows[0]] * 1500 + [
        make_feed_row("unstamped", date_created=None),
        make_feed_row("invalid", title_en=None),
    ]
    actual = estimates.estimate_lead_time_quantiles(
        frame(spark, STAGING, rows), SETTINGS, accuracy=200
    ).first()

    assert actual.version_count == len(lead_times)
    for quantile, estimate in (
        (0.05, actual.p05),
        (0.5, actual.p50),
        (0.95, actual.p95),
    ):
        assert estimate in lead_times
        assert (
            bisect_left(lead_times, estimate) / len(lead_times) - 0.01
            <= quantile
            <= bisect_right(lead_times, estimate) / len(lead_times) + 0.01
        )


def test_frequent_codes_are_grouped_by_normalised_key(spark):
    codes = (
        ["BẢN TIN", "ban tin ", "Ban Tin"] * 2
        + ["twice"] * 2
        + [f"P{n}" for n in range(992)]
        + ["0", None] * 50
    )
    result_df = estimates.find_frequent_codes(
        frame(spark, STAGING, [make_feed_row("a", program_id=code) for code in codes])
    )
    assert values(result_df, "code_key", "source_rows", "estimated_rows") == [
        ("ban tin", 1000, 6)
    ]
