"""Test point-in-time filtering of captures against URL blocklists and allowlists. All URLs and lists are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from airgrid.llm.url_filters import filter_captures, validity_intervals
from tests.llm.corpus import sort_rows, table, with_clashing_columns
from tests.rows import values


def day(number: int | None) -> datetime | None:
    return None if number is None else datetime(2024, 1, 1) + timedelta(days=number)


def make_changes_df(spark, rows):
    schema = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
    return table(spark, schema, [(*row[:3], *map(day, row[3:])) for row in rows])


def make_captures_df(spark, rows):
    return table(
        spark,
        "url string, fetched_at timestamp_ntz",
        [(url, day(fetch_day)) for url, fetch_day in rows],
    )


def test_validity_intervals_end_at_expiry_or_next_change(spark):
    rows = [
        ("spam", "a.example", "block", None),
        ("spam", "WWW.A.example.", "remove", 5),
        ("spam", "a.example", "block", 10, 12),
        ("spam", "a.example", "block", 10, 12),
        ("spam", "a.example", "remove", 10),
        ("spam", "http://a.example/", "allow", 20, 99),
        ("spam", "a.example", "block", 30),
        ("spam", "a.example", "unknown", 40),
        ("spam", "b.example", "block", 7, 7),
        ("spam", None, "block", 1),
        (None, "a.example", "block", 3),
    ]
    actual = values(
        validity_intervals(make_changes_df(spark, rows)),
        "list_name",
        "valid_from",
        "valid_to",
        "action",
    )
    assert actual == [
        (None, day(3), None, "block"),
        ("spam", None, day(5), "block"),
        ("spam", day(10), day(12), "block"),
        ("spam", day(20), day(30), "allow"),
        ("spam", day(30), None, "block"),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    changes = [
        ("spam", "bad.example", "block", 10),
        ("spam", "old.example", "block", None, 20),
        ("appeals", "bad.example/news", "allow", 15),
        ("appeals", "old.example", "allow", 0),
        ("takedowns", "good.example/page?id=7", "block", 0),
    ]
    expected_kept = {
        ("http://bad.example/", 9): True,
        ("http://bad.example/", 10): False,
        (" HTTPS://user@Deep.Sub.BAD.example.:8080/x#y", 11): False,
        ("http://notbad.example/bad.example", 11): True,
        ("http://bad.example.org/", 11): True,
        ("http://bad.example/news/1", 14): False,
        ("http://www.bad.example//news/1", 15): True,
        ("http://bad.example/newsletter", 15): False,
        ("old.example", 19): False,
        ("old.example", 20): True,
        ("http://good.example/page?id=7#top", 1): False,
        ("http://good.example/page?id=70", 1): True,
        ("http://bad.example" + "/deep" * 100_000, 11): False,
        ("http://bad.example/", None): False,
        ("http://old.example/", None): True,
        (None, 11): True,
        ("", None): True,
    }
    rows = [*expected_kept, *list(expected_kept)[:2]]
    result_df = filter_captures(
        with_clashing_columns(make_captures_df(spark, rows)),
        make_changes_df(spark, changes),
    )
    expected = [
        (url, day(fetch_day), expected_kept[url, fetch_day]) for url, fetch_day in rows
    ]
    assert values(result_df, "url", "fetched_at", "kept") == sort_rows(expected)


def test_skewed_domain_with_many_changes_matches_changelog_replay(
    spark, large_data_plans
):
    rng = random.Random(1)
    patterns = ["hot.example", "a.hot.example", "a.hot.example/x"]
    changes = [
        (
            list_name,
            pattern,
            rng.choice(["block", "allow", "remove"]),
            start_day,
            rng.choice([None, start_day + 4]),
        )
        for list_name in ("one", "two")
        for pattern in patterns
        for start_day in rng.sample(range(100), 12)
    ]
    captures = [(rng.choice(patterns), rng.randrange(110)) for _ in range(300)]

    def is_allowed(url: str, fetch_day: int) -> bool:
        latest_changes = {
            row[:2]: row
            for row in sorted(changes, key=lambda row: row[3])
            if row[3] <= fetch_day and row[1] in url
        }
        active_entries = [
            row
            for row in latest_changes.values()
            if row[2] != "remove" and (row[4] is None or fetch_day < row[4])
        ]
        return (
            max(
                ((len(row[1]), row[2]) for row in active_entries), default=(0, "allow")
            )[1]
            == "allow"
        )

    result_df = filter_captures(
        make_captures_df(spark, captures), make_changes_df(spark, changes)
    )
    expected = [
        (url, day(fetch_day), is_allowed(url, fetch_day)) for url, fetch_day in captures
    ]
    assert values(result_df, "url", "fetched_at", "kept") == sort_rows(expected)


def test_handles_empty_tables(spark):
    assert (
        filter_captures(
            make_captures_df(spark, []),
            make_changes_df(spark, [("l", "a.example", "block", 1)]),
        ).collect()
        == []
    )
    assert values(
        filter_captures(
            make_captures_df(spark, [("a.example", 1)]), make_changes_df(spark, [])
        ),
        "kept",
    ) == [True]
