"""Tests that ordered operators match native window functions regardless of partitioning."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from airgrid.operators import ordered
from airgrid.operators.quantiles import compute_exact_medians
from tests.rows import to_multiset, get_executed_plan, session_settings, values


@pytest.fixture
def rows(spark):
    """Return skewed data with a third of the rows under key 0, many null keys and some null values."""
    return spark.range(0, 300, 1, 5).selectExpr(
        "CASE WHEN id < 100 THEN 0 WHEN id < 180 THEN NULL ELSE id DIV 2 END AS key",
        "xxhash64(id) AS place",
        "nullif(pmod(hash(id), 9), 4) AS amount",
    )


@pytest.mark.parametrize("hot", [None, "true", "false"])
def test_window_columns_match_native_window_functions(rows, large_data_plans, hot):
    actual_df = ordered.with_window_columns(
        rows,
        ["key"],
        ["place"],
        hot,
        nth=ordered.row_position(),
        total=ordered.sum_preceding("amount"),
        high=ordered.max_preceding("amount"),
        low=ordered.min_preceding("amount"),
        older=ordered.lag_value("amount"),
        newer=ordered.lead_value("amount"),
    )
    window = "PARTITION BY key ORDER BY place"
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = rows.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"coalesce(sum(amount) {over_preceding}, 0)",
        f"max(amount) {over_preceding}",
        f"min(amount) {over_preceding}",
        f"lag(amount) OVER ({window})",
        f"lead(amount) OVER ({window})",
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_skew_condition_matches_only_large_groups(rows, large_data_plans):
    assert set(
        values(rows.where(ordered.build_skew_condition(rows, ["key"])), "key")
    ) == {None, 0}


def test_skew_condition_matches_all_rows_when_too_many_keys_are_skewed(
    spark, large_data_plans
):
    assert (
        ordered.build_skew_condition(
            spark.range(8000).selectExpr("id DIV 4 AS key"), ["key"]
        )
        == "true"
    )


def test_skewed_group_is_split_across_partitions(spark, large_data_plans):
    df = spark.range(0, 4000, 1, 4).selectExpr("least(id, 0) AS key", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = ordered.with_window_columns(
            df, ["key"], ["id"], nth=ordered.row_position()
        )
        partition_counts_df = (
            numbered_df.selectExpr("nth", "spark_partition_id() AS task")
            .where("nth > 0")
            .groupBy("task")
            .count()
        )
        assert max(values(partition_counts_df, "count")) < 4000 / 3


def test_global_row_numbering_avoids_single_partition(rows, large_data_plans):
    numbered_df = ordered.number_rows(rows, ["key", "place"], "number", first=70001)
    assert [
        row_number for _, _, row_number in values(numbered_df, "key", "place", "number")
    ] == list(range(70001, 70301))
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert ordered.number_rows(rows.limit(0), ["place"], "number").isEmpty()


@pytest.mark.parametrize("threshold", ["2", "1000"])
def test_top_rows_per_group(spark, rows, large_data_plans, threshold):
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY place) AS nth"
    ).where("nth <= 5")
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert to_multiset(
            ordered.top_per_group(rows, ["key"], ["place"], 5, "nth")
        ) == to_multiset(expected_df)


def test_first_per_group_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in get_executed_plan(
        ordered.first_per_group(rows, ["key"], ["place DESC"])
    )


def test_medians_are_exact(rows, large_data_plans):
    amounts_by_key = defaultdict(list)
    for key, amount in values(rows.where("amount IS NOT NULL"), "key", "amount"):
        amounts_by_key[key].append(amount)
    actual = dict(
        values(compute_exact_medians(rows, ["key"], "amount"), "key", "median")
    )
    assert actual == {
        key: statistics.median(amounts) for key, amounts in amounts_by_key.items()
    }
