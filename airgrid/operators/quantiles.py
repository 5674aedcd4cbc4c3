"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import (
    build_skew_condition,
    with_window_columns,
    sum_preceding,
)


def compute_exact_medians(
    rows: DataFrame, group: Sequence[str], column: str
) -> DataFrame:
    """Return the ``median`` of the non-null ``column`` values per group, omitting groups that have none.

    Spark's built-in median holds all of a group's values in one task's memory. This version counts each distinct
    value and locates the median from the cumulative count.
    """
    value_counts = (
        rows.where(f"{column} IS NOT NULL")
        .groupBy(*group, column)
        .agg(*exprs("count(*) AS times"))
    )
    group_sizes = value_counts.groupBy(*group).agg(*exprs("sum(times) AS size"))
    cumulative_counts = with_window_columns(
        value_counts,
        group,
        [column],
        build_skew_condition(rows, group),
        below=sum_preceding("times"),
    )
    return (
        lookup(cumulative_counts, group_sizes, group, nulls_match=True)
        .where("2 * below <= size AND 2 * (below + times) >= size")
        .groupBy(*group)
        .agg(*exprs(f"avg({column}) AS median"))
    )
