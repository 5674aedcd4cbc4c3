"""Skew-tolerant window functions for groups of any size.

A window function sorts each group in a single task, which fails when one channel or partner accounts for a
third of the table. Skewed groups are range-partitioned into blocks instead. Each block is windowed
independently, and the results are combined with one-row summaries of the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, is_in, struct_of
from airgrid.sources.scratch import materialize

# Session config key for the maximum number of rows per window partition, and its default.
SKEW_THRESHOLD_SETTING = "spark.airgrid.hotGroupRows"
_DEFAULT_SKEW_THRESHOLD_ROWS = 50_000
_MAX_LISTED_GROUPS = 1000

NO_SKEWED_GROUPS = "false"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowSpecTemplate:
    """SQL templates for a window computation over an ordered group.

    ``window`` evaluates ``value`` over ordered rows, ``summary`` aggregates a block to a single value,
    and ``merge`` combines the result within a block with the result over the other blocks.
    """

    value: str
    window: str
    summary: str
    merge: str


def _aggregate_preceding(aggregate: str, value: str, merge: str) -> WindowSpecTemplate:
    return WindowSpecTemplate(
        value,
        f"{aggregate}({{0}}) OVER ({{1}} {_PRECEDING_ROWS_FRAME})",
        f"{aggregate}({{0}})",
        merge,
    )


def _adjacent_value(
    offset_func: str, boundary_func: str, value: str
) -> WindowSpecTemplate:
    value_struct = f"named_struct('value', {value})"
    return WindowSpecTemplate(
        value_struct,
        f"{offset_func}({{0}}) OVER ({{1}})",
        f"{boundary_func}({{0}}, _seq)",
        "coalesce({0}, {1}).value",
    )


def row_position(first: int = 1) -> WindowSpecTemplate:
    """Return a spec for the row number within the group, starting at ``first``."""
    return _aggregate_preceding(
        "sum", "1", f"coalesce({{0}}, 0) + coalesce({{1}}, 0) + {first}"
    )


def sum_preceding(value: str) -> WindowSpecTemplate:
    """Return a spec for the sum of ``value`` over the preceding rows (0 for the first row)."""
    return _aggregate_preceding("sum", value, "coalesce({0}, 0) + coalesce({1}, 0)")


def max_preceding(value: str) -> WindowSpecTemplate:
    """Return a spec for the maximum ``value`` over the preceding rows (null for the first row)."""
    return _aggregate_preceding("max", value, "greatest({0}, {1})")


def min_preceding(value: str) -> WindowSpecTemplate:
    """Return a spec for the minimum ``value`` over the preceding rows (null for the first row)."""
    return _aggregate_preceding("min", value, "least({0}, {1})")


def lag_value(value: str) -> WindowSpecTemplate:
    """Return a spec for ``value`` in the previous row (null for the first row)."""
    return _adjacent_value("lag", "max_by", value)


def lead_value(value: str) -> WindowSpecTemplate:
    """Return a spec for ``value`` in the next row (null for the last row)."""
    return _adjacent_value("lead", "min_by", value)


def build_skew_condition(rows: DataFrame, group: Sequence[str]) -> str:
    """Build a predicate on the ``group`` columns that matches every group in ``rows`` too large for one task.

    The predicate lists the hashes of the skewed groups. If there are too many to list, it matches all groups.
    """
    group_hash = f"xxhash64({', '.join(group)})"
    skewed_groups = (
        rows.groupBy(*exprs(group_hash))
        .count()
        .where(f"count > {_get_skew_threshold(rows)}")
        .take(_MAX_LISTED_GROUPS + 1)
    )
    if not skewed_groups:
        return NO_SKEWED_GROUPS
    return (
        "true"
        if len(skewed_groups) > _MAX_LISTED_GROUPS
        else is_in(group_hash, (row[0] for row in skewed_groups))
    )


def with_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    hot: str | None = None,
    **specs: WindowSpecTemplate,
) -> DataFrame:
    """Add a window column for each of ``specs``, partitioned by ``group`` and sorted by ``order``.

    ``order`` lists ascending, nulls-first expressions and should break any ties that affect the result. Groups are
    counted to detect skew, unless ``hot`` supplies a :func:`build_skew_condition` predicate from rows that are cheaper
    to count. The predicate affects only the query plan, which is a plain window when no group is skewed.
    """
    hot = hot or build_skew_condition(rows, group)
    if hot == NO_SKEWED_GROUPS:
        return _compute_in_single_window(rows, group, order, specs)
    regular_rows = rows.where(f"NOT {hot}")
    skewed_rows = rows.where(hot)
    return _compute_in_single_window(regular_rows, group, order, specs).unionByName(
        _compute_in_blocks(skewed_rows, group, order, specs)
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers sorted by ``order``. The result is materialized, so the numbers are stable.

    Only per-partition statistics are collected to the driver, to compute each sorted partition's offset.
    """
    partitioned = _range_partition_with_sequence(rows, order)
    partition_stats = (
        partitioned.groupBy("_range").agg(*exprs("min(_seq)", "count(*)")).collect()
    )
    offsets, next_number = {}, first
    for partition_id, min_seq, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_seq
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        "* EXCEPT (_range, _seq)",
        f"_seq + array({offsets_sql})[_range] AS {output_col}",
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group in ascending ``order``, numbered from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark also applies the limit before the shuffle; above it, skewed groups are split.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.selectExpr(
            "*",
            f"row_number() OVER ({_build_window_clause(group, order)}) AS {rank_col}",
        )
    else:
        ranked = with_window_columns(rows, group, order, **{rank_col: row_position()})
    return ranked.where(f"{rank_col} <= {limit}")


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. ``order`` may use DESC.

    Spark also applies the limit map-side, so each task shuffles at most one row per group.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({_build_window_clause(group, order)}) AS _rank"
    )
    return ranked.where("_rank = 1").drop("_rank")


def _get_skew_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )


def _build_window_clause(group: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"


def _range_partition_with_sequence(
    rows: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ``rows`` into range partitions (``_range``). ``_seq`` increases with ``order``, by 1 within a partition.

    Range boundaries are sampled, so the result is materialized to keep it consistent across reads.
    """
    sort_keys = exprs(*order)
    partitioned = (
        rows.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else rows.repartitionByRange(*sort_keys)
    )
    id_columns = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _seq",
    )
    return materialize(
        partitioned.sortWithinPartitions(*sort_keys).selectExpr("*", *id_columns)
    )


def _compute_in_single_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    specs: dict[str, WindowSpecTemplate],
) -> DataFrame:
    window = _build_window_clause(group, order)
    result_exprs = (
        f"{spec.merge.format(spec.window.format(spec.value, window), 'NULL')} AS {name}"
        for name, spec in specs.items()
    )
    return rows.selectExpr("*", *result_exprs)


def _compute_in_blocks(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    specs: dict[str, WindowSpecTemplate],
) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _range_partition_with_sequence(
        rows, [*group, *order], num_partitions
    ).selectExpr(
        "*",
        f"{struct_of(group)} AS _group",
        f"_seq DIV {_get_skew_threshold(rows)} AS _block",
    )
    group_window = _build_window_clause(["_group"], ["_block"])
    block_window = _build_window_clause(["_group", "_block"], ["_seq"])

    summaries = blocks.groupBy("_group", "_block").agg(
        *exprs(
            *(
                f"{spec.summary.format(spec.value)} AS {name}"
                for name, spec in specs.items()
            )
        )
    )
    carry_exprs = (
        f"{spec.window.format(name, group_window)} AS _carried_{name}"
        for name, spec in specs.items()
    )
    result_exprs = (
        f"{spec.merge.format(spec.window.format(spec.value, block_window), f'_carried_{name}')} AS {name}"
        for name, spec in specs.items()
    )
    joined = blocks.join(
        summaries.selectExpr("_group", "_block", *carry_exprs), ["_group", "_block"]
    )
    return joined.selectExpr(*rows.columns, *result_exprs)
