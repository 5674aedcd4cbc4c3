"""Joins that tolerate skewed keys.

None of these helpers force a broadcast. Spark broadcasts a side whose size is below its broadcast threshold,
and shuffles both sides otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airgrid.functions.sql import Value, exprs, is_in, struct_of

# Maximum number of keys to collect into an IN filter, which lets a scan skip data that contains none of them.
MAX_IN_LIST_KEYS = 1000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step relies on
    the join's partitioning. That rules out common cases, such as joining to an aggregate on the same
    key. Joining on a struct of the key columns, which no other step uses, meets both conditions.
    """
    key_columns = [on] if isinstance(on, str) else list(on)
    join_key = f"{struct_of(key_columns)} AS _key"
    if not nulls_match:
        has_key = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
        rows = rows.where(has_key) if how in ("inner", "left_semi") else rows
        table = table.where(has_key)
    keyed_table = table.selectExpr(join_key, f"* EXCEPT ({', '.join(key_columns)})")
    return rows.selectExpr("*", join_key).join(keyed_table, "_key", how).drop("_key")


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows with a match in ``table``, which must be unique on ``on``."""
    joined = lookup(rows, table.selectExpr(on, f"true AS {flag_col}"), on)
    return joined.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def pushdown_predicate(keys: DataFrame, column: str, *extra_columns: str) -> str:
    """Build a predicate that matches all ``keys`` and can be evaluated against Parquet statistics.

    Return 'true' if there are too many keys or one may be invalid UTF-8 (collected as U+FFFD), and 'false' if none.
    """
    key_rows = keys.select(column, *extra_columns).distinct().take(MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > MAX_IN_LIST_KEYS or any(
        "\ufffd" in str(value) for key in key_rows for value in key
    ):
        return "true"
    return (
        " AND ".join(
            _null_safe_is_in(name, set(values))
            for name, values in zip((column, *extra_columns), zip(*key_rows))
        )
        or "false"
    )


def _null_safe_is_in(column: str, values: set[Value]) -> str:
    in_predicate = is_in(column, sorted(values - {None}))
    return f"({in_predicate} OR {column} IS NULL)" if None in values else in_predicate


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never moves a whole group into one task."""
    return lookup(
        rows,
        rows.groupBy(*group).agg(*exprs(*aggregates)),
        group,
        "inner",
        nulls_match=True,
    )


def cross_join_values(
    rows: DataFrame, values: DataFrame, inline_limit: int = 1000
) -> DataFrame:
    """Cross join ``rows`` with ``values``, such as the websites or the partners.

    Up to ``inline_limit`` values are inlined as a literal in the plan, which avoids shuffling ``rows``. Above that,
    one side is hashed to the rows of a grid and the other to its columns, and they are joined on the grid cell.
    """
    json_values = [
        row[0] for row in values.selectExpr("to_json(struct(*))").take(inline_limit + 1)
    ]
    if len(json_values) <= inline_limit:
        return rows.select(
            "*",
            F.inline(
                F.from_json(
                    F.lit(f"[{','.join(json_values)}]"), ArrayType(values.schema)
                )
            ),
        )

    grid_size = (
        math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    )
    hash_bucket = f"pmod(hash(*), {grid_size})"
    all_buckets = f"explode(sequence(0, {grid_size - 1}))"
    left = rows.selectExpr("*", f"{hash_bucket} AS _row", f"{all_buckets} AS _column")
    right = values.selectExpr(
        "*", f"{all_buckets} AS _row", f"{hash_bucket} AS _column"
    )
    return left.join(right, ["_row", "_column"]).drop("_row", "_column")
