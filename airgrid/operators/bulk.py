"""Filter large, wide DataFrames without shuffling full rows (late materialization).

A join or window shuffles whole rows, including text columns, at many times their on-disk size. Here it runs only on
the required columns and each row's position in its Parquet file. The result, a few bits per row, is then joined to a
second scan.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.sources import folders
from airgrid.sources.scratch import materialize_with_totals

# Session config key and default for the maximum input size, in bytes, at which full rows are still shuffled.
BULK_SETTING = "spark.airgrid.bulkBytes"
_BULK_BYTES = 10 << 20

_WORDS_PER_BLOCK = 16
_BROADCAST_BYTES = 64 << 20

Selection = Callable[[DataFrame], DataFrame]


def is_bulk(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are large enough to justify an extra step to shrink the shuffle."""
    spark = df.sparkSession
    threshold = int(spark.conf.get(BULK_SETTING, str(_BULK_BYTES)))
    return any(
        size > threshold
        for size in accumulate(
            folders.size(spark, unquote(path)) for path in df.inputFiles()
        )
    )


def apply_selection(df: DataFrame, select: Selection) -> DataFrame:
    """Return ``select(df)`` for a filter-only ``select``. ``df`` must meet the requirements of :func:`with_outcome`."""
    if not is_bulk(df):
        return select(df)
    return with_outcome(df, select, "1", 1).where("outcome = 1").drop("outcome")


def with_outcome(
    df: DataFrame, select: Selection, outcome_expr: str, max_outcome: int
) -> DataFrame:
    """Add an ``outcome`` column: ``outcome_expr`` (1 to ``max_outcome``) for rows that ``select`` keeps, otherwise 0.

    ``df`` must come from a single Parquet scan with only filters and projections applied. ``select`` must pass through
    unknown columns and must not give a row two different outcomes. Outcomes are broadcast up to a fixed size limit,
    above which a shuffle join is used.
    """
    bit_width = max_outcome.bit_length()
    rows_per_word = 64 // bit_width
    word = f"int(_row DIV {rows_per_word} % {_WORDS_PER_BLOCK})"
    shift = f"int(_row % {rows_per_word} * {bit_width})"
    block = f"_row DIV {rows_per_word * _WORDS_PER_BLOCK} AS _block"
    indexed = df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _source", "_metadata.row_index AS _row"
    )

    word_aggs = ", ".join(
        f"bit_or(if(word = {i}, bits, 0L))" for i in range(_WORDS_PER_BLOCK)
    )
    blocks, totals = materialize_with_totals(
        select(indexed)
        .selectExpr(
            "_source",
            block,
            f"{word} AS word",
            f"shiftleft(bigint({outcome_expr}), {shift}) AS bits",
        )
        .groupBy("_source", "_block")
        .agg(*exprs(f"array({word_aggs}) AS _words")),
        blocks="count(*)",
    )
    if totals["blocks"] * _WORDS_PER_BLOCK * 8 <= _BROADCAST_BYTES:
        blocks = blocks.hint("broadcast")
    unpacked = f"int(coalesce(shiftrightunsigned(_words[{word}], {shift}) & {(1 << bit_width) - 1}, 0)) AS outcome"
    return (
        indexed.selectExpr("*", block)
        .join(blocks, ["_source", "_block"], "left")
        .selectExpr(*df.columns, unpacked)
    )
