"""Read multiline CSV files in parallel, using multiple tasks per file.

Spark treats CSV files with line breaks in quoted fields as non-splittable, because a task starting mid-file cannot tell
whether it is inside quotes. Only lines with an odd number of quotes change that state, and they alternate: one opens a
multiline record and the next closes it. This module reads the file as lines, pairs up those few boundary lines, and
shuffles only the lines between them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs
from airgrid.operators.bloom import BloomFilter
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import lead_value, row_position, with_window_columns
from airgrid.sources import folders
from airgrid.sources.scratch import materialize

# Config key and default for the largest file, in bytes, that is read by a single task.
WHOLE_FILE_SETTING = "spark.airgrid.wholeFileBytes"
_DEFAULT_WHOLE_FILE_BYTES = 256 << 20

_MAX_HEADER_BYTES = 4096

_HAS_ODD_QUOTE_COUNT = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)
_LINE_KEY = ["read_from", "number"]
_LINE_HASH = "xxhash64(read_from, number)"


def should_read_by_lines(spark: SparkSession, path: str, size_bytes: int) -> bool:
    """Return whether a file is too large for one task or has CRLF line endings, which Spark normalizes inside fields.

    Files with CR-only line endings always use Spark's CSV reader.
    """
    line_ending = re.search(
        rb"\r\n|\r|\n|\Z", folders.read_file(spark, path, _MAX_HEADER_BYTES)
    )[0]
    is_large = size_bytes > int(
        spark.conf.get(WHOLE_FILE_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES))
    )
    return line_ending == b"\r\n" or (line_ending == b"\n" and is_large)


def find_files_with_unclosed_quotes(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Return the files with unbalanced quotes, identified by ``read_from``.

    A CSV parser cannot detect these, because it treats any later quote as the closing one.
    """
    odd_quote_lines = (
        spark.read.text(list(paths))
        .selectExpr("_metadata.file_path AS read_from", "value")
        .where(_HAS_ODD_QUOTE_COUNT)
    )
    has_closing_quote = r"""replace(value, '""') RLIKE r'^[^"]*+"(,|$)'"""
    unclosed_expr = f"count(*) % 2 = 1 OR 2 * count_if({has_closing_quote}) < count(*) AS is_unclosed"
    return (
        odd_quote_lines.groupBy("read_from")
        .agg(*exprs(unclosed_expr))
        .where("is_unclosed")
    )


def read_raw_records(
    spark: SparkSession, paths: Sequence[str], malformed_files: DataFrame
) -> DataFrame:
    """Return each raw ``record`` without its line ending, with its file (``read_from``) and first line ``number``.

    Empty lines between records are skipped. In ``malformed_files``, which have unclosed quotes, every line is treated
    as a record so that an unmatched quote cannot pull a large range of lines into one task.
    """
    lines = _read_numbered_lines(spark, paths)
    boundaries = materialize(
        lookup(
            lines.where("is_odd").select(*_LINE_KEY),
            malformed_files,
            "read_from",
            "left_anti",
        )
    )
    spans = with_window_columns(
        boundaries,
        ["read_from"],
        ["number"],
        place=row_position(),
        closed_at=lead_value("number"),
    )
    multiline_index = materialize(
        spans.where("place % 2 = 1").selectExpr(
            "read_from",
            "number AS opened_at",
            "explode(sequence(number, closed_at)) AS line",
        )
    ).withColumnRenamed("line", "number")

    may_be_multiline = BloomFilter(multiline_index.selectExpr(_LINE_HASH)).admits(
        _LINE_HASH
    )
    reassembled = (
        lookup(lines.where(may_be_multiline), multiline_index, _LINE_KEY)
        .selectExpr(
            "read_from",
            "coalesce(opened_at, number) AS opened_at",
            "struct(number, value) AS line",
        )
        .groupBy("read_from", "opened_at")
        .agg(*exprs(r"array_join(sort_array(collect_list(line)).value, '\n')"))
    )
    records = (
        lines.where(~may_be_multiline).select(*_LINE_KEY, "value").union(reassembled)
    )
    strip_cr_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return records.selectExpr(*_LINE_KEY, f"{strip_cr_expr} AS record").where(
        "record <> ''"
    )


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file's lines and number them consecutively. The window processes only one row per file split."""
    lines = materialize(
        spark.read.text(list(paths), lineSep="\n").selectExpr(
            "_metadata.file_path AS read_from",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            f"{_HAS_ODD_QUOTE_COUNT} AS is_odd",
            "value",
        )
    )
    splits = lines.groupBy("read_from", "split").agg(
        *exprs("count(*) AS size", "max(serial) AS last")
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY read_from ORDER BY split) - last AS shift"
    )
    with_offsets = lookup(
        lines,
        materialize(splits.selectExpr("read_from", "split", offset_expr)),
        ["read_from", "split"],
    )
    return with_offsets.selectExpr(
        "read_from", "serial + shift AS number", "is_odd", "value"
    )
