"""Supplier inbox reader. Reconciles the file listing with the records read, so every file is loaded or rejected."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airgrid.functions.sql import exprs, literal
from airgrid.operators.joins import lookup
from airgrid.sources import folders
from airgrid.sources.csv_records import (
    should_read_by_lines,
    read_raw_records,
    find_files_with_unclosed_quotes,
)
from airgrid.sources.flat_files import parse_csv_records, read_records
from airgrid.sources.scratch import materialize, new_scratch_path
from airgrid.sources.tables import Table

# Marker and metadata files that writers leave next to their output, and temporary paths of files still being written.
_MARKER_FILE_PATTERN = re.compile(
    r"/_(SUCCESS|started_\d+|committed_\d+)$|/_spark_metadata/|/\.[^/]*\.crc$"
)
_INCOMPLETE_FILE_PATTERN = re.compile(r"/\.|/_temporary/|\._COPYING_$")


class InboxFile(NamedTuple):
    """A file's full path, its path relative to the inbox, and its size in bytes."""

    path: str
    within: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def refusal(self) -> str | None:
        """The reason for rejecting the file without reading it, if any."""
        return (
            "upload in progress"
            if _INCOMPLETE_FILE_PATTERN.search(self.within)
            else None if self.size else "empty"
        )

    @property
    def is_overlooked(self) -> bool:
        """Whether Spark skips the file when listing the inbox."""
        return self.refusal is not None or "/_" in self.within


def list_inbox(spark: SparkSession, folder: str) -> list[InboxFile]:
    """List all files under ``folder`` recursively, excluding marker files."""
    inbox = folders.qualify_path(spark, folder)
    files = (
        InboxFile(path, path.removeprefix(inbox), size)
        for path, size in folders.list_files_recursively(spark, inbox)
    )
    return sorted(
        file for file in files if not _MARKER_FILE_PATTERN.search(file.within)
    )


def read_inbox(
    spark: SparkSession, table: Table, files: Sequence[InboxFile], file_format: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records of the valid ``files``, and one status row per file with its counts or rejection ``reason``.

    Both DataFrames have ``source_file`` and ``source_path``. Malformed records keep their raw text in ``unparsed``. An
    entire CSV file is rejected if its header does not match the table's columns in order, or if it has an unclosed
    quote, which would consume the following records. Large files are split across tasks without changing the result.
    """
    copy_dir = folders.qualify_path(spark, new_scratch_path(spark))
    folders.create(spark, f"{copy_dir}/none")
    read_paths = [
        None if file.refusal else _ensure_readable_path(spark, file, f"{copy_dir}/{i}")
        for i, file in enumerate(files)
    ]
    file_sizes = {
        read_path: file.size for read_path, file in zip(read_paths, files) if read_path
    }
    is_csv = file_format == "csv"
    line_mode_paths = {
        path
        for path, size in file_sizes.items()
        if is_csv and should_read_by_lines(spark, path, size)
    }

    def to_glob_patterns(paths: Iterable[str]) -> list[str]:
        """Escape ``paths``, falling back to an empty folder because Spark requires at least one input path."""
        return sorted(map(folders.escaped, paths)) or [f"{copy_dir}/none"]

    records_df = read_records(
        spark, table, to_glob_patterns(file_sizes.keys() - line_mode_paths), file_format
    )
    unclosed_quotes_df = (
        materialize(
            find_files_with_unclosed_quotes(spark, to_glob_patterns(file_sizes))
        )
        if is_csv
        else None
    )
    if line_mode_paths:
        records_df = records_df.union(
            parse_csv_records(
                read_raw_records(
                    spark, to_glob_patterns(line_mode_paths), unclosed_quotes_df
                ),
                table,
            )
        )
    records_df = materialize(records_df)

    stats_df = records_df.groupBy("read_from").agg(
        *exprs(
            "count_if(unparsed IS NULL) AS row_count",
            f"count(unparsed) - {is_csv:d} AS unparsed_count",
            f"min(number) + {is_csv:d} AS first_record",
            f"{_build_header_check(table) if is_csv else 'string(NULL)'} AS fault",
        )
    )
    if is_csv:
        stats_df = stats_df.join(
            unclosed_quotes_df.selectExpr(
                "read_from", "'unclosed quote' AS quote_fault"
            ),
            "read_from",
            "left",
        )
    reason_expr = f"coalesce(refusal, fault, {'quote_fault, ' * is_csv}if(read_from IS NULL, 'empty', NULL))"
    stats_by_path_df = stats_df.selectExpr(
        "*", "url_decode(replace(read_from, '+', '%2B')) AS location"
    )
    listing_df = _build_file_listing(spark, files, read_paths).join(
        stats_by_path_df, "location", "left"
    )
    file_status_df = materialize(listing_df.selectExpr("*", f"{reason_expr} AS reason"))

    # Safe to broadcast: there is one row per file, and the file list is already in memory.
    valid_files_df = file_status_df.where("reason IS NULL").select(
        "read_from", "first_record", "source_file", "source_path"
    )
    count_exprs = (
        f"if(reason IS NULL, {column}, 0) AS {column}"
        for column in ("row_count", "unparsed_count")
    )
    return (
        lookup(
            records_df, valid_files_df.hint("broadcast"), "read_from", "inner"
        ).where("number >= first_record"),
        file_status_df.selectExpr(
            "source_file", "source_path", "size", "reason", *count_exprs
        ),
    )


def _ensure_readable_path(
    spark: SparkSession, file: InboxFile, copy_prefix: str
) -> str:
    """Return a readable path, copying the file if its name starts with an underscore, since Spark skips such files."""
    if not file.name.startswith("_"):
        return file.path
    folders.copy_file(spark, file.path, copy_prefix + file.name)
    return copy_prefix + file.name


def _build_file_listing(
    spark: SparkSession, files: Sequence[InboxFile], read_paths: Sequence[str | None]
) -> DataFrame:
    string_columns = {
        "source_file": [file.name for file in files],
        "source_path": [file.path for file in files],
        "refusal": [file.refusal for file in files],
        "location": read_paths,
    }
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    return spark.createDataFrame(
        pa.table(
            columns | {"size": pa.array([file.size for file in files], pa.int64())}
        )
    )


def _build_header_check(table: Table) -> str:
    """Build an aggregate expression over a file's records that returns its header error, or null if there is none.

    The header appears in ``unparsed`` because column names do not parse as numbers or timestamps.
    """
    actual = (
        r"split(regexp_replace(min_by(unparsed, number), r'^﻿|\x22|[\r\n]+$', ''), ',')"
    )
    expected = f"array({', '.join(map(literal, table.columns))})"
    return f"""CASE WHEN {actual} = {expected} THEN NULL
                    WHEN sort_array({actual}) = sort_array({expected}) THEN 'columns out of order'
                    WHEN arrays_overlap({actual}, {expected}) THEN 'missing or unknown columns'
                    ELSE 'no header' END"""
