"""Test that reading a supplier CSV file in parallel splits matches a single-task read."""

from __future__ import annotations

import csv
import io
import random

import pytest

from airgrid.sources.csv_records import (
    WHOLE_FILE_SETTING,
    should_read_by_lines,
    read_raw_records,
    find_files_with_unclosed_quotes,
)
from airgrid.sources.inbox import list_inbox, read_inbox
from airgrid.sources.tables import Table
from tests.awkward import EDGE_CASE_TEXTS
from tests.rows import LARGE_DATA_CONF, to_multiset, session_settings, values

NOTES = Table("notes", "id bigint, title string, summary string")
SPLIT_READ_CONF = {WHOLE_FILE_SETTING: "0", "spark.sql.files.maxPartitionBytes": "2000"}


def generate_rows() -> list[tuple]:
    """Generate rows with embedded quotes and line breaks, including one value that spans several input splits."""
    rng = random.Random(1)
    fragments = [
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        '"',
        '""',
        ",",
        '",',
        "Thời sự",
        " ",
        "\\",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 4)))[:80] for _ in range(600)
    ]
    texts[301] = "7,looks like,a record\n" * 400
    return list(zip(range(300), texts[::2], texts[1::2]))


def to_csv_text(rows: list[tuple], line_end: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([NOTES.columns, *rows])
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("line_end", "in_splits"),
    [("\n", True), ("\r\n", True), ("\n", False), ("\r\n", False)],
)
def test_values_round_trip_regardless_of_split_boundaries(
    spark, tmp_path, line_end, in_splits
):
    (tmp_path / "week.csv").write_bytes(to_csv_text(generate_rows(), line_end).encode())
    with session_settings(
        spark, LARGE_DATA_CONF | SPLIT_READ_CONF if in_splits else {}
    ):
        (file,) = list_inbox(spark, str(tmp_path))
        assert file.size > 16_000 and should_read_by_lines(
            spark, file.path, file.size
        ) == (in_splits or line_end != "\n")
        records_df, validation_df = read_inbox(spark, NOTES, [file], "csv")
    assert values(records_df, *NOTES.columns) == generate_rows()
    assert values(validation_df, "reason", "row_count", "unparsed_count") == [
        (None, 300, 0)
    ]


def test_split_read_matches_whole_file_read_for_malformed_files(spark, tmp_path):
    header = ",".join(NOTES.columns)
    # Synthetic test files, most of them deliberately malformed.
    files = {
        "ragged.csv": f'\ufeff{header}\n1,,""\n\ncut,short\n \nseven,"a\nb",c\n2,a,b,c\n#3,a,b\n4,a,b',
        "_stray.csv": f'{header}\n1,a "b" c,d\n2,"e" f,g\n3,h,i\n',
        "returns.csv": f'{header}\r1,a,b\r2,"c\nd",e\r',
        "open.csv": f'{header}\n1,"never closed,x\n2,a,b\n',
        "open_and_headless.csv": '1,a,b\n2,"never closed,x\n',
        "swapped.csv": "id,summary,title\n1,a,b\n",
        "blank.csv": "\n\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    def read_results() -> tuple:
        records_df, validation_df = read_inbox(
            spark, NOTES, list_inbox(spark, str(tmp_path)), "csv"
        )
        return to_multiset(
            records_df.select("source_file", *NOTES.columns, "unparsed")
        ), to_multiset(validation_df)

    whole_file_results = read_results()
    with session_settings(spark, {WHOLE_FILE_SETTING: "0"}):
        assert read_results() == whole_file_results


def test_unclosed_quote_does_not_merge_lines(spark, tmp_path):
    # Synthetic input, deliberately malformed.
    lines = [
        '1,"never closed,x',
        *(f"{row_id},a,b" for row_id in range(2, 50)),
        '50,"nor this,x',
    ]
    (tmp_path / "open.csv").write_text("\n".join(lines))
    raw_df = read_raw_records(
        spark, [str(tmp_path)], find_files_with_unclosed_quotes(spark, [str(tmp_path)])
    )
    assert values(raw_df, "number", "record") == list(enumerate(lines, 1))
