"""Test writing documents to named output files."""

from __future__ import annotations

import pytest

from airgrid.sources.documents import CHUNK_LINES_SETTING, write_documents
from tests.rows import session_settings, shuffling_less_than


def make_numbered_lines_df(
    spark, line_counts: dict[str, int], text_expr: str = "CAST(position AS STRING)"
):
    files_df = spark.createDataFrame(
        list(line_counts.items()), "file_name string, size long"
    )
    lines_df = files_df.selectExpr(
        "file_name", "explode(sequence(size - 1, 0)) AS position"
    )
    return lines_df.selectExpr("*", f"{text_expr} AS text")


def test_writes_all_lines_in_order_for_any_document_length(spark, tmp_path):
    output_dir, line_counts = tmp_path / "out #1", {
        "one": 1,
        "almost": 9,
        "exact": 10,
        "over": 11,
        "hot": 1234,
    }
    with session_settings(
        spark,
        {
            CHUNK_LINES_SETTING: "10",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        write_documents(
            make_numbered_lines_df(spark, line_counts), str(output_dir), "end"
        )

    actual = {path.name: path.read_text().splitlines() for path in output_dir.iterdir()}
    assert actual == {
        name: [*map(str, range(count)), "end"] for name, count in line_counts.items()
    }
    assert not any(tmp_path.rglob("_staging*"))


def test_failed_write_preserves_previous_file(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_documents(make_numbered_lines_df(spark, {"guide": 2}), str(output_dir), "end")
    invalid_df = make_numbered_lines_df(
        spark, {"guide": 5}, "if(position = 3, NULL, 'new')"
    )
    with pytest.raises(Exception, match="TypeError"):
        write_documents(invalid_df, str(output_dir), "end")
    assert {path.name: path.read_text() for path in output_dir.iterdir()} == {
        "guide": "0\n1\nend\n"
    }


def test_consecutive_lines_are_batched_before_shuffle(spark, tmp_path):
    with shuffling_less_than(spark, 10, "Records"):
        write_documents(
            make_numbered_lines_df(spark, {"a": 3000, "b": 2000}), str(tmp_path)
        )
    assert (tmp_path / "b").read_text().splitlines() == [*map(str, range(2000))]


def test_lines_from_multiple_partitions_are_written_in_order(spark, tmp_path):
    write_documents(
        make_numbered_lines_df(spark, {"a": 300, "b": 200}).repartition(3, "position"),
        str(tmp_path),
    )
    assert (tmp_path / "a").read_text().splitlines() == [*map(str, range(300))]
