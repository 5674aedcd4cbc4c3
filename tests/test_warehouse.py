"""Tests for the Parquet warehouse and the scratch directory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from airgrid.operators.airings import filter_in_window
from airgrid.sources import folders
from airgrid.sources.scratch import materialize, scratch_scope, get_scratch_root
from airgrid.sources.tables import EXPORT, Table
from airgrid.sources.warehouse import Warehouse, find_seed_tables
from tests.rows import (
    SETTINGS,
    make_airing_row,
    at,
    get_executed_plan,
    frame,
    read_parquet_rows,
    get_explain_output,
    session_settings,
    list_table_files,
    values,
)

NOTES = Table("notes", "topic string, note int", key=("topic",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "with space"))


@pytest.fixture
def notes(spark):
    return lambda values_sql: spark.sql(f"VALUES {values_sql} AS t(topic, note)")


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(NOTES)
    assert warehouse.read(NOTES).dtypes == [("topic", "string"), ("note", "int")]
    assert warehouse.read(NOTES).isEmpty()


def test_optimizer_eliminates_join_with_missing_table(warehouse, notes):
    notes_df = notes("('a', 1)")
    empty_df = warehouse.read(NOTES)
    assert "Join" not in get_explain_output(
        notes_df.join(empty_df, "topic", "left_anti")
    ) + get_explain_output(empty_df.join(notes_df, "topic", "left_anti"))


def test_merge_replaces_all_rows_with_matching_key(warehouse, notes):
    warehouse.append(NOTES, notes("('a', 1), ('a', 2), ('b', 3), (NULL, 4)"))
    warehouse.merge(NOTES, notes("('a', 5), (NULL, 6), ('c', 7)"))
    warehouse.append(NOTES, notes("('a', 8)"))
    assert (
        values(warehouse.read(NOTES), "note")
        == read_parquet_rows(warehouse, NOTES, "note")
        == [3, 5, 6, 7, 8]
    )


@pytest.mark.parametrize(
    "topic", [r"'it\'s a\\b'", "concat('$', '{x}', chr(0), chr(10))", "string(X'61FF')"]
)
def test_merge_matches_keys_with_special_characters(warehouse, notes, topic):
    warehouse.append(NOTES, notes(f"({topic}, 1), ('other', 2)"))
    warehouse.merge(NOTES, notes(f"({topic}, 3)"))
    assert values(warehouse.read(NOTES), "note") == [2, 3]


def test_merge_preserves_unaffected_files_and_archives_replaced_files(warehouse, notes):
    warehouse.append(NOTES, notes("('a', 1)"))
    (unaffected_file,) = list_table_files(warehouse, NOTES)
    warehouse.append(NOTES, notes("('b', 2)"))
    (affected_file,) = list_table_files(warehouse, NOTES) - {unaffected_file}
    warehouse.merge(NOTES, notes("('b', 3)"))
    assert unaffected_file.exists() and not affected_file.exists()
    assert [
        path.name for path in Path(warehouse.root).glob("_retired/**/*.parquet")
    ] == [affected_file.name]


def test_table_supports_self_overwrite_and_draft_is_visible_only_after_publish(
    warehouse, notes
):
    warehouse.replace(NOTES, notes("('a', 1)"))
    draft = warehouse.open(NOTES).draft(
        warehouse.read(NOTES).selectExpr("topic", "note + 1 AS note")
    )
    assert (draft.count, read_parquet_rows(warehouse, NOTES, "note")) == (1, [1])
    assert (
        values(draft.publish().rows, "note")
        == read_parquet_rows(warehouse, NOTES, "note")
        == [2]
    )


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_next_job_completes_interrupted_commit(
    warehouse, notes, monkeypatch, moves_made
):
    warehouse.replace(NOTES, notes("('a', 1), ('b', 2)"))
    original_move = folders.move
    allowed_moves = iter(range(moves_made))

    def move_or_crash(*args) -> None:
        if next(allowed_moves, None) is None:
            raise SystemExit
        original_move(*args)

    with monkeypatch.context() as patcher, pytest.raises(SystemExit):
        patcher.setattr(folders, "move", move_or_crash)
        warehouse.replace(NOTES, notes("('a', 3), ('b', 4)"))
    assert (
        values(warehouse.read(NOTES), "note")
        == read_parquet_rows(warehouse, NOTES, "note")
        == [3, 4]
    )


def test_rewrite_preserves_concurrently_appended_rows(warehouse, notes):
    warehouse.append(NOTES, notes("('a', 1)"))
    snapshot = warehouse.open(NOTES)
    warehouse.append(NOTES, notes("('a', 2)"))
    warehouse.append(NOTES, notes("('b', 3)"))
    snapshot.replace(snapshot.rows.selectExpr("topic", "note * 10 AS note"))
    assert values(warehouse.read(NOTES), "note") == [2, 3, 10]


def test_concurrent_appends_are_all_committed(warehouse, notes):
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(lambda i: warehouse.append(NOTES, notes(f"('a', {i})")), range(16))
        )
    assert values(warehouse.read(NOTES), "note") == list(range(16))


def test_failed_write_leaves_table_unchanged(spark, warehouse, notes):
    warehouse.replace(NOTES, notes("('a', 1)"))
    failing_df = spark.range(9).selectExpr(
        "'b' AS topic", "if(id = 8, raise_error('disk gone'), id) AS note"
    )
    with pytest.raises(Exception, match="disk gone"):
        warehouse.replace(NOTES, failing_df)
    warehouse.append(NOTES, notes("('c', 2)"))
    assert values(warehouse.read(NOTES), "note") == [1, 2]


def test_find_seed_tables_raises_for_directory_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_seed_tables(spark, str(tmp_path))


def test_export_window_prunes_day_partitions(spark, warehouse):
    rows = [make_airing_row(f"B{day}", at("10:00", day)) for day in range(-3, 3)] + [
        make_airing_row("undated", broadcast_date="?")
    ]
    warehouse.replace(EXPORT, frame(spark, EXPORT, rows))
    filtered_df = filter_in_window(warehouse.read(EXPORT), SETTINGS.export_window(1))
    assert values(filtered_df, "broadcast_id") == ["B-1", "B0"]
    assert "PartitionFilters: [guide_day" in get_executed_plan(filtered_df)
    assert warehouse.read(EXPORT).count() == len(rows)


def test_scratch_uses_checkpoint_directory_and_scope_removes_only_its_own_files(
    spark, tmp_path
):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    spark_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, spark_conf):
        unscoped_path = get_file_path(materialize(spark.range(3)))
        with scratch_scope(spark):
            scoped_path = get_file_path(materialize(spark.range(3)))
            assert scoped_path.exists()
    assert unscoped_path.is_relative_to(tmp_path) and scoped_path.is_relative_to(
        tmp_path
    )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_scratch_root_does_not_fall_back_to_local_directory_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
