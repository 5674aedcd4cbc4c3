"""Tables as plain partitioned Parquet: ``spark.read.parquet("<root>/<table>")`` returns exactly the current rows.

Spark cannot overwrite a folder that it is reading, so each job stages its output in its own folder under ``_incoming``.
On commit, the staged files are swapped with the files they replace, which move to ``_retired`` and are never deleted.
Only files that the job has read are removed from a table, so concurrent appends are preserved.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrid.functions.sql import exprs
from airgrid.operators.bulk import is_bulk, apply_selection
from airgrid.operators.joins import lookup, pushdown_predicate
from airgrid.operators.parcels import DICTIONARY_BYTES, rebalance_compressed
from airgrid.session import COMPRESSED_REBALANCE_CONF, REWRITE_CONF, lent_settings
from airgrid.sources import folders
from airgrid.sources.scratch import materialize
from airgrid.sources.tables import BASE_TABLES, Table

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# File name prefix for data copied unchanged from a seed.
_SEED_COPY = "seed"

# Tables with fewer columns gain too little from a compressed rebalance.
_COMPRESSED_REBALANCE_COLUMNS = 12

_commit_lock = threading.RLock()


class WriteConflict(RuntimeError):
    """Raised when another job has replaced rows that this job read. Nothing was committed; retry the job."""


def find_seed_tables(
    spark: SparkSession, folder: str, exclude: Collection[Table] = ()
) -> dict[str, str]:
    """Return the paths, by table name, of the base tables stored in ``folder`` as ``<name>.parquet``."""
    paths_by_name = {
        path.rpartition("/")[2]: path
        for path in folders.glob_paths(spark, f"{folder}/*.parquet")
    }
    seed_tables = [
        table for table in BASE_TABLES if f"{table.name}.parquet" in paths_by_name
    ]
    if not seed_tables:
        raise FileNotFoundError(f"no guide tables in {folder}")
    return {
        table.name: paths_by_name[f"{table.name}.parquet"]
        for table in seed_tables
        if table not in exclude
    }


class Warehouse:
    """Reads and writes the tables under ``root``.

    ``seeds`` maps table names to existing Parquet data. A seed is read-only and is used in place of its table until
    the first write, which stores the whole table in its own folder.
    """

    def __init__(
        self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    @property
    def location(self) -> str:
        """The fully qualified ``root``, including scheme and host."""
        return folders.qualify_path(self.spark, self.root)

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def is_stored(self, table: Table) -> bool:
        """Return whether the table's folder exists, first completing any commit that a failed job left unfinished."""
        with _commit_lock:
            for manifest_path in folders.glob_paths(
                self.spark, f"{self.root}/_incoming/{table.name}/*/_moves"
            ):
                _apply_file_moves(self, table, manifest_path.rpartition("/")[0])
            return folders.exists(self.spark, self.folder(table))

    def exists(self, table: Table) -> bool:
        return table.name in self.seeds or self.is_stored(table)

    def size(self, table: Table) -> int:
        """Return the total size of the table's files in bytes."""
        is_seed = table.name in self.seeds and not self.is_stored(table)
        return folders.size(
            self.spark, self.seeds[table.name] if is_seed else self.folder(table)
        )

    def open(
        self, table: Table, partition_values: Collection[object] | None = None
    ) -> FileSet:
        """Return the table's current files, listing only the partitions in ``partition_values`` if given.

        Seeds are unpartitioned and always opened in full.
        """
        if not self.is_stored(table):
            seed_path = self.seeds.get(table.name)
            return (
                FileSet(self, table, _scan_seed(self, table, seed_path), is_seed=True)
                if seed_path
                else self.no_files(table)
            )
        if partition_values is None:
            return FileSet(self, table, _scan(self, table, [self.folder(table)]))
        paths = sorted({self._part_folder(table, value) for value in partition_values})
        return FileSet(
            self,
            table,
            _scan(
                self,
                table,
                [path for path in paths if folders.exists(self.spark, path)],
            ),
        )

    def no_files(self, table: Table) -> FileSet:
        """Return an empty file set. Replacing it appends to the table."""
        return FileSet(self, table, None)

    def read(self, table: Table, predicate: str | None = None) -> DataFrame:
        """Read the table. The result is valid until the next write. ``predicate`` may also use the partition column."""
        files = self.open(table)
        return (
            files.rows
            if predicate is None
            else table.visible(files.stored.where(predicate))
        )

    def read_recent(self, table: Table, since: float) -> DataFrame:
        """Read the files of a partitioned table that were written after the Unix timestamp ``since``."""
        modified_dirs = folders.glob_paths(
            self.spark, f"{self.folder(table)}/*=*", since
        )
        modified_after = f"{datetime.fromtimestamp(since, UTC):%Y-%m-%dT%H:%M:%S}"
        return table.visible(
            _scan(
                self, table, modified_dirs, modifiedAfter=modified_after, timeZone="UTC"
            )
        )

    def change_times(self, table: Table) -> dict[str | None, int]:
        """Return when a file was last added to or removed from each partition, by value, without listing files."""
        mtimes_by_path = folders.get_modification_times(
            self.spark,
            f"{folders.escaped(self.folder(table))}/{table.partition.name}=*",
        )
        mtimes_by_value = {
            path.rpartition("=")[2]: mtime for path, mtime in mtimes_by_path.items()
        }
        return {
            None if value == _NULL_PARTITION else value: mtime
            for value, mtime in mtimes_by_value.items()
        }

    def file_sizes(self, table: Table, since: float | None = None) -> dict[str, int]:
        """Return file sizes in bytes, keyed by :attr:`FileSet.names`, in folders modified after Unix time ``since``."""
        pattern = folders.escaped(self.folder(table)) + (
            "/*=*" if table.partition else ""
        )
        modified_dirs = (
            folders.glob_paths(self.spark, pattern, since)
            if self.is_stored(table)
            else []
        )
        files = (
            file
            for folder in modified_dirs
            for file in folders.list_files_recursively(self.spark, folder)
        )
        return {
            _relative_path(table, path): size
            for path, size in files
            if path.rpartition("/")[2][0] not in "_."
        }

    def append(self, table: Table, df: DataFrame) -> StagedWrite:
        return self.no_files(table).replace(df)

    def append_records(
        self, table: Table, partition_value: object, records: Sequence[tuple]
    ) -> None:
        """Append a few rows to one partition. This needs no Spark job, so it works when executors are busy or lost."""
        self.store_seed(table)
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(list(zip(*records)), schema=schema), buffer)
        path = f"{self._part_folder(table, partition_value)}/part-{uuid.uuid4().hex}.parquet"
        folders.write_file(self.spark, path, buffer.getvalue().to_pybytes())

    def replace(
        self, table: Table, df: DataFrame, counted: str = "true"
    ) -> StagedWrite:
        return self.open(table).replace(df, counted)

    def merge(
        self, table: Table, df: DataFrame, predicate: str | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key, rewriting only the files found by :meth:`FileSet.with_keys`, and return its rows."""
        if not self.exists(table):
            return self.append(table, df).rows
        df = materialize(table.conform(df))
        affected_files = self.open(table).with_keys(df, predicate)
        affected_files.replace(affected_files.merged(df))
        return df

    def store_seed(self, table: Table) -> None:
        """Initialize the table from its seed, if not already done, so that rows can be appended."""
        if table.name in self.seeds and not self.is_stored(table):
            seed_files = FileSet(
                self,
                table,
                _scan_seed(self, table, self.seeds[table.name]),
                is_seed=True,
            )
            staged = seed_files.draft(seed_files.rows)
            for name in _list_data_files(self, table, staged.folder):
                prefixed_name = f"{_SEED_COPY}-".join(name.rsplit("part-", 1))
                folders.rename(
                    self.spark,
                    f"{staged.folder}/{name}",
                    f"{staged.folder}/{prefixed_name}",
                )
            with _commit_lock:
                folders.rename_if_absent(self.spark, staged.folder, self.folder(table))

    def _part_folder(self, table: Table, value: object) -> str:
        return f"{self.folder(table)}/{table.partition.name}={_NULL_PARTITION if value is None else value}"


@dataclass(frozen=True)
class FileSet:
    """A subset of a table's files that a job reads and may then replace."""

    warehouse: Warehouse
    table: Table
    scan: DataFrame | None
    is_seed: bool = False

    @cached_property
    def stored(self) -> DataFrame:
        """The rows in these files, including the partition column."""
        return _scan(self.warehouse, self.table, []) if self.scan is None else self.scan

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.visible(self.stored)

    @cached_property
    def names(self) -> list[str]:
        """The file paths, relative to the table's folder."""
        input_files = (
            [] if self.is_seed or self.scan is None else self.scan.inputFiles()
        )
        return sorted(_relative_path(self.table, unquote(path)) for path in input_files)

    def count_by_file(
        self, row_filter: Callable[[DataFrame], DataFrame]
    ) -> dict[str, int]:
        """Count rows matching ``row_filter`` per file, omitting files with none. Only the columns it uses are read."""
        if not self.names and not self.is_seed:
            return {}
        counts_df = (
            row_filter(self.stored.selectExpr("*", "_metadata.file_path AS _file"))
            .groupBy("_file")
            .count()
        )
        return {
            _relative_path(self.table, unquote(path)): count
            for path, count in counts_df.collect()
        }

    def only(self, names: Collection[str]) -> FileSet:
        """Return only the named files. A seed can only be replaced in full, so it is returned unchanged."""
        paths = [f"{self.warehouse.folder(self.table)}/{name}" for name in names]
        selects_all = self.is_seed or set(names) == set(self.names)
        return (
            self
            if selects_all
            else replace(self, scan=_scan(self.warehouse, self.table, paths))
        )

    def holding(self, row_filter: Callable[[DataFrame], DataFrame]) -> FileSet:
        """Return the files that contain a row matching ``row_filter``."""
        return self if self.is_seed else self.only(self.count_by_file(row_filter))

    def with_keys(self, keys_df: DataFrame, predicate: str | None = None) -> FileSet:
        """Return the files that contain any key in ``keys_df``.

        ``predicate`` is pushed down to skip Parquet pages and must hold for every matching row. It defaults to a
        filter on the key values, if there are few enough.
        """
        if not self.names:
            return self
        predicate = predicate or pushdown_predicate(keys_df, *self.table.searched)
        return self.holding(
            lambda df: self._by_key(df.where(predicate), keys_df, "left_semi")
        )

    def merged(self, df: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
        """Return these files' rows with ``df`` replacing those whose key is in ``keys_df`` (by default, in ``df``)."""
        return self.without(df if keys_df is None else keys_df).unionByName(
            self.table.conform(df)
        )

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows in these files whose key is not in ``keys_df``."""
        return apply_selection(
            self.rows, lambda df: self._by_key(df, keys_df, "left_anti")
        )

    def draft(
        self, df: DataFrame, counted: str = "true", kept: DataFrame | None = None
    ) -> StagedWrite:
        """Stage ``df`` to replace these files, without committing, and count the rows that match ``counted``.

        ``kept`` holds additional rows from these files that stay in their partitions. In a large stored table they
        are already co-located, so they are written by the tasks that read them and only ``df`` is shuffled.
        """
        table, observation = self.table, Observation()
        if kept is not None and (self.is_seed or not is_bulk(self.rows)):
            return self.draft(
                table.conform(kept).unionByName(table.conform(df)), counted
            )
        staging_dir = (
            f"{self.warehouse.root}/_incoming/{table.name}/run-{uuid.uuid4().hex}"
        )
        partition_cols = [table.partition.name] if table.partition else []
        output_df = table.placed(table.conform(df)).select(*table.written)
        compress_shuffle = (
            table.order
            and partition_cols
            and len(table.written) >= _COMPRESSED_REBALANCE_COLUMNS
            and is_bulk(output_df)
        )
        if compress_shuffle:
            output_df = rebalance_compressed(output_df, *partition_cols)
        elif table.order:
            output_df = output_df.hint("rebalance", *partition_cols)
        conf = COMPRESSED_REBALANCE_CONF if compress_shuffle else {}
        if kept is not None:
            output_df = (
                table.placed(table.conform(kept))
                .select(*table.written)
                .union(output_df)
            )
            conf = conf | REWRITE_CONF
        counted = output_df.observe(observation, *exprs(f"count_if({counted}) AS rows"))
        sorted_df = (
            counted.sortWithinPartitions(*partition_cols, *table.order)
            if table.order
            else counted
        )
        writer = sorted_df.write.options(**table.write_options).option(
            "parquet.dictionary.page.size", DICTIONARY_BYTES
        )
        with lent_settings(df.sparkSession, conf):
            writer.parquet(staging_dir, partitionBy=partition_cols, compression="zstd")
        return StagedWrite(self, staging_dir, [staging_dir], observation.get["rows"])

    def replace(self, df: DataFrame, counted: str = "true") -> StagedWrite:
        return self.draft(df, counted).publish()

    def _by_key(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df, keys_df.select(*self.table.key), self.table.key, how, nulls_match=True
        )


@dataclass(frozen=True)
class StagedWrite:
    """Output at ``paths`` in ``folder`` that supersedes the ``replaced`` files, with its observed row ``count``."""

    replaced: FileSet
    folder: str
    paths: Sequence[str]
    count: int

    @cached_property
    def rows(self) -> DataFrame:
        warehouse = self.replaced.warehouse
        table = self.replaced.table
        return table.visible(_scan(warehouse, table, self.paths, basePath=self.folder))

    def publish(self) -> StagedWrite:
        """Commit the staged files. The result holds their new paths, which are valid until the table's next write."""
        warehouse, table, old_files = (
            self.replaced.warehouse,
            self.replaced.table,
            self.replaced.names,
        )
        spark = warehouse.spark
        table_dir = warehouse.folder(table)
        if not self.replaced.is_seed:
            warehouse.store_seed(table)
        with _commit_lock:
            if folders.rename_if_absent(spark, self.folder, table_dir):
                return replace(self, folder=table_dir, paths=[table_dir])
            is_unchanged = all(
                folders.exists(spark, f"{table_dir}/{name}") for name in old_files
            )
            if self.replaced.is_seed:
                # Since the seed was read, it has been copied and appended to, so replace only the copied files.
                retired_glob = f"{warehouse.root}/_retired/{table.name}/*"
                old_files, retired_files = (
                    _list_data_files(warehouse, table, folder, _SEED_COPY)
                    for folder in (table_dir, retired_glob)
                )
                is_unchanged = old_files and not retired_files
            if not is_unchanged:
                raise WriteConflict(f"{table.name} was rewritten by another job")
            new_files = _list_data_files(warehouse, table, self.folder)
            folders.write_file(
                spark,
                f"{self.folder}/_moves",
                json.dumps([old_files, new_files]).encode(),
            )
            _apply_file_moves(warehouse, table, self.folder)
        return replace(
            self, folder=table_dir, paths=[f"{table_dir}/{name}" for name in new_files]
        )


def _apply_file_moves(warehouse: Warehouse, table: Table, staging_dir: str) -> None:
    """Apply the file moves in a staged write's manifest. Safe to rerun after a partial commit."""
    spark, (staging_root, _, run_name) = warehouse.spark, staging_dir.rpartition("/")
    old_files, new_files = json.loads(folders.read_file(spark, f"{staging_dir}/_moves"))
    folders.move(spark, old_files, warehouse.folder(table), staging_dir)
    folders.move(spark, new_files, staging_dir, warehouse.folder(table))
    folders.move(
        spark, [run_name], staging_root, f"{warehouse.root}/_retired/{table.name}"
    )


def _list_data_files(
    warehouse: Warehouse, table: Table, folder: str, prefix: str = ""
) -> list[str]:
    paths = folders.glob_paths(
        warehouse.spark, f"{folder}/{'*/' if table.partition else ''}{prefix}*.parquet"
    )
    return [_relative_path(table, path) for path in paths]


def _relative_path(table: Table, path: str) -> str:
    return "/".join(path.split("/")[-2 if table.partition else -1 :])


def _scan_seed(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    return table.placed(
        table.with_derived(warehouse.spark.read.schema(table.schema).parquet(path))
    )


def _scan(
    warehouse: Warehouse, table: Table, paths: Sequence[str], **options: str
) -> DataFrame:
    if paths:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in table.written.items()
        )
        reader = warehouse.spark.read.schema(schema).option(
            "basePath", warehouse.folder(table)
        )
        df = reader.load(list(paths), "parquet", **options)
    else:
        columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.written.items()
        )
        df = warehouse.spark.sql(f"SELECT {', '.join(columns)} WHERE false")
    return (
        df
        if table.derived is None or table.derived.name in table.written
        else table.with_derived(df)
    )
