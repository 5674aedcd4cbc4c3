"""Two narrow lookup tables that let small batches avoid scanning the large tables.

Both are updated before the rows they describe are written, so an interrupted run may leave extra entries but never
missing ones. A migration or the first streaming batch creates them; until then, jobs scan the key columns instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, is_in
from airgrid.operators.bloom import BloomFilter
from airgrid.operators.bulk import apply_selection
from airgrid.operators.joins import MAX_IN_LIST_KEYS, lookup, pushdown_predicate
from airgrid.sources.scratch import materialize_with_totals
from airgrid.sources.tables import (
    BROADCASTS,
    EXPORT,
    GUIDE_DAY,
    PROGRAMS,
    STAGING,
    Table,
    hash_bucket,
)
from airgrid.sources.warehouse import FileSet, Warehouse

# Each airing's guide-day partitions in the staging, airing and export tables. A correction can change its day.
AIRING_DAYS = Table(
    "airing_days",
    "broadcast_id string, guide_day date",
    part=hash_bucket("id_bucket", "broadcast_id", 16),
    order=("broadcast_id",),
)

# High-water mark of programme ids across all tables.
MAX_PROGRAM_ID = Table("highest_program", "program_id bigint")

# Session config key and default for the maximum size, in bytes, of a table that is joined without pre-filtering.
UNFILTERED_JOIN_SETTING = "spark.airgrid.wholeJoinBytes"
_DEFAULT_UNFILTERED_JOIN_BYTES = 10 << 20


@dataclass(frozen=True)
class AiringLocations:
    """Airing ``ids`` and the guide-day partitions that may contain them. ``days`` is None if these are unknown."""

    warehouse: Warehouse
    ids: DataFrame
    days: frozenset[str | None] | None

    @cached_property
    def listed(self) -> str:
        """A pushdown predicate that, for a small set of airings, skips row groups containing none of them."""
        return pushdown_predicate(self.ids, "broadcast_id")

    def files(self, table: Table) -> FileSet:
        """Return the files to rewrite for these airings, skipping the key scan if each known day has a single file."""
        files = self.warehouse.open(table, self.days)
        if self.days is not None and len(
            {name.partition("/")[0] for name in files.names}
        ) == len(files.names):
            return files
        return files.with_keys(self.ids, self.listed) if files.names else files

    def among(self, df: DataFrame) -> DataFrame:
        """Filter a table's stored rows to these airings."""
        return apply_selection(
            df.where(self.listed),
            lambda stored_df: lookup(stored_df, self.ids, "broadcast_id", "left_semi"),
        )


def locate_airings(warehouse: Warehouse, df: DataFrame) -> AiringLocations:
    """Look up the guide days of the airings in ``df`` and register any new days derived from ``broadcast_date``."""
    incoming_df = GUIDE_DAY.added_to(df.select("broadcast_id", "broadcast_date")).drop(
        "broadcast_date"
    )
    if not warehouse.exists(AIRING_DAYS):
        return AiringLocations(warehouse, incoming_df.select("broadcast_id"), None)

    _, candidates_df = find_in_buckets(warehouse, AIRING_DAYS, incoming_df)
    existing_df = lookup(
        candidates_df,
        incoming_df.select("broadcast_id").distinct(),
        "broadcast_id",
        "left_semi",
    )
    combined_df = existing_df.selectExpr("*", "true AS is_listed").union(
        incoming_df.selectExpr("*", "false")
    )
    entries_df, totals = materialize_with_totals(
        combined_df.groupBy(*AIRING_DAYS.columns).agg(
            *exprs("bool_or(is_listed) AS is_listed")
        ),
        days="collect_set(coalesce(string(guide_day), ''))",
        unlisted="count_if(NOT is_listed)",
    )
    if totals["unlisted"]:
        warehouse.append(AIRING_DAYS, entries_df.where("NOT is_listed"))
    return AiringLocations(
        warehouse,
        entries_df.select("broadcast_id"),
        frozenset(day or None for day in totals["days"]),
    )


def find_in_buckets(
    warehouse: Warehouse, table: Table, keys_df: DataFrame
) -> tuple[FileSet, DataFrame]:
    """Return the files of a hash-bucketed table that may contain the keys, and a superset of the matching rows.

    A small key set is used to prune buckets and is pushed down so the scan skips unrelated pages. A large key set
    spans all buckets, so a Bloom filter is used instead to pre-filter a large table before the downstream join.
    """
    (key_column,) = table.order
    if warehouse.is_stored(table):
        key_buckets = (
            keys_df.selectExpr(key_column, table.partition.expression)
            .distinct()
            .take(MAX_IN_LIST_KEYS + 1)
        )
        if len(key_buckets) <= MAX_IN_LIST_KEYS:
            files = warehouse.open(table, {bucket for _, bucket in key_buckets})
            return files, files.rows.where(
                is_in(key_column, (key for key, _ in key_buckets))
            )
        if not should_join_unfiltered(warehouse, table):
            files = warehouse.open(table)
            return files, files.rows.where(
                BloomFilter(keys_df.select(key_column)).admits(key_column)
            )
    files = warehouse.open(table)
    return files, files.rows


def should_join_unfiltered(warehouse: Warehouse, table: Table) -> bool:
    """Return whether the table is so small that building a filter for it would cost more than it saves."""
    return warehouse.size(table) <= int(
        warehouse.spark.conf.get(
            UNFILTERED_JOIN_SETTING, str(_DEFAULT_UNFILTERED_JOIN_BYTES)
        )
    )


def rebuild_airing_days(warehouse: Warehouse, day_predicate: str = "true") -> None:
    """Rebuild ``airing_days`` from the source tables for the guide days that match ``day_predicate``."""
    lookup_files = warehouse.open(AIRING_DAYS)
    source_dfs = (
        warehouse.open(table).stored for table in (STAGING, BROADCASTS, EXPORT)
    )
    entries_df = reduce(
        DataFrame.union,
        (df.where(day_predicate).select(*AIRING_DAYS.columns) for df in source_dfs),
    )
    lookup_files.replace(
        entries_df.distinct().union(
            lookup_files.rows.where(f"({day_predicate}) IS NOT TRUE")
        )
    )


def get_max_program_id(warehouse: Warehouse) -> int:
    """Return the highest programme id in use (at least 0), including ids used by airings but not in the catalogue."""
    return _compute_max_program_id(warehouse).first()[0]


def reserve_program_ids(warehouse: Warehouse, *dfs: DataFrame) -> None:
    """Advance the high-water mark so that no id in use, and no ``program_id`` in ``dfs``, is ever reassigned."""
    warehouse.replace(MAX_PROGRAM_ID, _compute_max_program_id(warehouse, *dfs))


def ensure_lookups(warehouse: Warehouse) -> None:
    if not warehouse.exists(AIRING_DAYS):
        rebuild_airing_days(warehouse)
    if not warehouse.exists(MAX_PROGRAM_ID):
        reserve_program_ids(warehouse)


def rebuild_lookups(warehouse: Warehouse) -> None:
    """Rebuild both lookup tables to pick up rows written outside this library's jobs."""
    rebuild_airing_days(warehouse)
    reserve_program_ids(warehouse, *map(warehouse.read, (PROGRAMS, BROADCASTS, EXPORT)))


def _compute_max_program_id(warehouse: Warehouse, *dfs: DataFrame) -> DataFrame:
    source_tables = (
        (MAX_PROGRAM_ID,)
        if warehouse.exists(MAX_PROGRAM_ID)
        else (PROGRAMS, BROADCASTS, EXPORT)
    )
    ids_df = reduce(
        DataFrame.union,
        (df.select("program_id") for df in (*map(warehouse.read, source_tables), *dfs)),
    )
    return ids_df.selectExpr("greatest(max(program_id), 0) AS program_id")
