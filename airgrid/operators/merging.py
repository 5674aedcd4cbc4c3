"""Build the rows to merge from a repaired batch into the programme, airing, export and staging tables.

Bulk inputs (batches, incoming rows and rows to mark) must each come directly from one Parquet scan; see ``bulk``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs, struct_of
from airgrid.functions.times import from_seconds
from airgrid.operators.bulk import is_bulk, apply_selection, with_outcome
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import first_per_group, number_rows
from airgrid.operators.versions import VERSION_TIMESTAMP
from airgrid.sources.scratch import materialize

# Columns copied to a programme from its most recently sent airing.
_PROGRAM_ATTRIBUTES = (
    "genre_id",
    "title_en",
    "title_vi",
    "subtitle_en",
    "subtitle_vi",
    "short_summary_en",
    "short_summary_vi",
    "summary_en",
    "summary_vi",
    "image_url",
    "director",
    "cast_list",
    "parental_rating",
    "ott_enabled",
    "duration",
    "imported_at AS date_updated",
)

# Columns copied back to staging from an imported row.
_IMPORTED_COLUMNS = ("broadcast_id", "struct(channel_id, genre_id) AS imported")

# Maximum number of channel names to broadcast, as (hash, id) pairs. Rows with other names are repaired through a join.
_MAX_BROADCAST_NAMES = 500_000


def assign_program_ids(
    batch: DataFrame, programs: DataFrame, first_new_id: int
) -> DataFrame:
    """Return every existing ``program_id`` for each ``code_key`` in the batch, and assign new ids to unknown codes.

    New ids start at ``first_new_id`` in code order and have a null ``stored_origin``. The result is materialized.
    """
    origin_expr = "struct(program_code, user_created, date_created) AS stored_origin"
    existing = programs.selectExpr("code_key", "program_id AS stored_id", origin_expr)
    codes = lookup(batch.select("code_key").distinct(), existing, "code_key")
    numbered = number_rows(codes, ["stored_id", "code_key"], "new_id", first_new_id)
    return numbered.selectExpr(
        "code_key", "coalesce(stored_id, new_id) AS program_id", "stored_origin"
    )


def build_program_rows(batch: DataFrame, program_ids: DataFrame) -> DataFrame:
    """Build the catalogue rows to upsert for the batch, using the ids from :func:`assign_program_ids`.

    Every row with a given code takes its attributes, including nulls, from that code's latest airing. New rows take
    their creation metadata from the code's earliest airing.
    """
    sent_order = "struct(stamp, broadcast_id)"
    candidates = (
        apply_selection(batch, _get_first_and_last_airings) if is_bulk(batch) else batch
    )
    updates = candidates.groupBy("code_key").agg(
        *exprs(
            f"min_by(struct(program_code, from_source AS user_created, date_created), {sent_order}) AS origin",
            f"max_by({struct_of(_PROGRAM_ATTRIBUTES)}, {sent_order}) AS attributes",
        )
    )
    return (
        lookup(program_ids, updates, "code_key", "inner")
        .selectExpr(
            "program_id", "coalesce(stored_origin, origin) AS origin", "attributes"
        )
        .select("program_id", "origin.*", "attributes.*")
    )


def _get_first_and_last_airings(batch: DataFrame) -> DataFrame:
    first_and_last = (
        first_per_group(
            batch, ["code_key"], [f"stamp {direction}", f"broadcast_id {direction}"]
        )
        for direction in ("ASC", "DESC")
    )
    return DataFrame.union(*first_and_last)


def link_programs(batch: DataFrame, program_ids: DataFrame) -> DataFrame:
    """Add ``program_id``, using the lowest id in ``program_ids`` for each row's code."""
    return lookup(
        batch,
        program_ids.groupBy("code_key").agg(*exprs("min(program_id) AS program_id")),
        "code_key",
    )


def build_broadcast_rows(linked_batch: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Build airing rows from the batch. Existing airings keep their original source in ``user_created``."""
    return linked_batch.join(
        broadcasts.select("broadcast_id", "user_created"), "broadcast_id", "left"
    ).withColumn("user_created", F.expr("coalesce(user_created, from_source)"))


def build_export_rows(linked_batch: DataFrame) -> DataFrame:
    """Build export rows from the batch, marked as unpublished."""
    return linked_batch.selectExpr(
        "*",
        f"{from_seconds('unix_start_time')} AS stb_start_time",
        f"{from_seconds('unix_end_time')} AS stb_end_time",
        "'0' AS converted",
        "NULL AS date_converted",
        "'0' AS generate_json_status",
        "imported_at AS date_inserted",
    )


def mark_imported(staging: DataFrame, batch: DataFrame) -> DataFrame:
    """Mark all ``staging`` rows for the batch's airings as imported and apply the repaired channel and genre."""
    if is_bulk(staging):
        return DataFrame.unionByName(*mark_imported_in_bulk(staging, batch))
    return _mark_imported_where(
        lookup(staging, batch.selectExpr(*_IMPORTED_COLUMNS), "broadcast_id"),
        "imported IS NOT NULL",
    )


def mark_imported_in_bulk(
    staging: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`mark_imported` result in two parts: unshuffled rows and rows that need a full-row join.

    Most repairs only fill in the batch's channel id for the row's channel name, which a small lookup table provides.
    Each row is checked against its imported airing and joined in full unless the lookup reproduces its repair exactly.
    """
    imported = batch.selectExpr(*_IMPORTED_COLUMNS)
    name_hash = "xxhash64(channel_name) AS _name"
    channel_lookup = materialize(
        batch.groupBy(*exprs(name_hash))
        .agg(*exprs("max(channel_id) AS _named"))
        .limit(_MAX_BROADCAST_NAMES)
    )

    def join_channel_lookup(rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr("*", name_hash)
            .join(channel_lookup.hint("broadcast"), "_name", "left")
            .drop("_name")
        )

    outcome = """CASE WHEN NOT genre_id <=> imported.genre_id THEN 3
                      WHEN channel_id <=> imported.channel_id THEN 1
                      WHEN _named <=> imported.channel_id THEN 2 ELSE 3 END"""
    classified = with_outcome(
        staging,
        lambda rows: lookup(
            join_channel_lookup(rows), imported, "broadcast_id", "inner"
        ),
        outcome,
        3,
    )
    repair_expr = "struct(if(outcome = 2, _named, channel_id) AS channel_id, genre_id) AS imported"
    unshuffled = join_channel_lookup(classified.where("outcome < 3")).selectExpr(
        "* EXCEPT (_named)", repair_expr
    )
    joined = lookup(classified.where("outcome = 3"), imported, "broadcast_id")
    return _mark_imported_where(unshuffled, "outcome > 0").drop(
        "outcome"
    ), _mark_imported_where(joined, "true").drop("outcome")


def append_new_versions(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append the incoming versions that are not already staged.

    A late-arriving version superseded by an imported one is marked as imported, as if it had arrived in order.
    """
    version_key = ["broadcast_id", "file_id"]
    version_order = f"struct({VERSION_TIMESTAMP} AS stamp, file_id)"
    latest_expr = (
        f"max(struct({version_order} AS order, channel_id, genre_id)) AS imported"
    )
    imported = (
        staged.where("status = '1'").groupBy("broadcast_id").agg(*exprs(latest_expr))
    )
    is_superseded = f"is_waiting AND {version_order} < imported.order"

    def get_new_versions(rows: DataFrame) -> DataFrame:
        new_versions = lookup(
            rows,
            staged.select(*version_key).distinct(),
            version_key,
            "left_anti",
            nulls_match=True,
        )
        return lookup(new_versions, imported, "broadcast_id")

    if not is_bulk(incoming):
        return staged.unionByName(
            _mark_imported_where(get_new_versions(incoming), is_superseded)
        )
    classified = with_outcome(
        incoming, get_new_versions, f"if({is_superseded}, 2, 1)", 2
    )
    superseded = _mark_imported_where(
        lookup(classified.where("outcome = 2"), imported, "broadcast_id"), "true"
    )
    return staged.unionByName(
        classified.where("outcome = 1").unionByName(superseded).drop("outcome")
    )


def _mark_imported_where(rows: DataFrame, condition: str) -> DataFrame:
    updates = {"status": "'1'", "is_waiting": "false"} | {
        name: f"imported.{name}" for name in ("channel_id", "genre_id")
    }
    marked = rows.withColumns(
        {
            name: F.expr(f"if({condition}, {value}, {name})")
            for name, value in updates.items()
        }
    )
    return marked.drop("imported")
