"""Simulate daily imports of the raw feed in a single pass instead of one run per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.operators.bulk import is_bulk, with_outcome
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import first_per_group
from airgrid.operators.routing import route
from airgrid.operators.versions import VERSION_TIMESTAMP, get_latest_versions
from airgrid.settings import Settings


def simulate_daily_imports(staging: DataFrame, settings: Settings) -> DataFrame:
    """Return each airing's import count and dates, assuming one run at the end of every day up to today.

    A version is current from the date of its timestamp until the day before the next version's. It is imported
    on the first of those days on which its start falls within the import horizon. ``file_id`` identifies the
    last imported version.
    """
    first_day = (
        staging.selectExpr(f"CAST(min({VERSION_TIMESTAMP}) AS DATE)").first()[0]
        or settings.today
    )
    versions = route(staging, settings).selectExpr(
        "broadcast_id",
        "file_id",
        "stamp",
        "feed",
        "start_day",
        f"coalesce(CAST(stamp AS DATE), {literal(first_day)}) AS seen_on",
    )
    latest_per_day = first_per_group(
        versions, ["broadcast_id", "seen_on"], ["stamp DESC", "file_id DESC"]
    )
    # Each window partition has at most one version per day, no matter how often the airing was resent.
    replaced_on = "lead(seen_on) OVER (PARTITION BY broadcast_id ORDER BY seen_on)"
    due_on = f"greatest(seen_on, date_sub(start_day, {settings.horizon_days}))"
    last_eligible_day = (
        f"least(start_day, date_sub(replaced_on, 1), {literal(settings.today)})"
    )
    return (
        latest_per_day.selectExpr(
            "*", f"{replaced_on} AS replaced_on", f"{due_on} AS due_on"
        )
        .where(f"feed IS NOT NULL AND due_on <= {last_eligible_day}")
        .groupBy("broadcast_id")
        .agg(
            *exprs(
                "count(*) AS import_count",
                "min(due_on) AS first_import",
                "max(due_on) AS last_import",
                "max_by(file_id, due_on) AS file_id",
            )
        )
    )


def get_last_imported_versions(
    staging: DataFrame, imports: DataFrame, settings: Settings
) -> DataFrame:
    """Return one staging row per version reported by :func:`simulate_daily_imports`, with its ``last_import``."""

    def select_imported(df: DataFrame) -> DataFrame:
        import_dates = imports.select("broadcast_id", "file_id", "last_import")
        return get_latest_versions(
            lookup(
                df, import_dates, ["broadcast_id", "file_id"], "inner", nulls_match=True
            )
        )

    if not is_bulk(staging):
        return select_imported(staging)
    tomorrow = f"date_add({literal(settings.today)}, 1)"
    age = f"datediff({tomorrow}, last_import)"
    with_age = with_outcome(
        staging,
        select_imported,
        age,
        imports.selectExpr(f"coalesce(max({age}), 1)").first()[0],
    )
    return with_age.where("outcome > 0").selectExpr(
        *staging.columns, f"date_sub({tomorrow}, outcome) AS last_import"
    )
