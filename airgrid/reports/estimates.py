"""Supplier statistics from sketches and partial aggregates, built map-side to keep the shuffle small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.functions.text import match_key
from airgrid.functions.times import parse_date, to_epoch
from airgrid.operators.joins import lookup
from airgrid.operators.repair import IS_CODE_MISSING
from airgrid.operators.versions import deduplicate_versions, parse_feed_rows
from airgrid.settings import Settings

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
_SKETCH_BITS = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_distinct_programs(
    broadcasts: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate the number of distinct programmes each source airs per day and per trailing week.

    A single pass over the airings builds daily HyperLogLog sketches, which are unioned for the weekly estimates.
    """
    daily_sketches = (
        broadcasts.where("change_type = 'C' AND program_id <> 0")
        .groupBy("user_created", *exprs(f"{parse_date('broadcast_date')} AS day"))
        .agg(
            *exprs(
                "count(*) AS airings",
                f"hll_sketch_agg(program_id, {_SKETCH_BITS}) AS sketch",
            )
        )
        .where("day IS NOT NULL")
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        )
        .groupBy("user_created", *exprs("date_add(day, age) AS broadcast_date"))
        .agg(
            *exprs(
                "max(if(age = 0, airings, NULL)) AS airing_count",
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_programs",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS week_programs",
            )
        )
        .where("airing_count IS NOT NULL")
    )


def estimate_lead_time_quantiles(
    staging: DataFrame, settings: Settings, accuracy: int = 10_000
) -> DataFrame:
    """Estimate lead time quantiles in seconds for each source's listings and corrections (rank error 1/accuracy)."""
    lead_time_expr = f"if(is_valid, unix_start_time - {to_epoch('stamp', settings.utc_offset_seconds)}, NULL) AS lead"
    quantiles_expr = f"approx_percentile(lead, array{tuple(_QUANTILES.values())}, {accuracy}) AS quantiles"
    return (
        deduplicate_versions(
            parse_feed_rows(staging, settings),
            "from_source",
            "isnotnull(date_updated) AS is_correction",
            lead_time_expr,
        )
        .groupBy("from_source", "is_correction")
        .agg(*exprs("count(lead) AS version_count", quantiles_expr))
        .where("version_count > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_codes(staging: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find programme codes that account for at least ``min_share`` of a source's rows with a code.

    Partial aggregation already reduces the shuffle to one row per code and task, so exact counts are used.
    """
    rows_with_code = staging.where(f"from_source IS NOT NULL AND NOT {IS_CODE_MISSING}")
    raw_code_counts = rows_with_code.groupBy("from_source", "program_id").count()
    source_totals = raw_code_counts.groupBy("from_source").agg(
        *exprs("sum(count) AS source_rows")
    )
    code_counts = raw_code_counts.groupBy(
        "from_source", *exprs(f"{match_key('program_id')} AS code_key")
    ).agg(*exprs("sum(count) AS estimated_rows"))
    return (
        lookup(code_counts, source_totals, "from_source", "inner")
        .where(f"estimated_rows >= source_rows * {min_share}")
        .select("from_source", "code_key", "source_rows", "estimated_rows")
    )
