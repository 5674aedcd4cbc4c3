"""Predict airing durations from similar earlier airings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import match_key
from airgrid.operators.joins import lookup
from airgrid.operators.quantiles import compute_exact_medians
from airgrid.operators.repair import IS_CODE_MISSING
from airgrid.operators.versions import get_latest_versions, parse_feed_rows
from airgrid.settings import Settings
from airgrid.sources.scratch import materialize

# Ordered from most to least specific. The last key is a constant that matches every airing.
_GROUPING_KEYS = (
    f"if({IS_CODE_MISSING}, NULL, nullif({match_key('program_id')}, ''))",
    f"nullif({match_key('title_en')}, '')",
    "genre_id",
    "''",
)


def propose_durations(
    staging_df: DataFrame, train_cutoff: date, settings: Settings
) -> DataFrame:
    """Train on airings with a positive duration that start before ``train_cutoff``, and predict the rest.

    The prediction is the median, which minimizes absolute error, of the most specific group with training data:
    programme code, then title, then genre, then all airings.
    """
    airings_df = materialize(
        get_latest_versions(parse_feed_rows(staging_df, settings))
        .where("is_valid")
        .selectExpr(
            "broadcast_id",
            "if(duration > 0, duration, NULL) AS known_seconds",
            f"(duration > 0 AND start_day < {literal(train_cutoff)}) IS TRUE AS is_example",
            f"array({', '.join(_GROUPING_KEYS)}) AS kinds",
        )
    )
    medians_df = materialize(
        compute_exact_medians(
            _explode_grouping_keys(airings_df.where("is_example")),
            ["level", "kind"],
            "known_seconds",
        )
    )

    # Look up each distinct key combination once. Joining on the global key would skew all rows into one task, so
    # apply the global median as a literal.
    inference_df = airings_df.where("NOT is_example")
    is_global = f"level = {len(_GROUPING_KEYS) - 1}"
    keys_df = _explode_grouping_keys(inference_df.select("kinds").distinct()).where(
        f"NOT {is_global}"
    )
    matched_df = lookup(keys_df, medians_df, ["level", "kind"], "inner")
    predictions_df = materialize(
        matched_df.groupBy("kinds").agg(*exprs("min_by(median, level) AS median"))
    )
    (global_median,) = medians_df.where(is_global).selectExpr("max(median)").first()
    predicted_seconds = F.coalesce("median", F.lit(global_median)).alias(
        "predicted_seconds"
    )
    return lookup(inference_df, predictions_df, "kinds").select(
        "broadcast_id", "known_seconds", predicted_seconds
    )


def _explode_grouping_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "posexplode(kinds) AS (level, kind)").where(
        "kind IS NOT NULL"
    )
