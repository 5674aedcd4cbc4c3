"""Repairs applied to feed rows during import. Each adds a flag column indicating whether it was applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.identifiers import program_code
from airgrid.functions.sql import exprs, literal
from airgrid.functions.text import match_key
from airgrid.operators.joins import with_match_flag, lookup
from airgrid.operators.lineup import inhouse_channels, with_name_key
from airgrid.settings import Settings

IS_CHANNEL_MISSING = "(coalesce(channel_id, 0) = 0)"
IS_CODE_MISSING = "(coalesce(program_id, '0') = '0')"


def resolve_channels(rows: DataFrame, services: DataFrame) -> DataFrame:
    """Fill a missing ``channel_id`` with the lowest one among services whose name matches the row's channel name."""
    channel_lookup = (
        with_name_key(services)
        .groupBy("name_key")
        .agg(*exprs("min(channel_id) AS named_channel"))
    )
    missing_channel = rows.where(IS_CHANNEL_MISSING).selectExpr(
        "*", f"{match_key('channel_name')} AS name_key"
    )
    enriched = rows.where(f"NOT {IS_CHANNEL_MISSING}").unionByName(
        lookup(missing_channel, channel_lookup, "name_key"), True
    )
    updates = {
        "channel_resolved": F.expr(
            f"{IS_CHANNEL_MISSING} AND named_channel IS NOT NULL"
        ),
        "channel_unresolved": F.expr(f"{IS_CHANNEL_MISSING} AND named_channel IS NULL"),
        "channel_id": F.expr(
            f"if({IS_CHANNEL_MISSING}, coalesce(named_channel, channel_id), channel_id)"
        ),
    }
    return enriched.withColumns(updates).drop("name_key", "named_channel")


def apply_default_genre(
    rows: DataFrame, genres: DataFrame, settings: Settings
) -> DataFrame:
    """Replace any ``genre_id`` not found in ``genres`` with the default genre."""
    updates = {
        "genre_defaulted": F.expr("NOT genre_listed"),
        "genre_id": F.expr(
            f"if(genre_listed, genre_id, {literal(settings.default_genre)})"
        ),
    }
    return (
        with_match_flag(rows, genres, "genre_id", "genre_listed")
        .withColumns(updates)
        .drop("genre_listed")
    )


def fill_program_codes(rows: DataFrame) -> DataFrame:
    """Convert the supplier's ``program_id`` to ``program_code``, deriving it from the title and genre if missing."""
    with_codes = rows.selectExpr(
        "* EXCEPT (program_id)",
        f"{IS_CODE_MISSING} AS code_derived",
        f"if({IS_CODE_MISSING}, {program_code('title_en', 'genre_id')}, program_id) AS program_code",
    )
    return with_codes.selectExpr("*", f"{match_key('program_code')} AS code_key")


def apply_withdrawal_rules(
    rows: DataFrame, channels: DataFrame, settings: Settings
) -> DataFrame:
    """Apply the two rules that exclude an airing from the guide.

    On third-party channels, an airing that starts outside its guide day is marked as deleted
    (``change_type``). A very short airing is retained but hidden (``change_type_ex``).
    """
    is_too_short = f"""if(inhouse, duration < {settings.inhouse_hidden_below_seconds},
                                duration <= {settings.other_hidden_up_to_seconds})"""
    return (
        with_match_flag(rows, inhouse_channels(channels), "channel_id", "inhouse")
        .selectExpr(
            "* EXCEPT (inhouse)",
            "NOT inhouse AND start_day <> guide_day AS spills_over",
            f"coalesce({is_too_short}, false) AS too_short",
        )
        .withColumn("change_type", F.expr("if(spills_over, 'D', change_type)"))
        .selectExpr("*", "if(too_short, 'D', change_type) AS change_type_ex")
    )


def repair(
    rows: DataFrame,
    services: DataFrame,
    channels: DataFrame,
    genres: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Apply all repairs to parsed, valid rows. Codes depend on the final genre, and withdrawals on the final channel."""
    resolved = apply_default_genre(resolve_channels(rows, services), genres, settings)
    return apply_withdrawal_rules(fill_program_codes(resolved), channels, settings)
