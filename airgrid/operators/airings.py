"""Filters and text cleaning shared by all consumers of the export table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import is_in
from airgrid.functions.text import tidy
from airgrid.operators.joins import lookup
from airgrid.settings import GuideWindow, Settings

IS_DELETED = "(change_type_ex <=> 'D')"
AIR_SECONDS = "(unix_end_time - unix_start_time)"


def filter_live(export: DataFrame) -> DataFrame:
    """Return the airings that are visible to viewers."""
    return export.where("change_type_ex = 'C'")


def filter_timed(export: DataFrame) -> DataFrame:
    """Return live airings with a known channel and a non-empty half-open interval ``[start, end)``."""
    return filter_live(export).where(
        "channel_id <> 0 AND unix_end_time > unix_start_time"
    )


def filter_upcoming(export: DataFrame, settings: Settings) -> DataFrame:
    """Return live airings that have not started yet."""
    return filter_live(export).where(f"unix_start_time >= {settings.now_epoch}")


def filter_in_window(export: DataFrame, window: GuideWindow) -> DataFrame:
    """Return the airings whose guide day falls within ``window``."""
    return export.where(is_in("guide_day", window.dates))


def clean_bilingual_texts(
    df: DataFrame, fields: Sequence[str], clean: Callable[[str], str] = tidy
) -> DataFrame:
    """Clean each field's ``_en`` and ``_vi`` columns. Blank values fall back to the other language, then to null."""
    columns = [f"{field}_{language}" for field in fields for language in ("en", "vi")]
    fallbacks = [f"{field}_{language}" for field in fields for language in ("vi", "en")]
    cleaned = df.withColumns(
        {col: F.expr(f"nullif({clean(col)}, '')") for col in columns}
    )
    return cleaned.withColumns(
        {
            col: F.expr(f"coalesce({col}, {other})")
            for col, other in zip(columns, fallbacks)
        }
    )


def with_genre_labels(df: DataFrame, genres: DataFrame) -> DataFrame:
    return lookup(
        df,
        genres.selectExpr("genre_id", "label_en AS genre_en", "label_vi AS genre_vi"),
        "genre_id",
    )
