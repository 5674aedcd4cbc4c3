"""Validate the feed's declared constraints row by row, so that one invalid row never fails a run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airgrid.functions.times import is_time, parse_date

# Maximum length, in characters, of each string column in the feed.
MAX_LENGTHS = {
    "broadcast_id": 100,
    "channel_name": 100,
    "broadcast_date": 10,
    "start_date": 10,
    "start_time": 8,
    "end_date": 10,
    "end_time": 8,
    "program_id": 255,
    "is_rebroadcast": 1,
    "title_en": 124,
    "title_vi": 124,
    "subtitle_en": 124,
    "subtitle_vi": 124,
    "summary_en": 2000,
    "summary_vi": 2000,
    "short_summary_en": 1000,
    "short_summary_vi": 1000,
    "director": 500,
    "cast_list": 500,
    "genre_id": 10,
    "ott_enabled": 1,
    "parental_rating": 5,
    "image_url": 1000,
    "status": 1,
    "file_id": 200,
    "from_source": 20,
    "change_type": 1,
}

# Columns that must not be null.
REQUIRED_COLUMNS = (
    "broadcast_id",
    "broadcast_date",
    "start_date",
    "start_time",
    "title_en",
    "title_vi",
    "genre_id",
    "from_source",
)

# SQL predicates that are true when a date or time string cannot be parsed.
_UNPARSEABLE_CONDITIONS = {
    **{
        column: f"{column} IS NOT NULL AND {parse_date(column)} IS NULL"
        for column in ("broadcast_date", "start_date", "end_date")
    },
    **{column: f"NOT {is_time(column)}" for column in ("start_time", "end_time")},
}

# For limits at least this large, check the byte length first: it avoids counting characters, and most values pass.
_LONG_TEXT_THRESHOLD = 1000


def _any_longer_than(width: int) -> str:
    columns = [column for column in MAX_LENGTHS if MAX_LENGTHS[column] == width]
    length_funcs = (
        ("octet_length", "length") if width >= _LONG_TEXT_THRESHOLD else ("length",)
    )
    max_length_exprs = (
        f"greatest(0, {', '.join(f'{func}({column})' for column in columns)})"
        for func in length_funcs
    )
    return " AND ".join(f"{expr} > {width}" for expr in max_length_exprs)


def _build_error_struct(column: str) -> str:
    reason = f"""CASE WHEN {column} IS NULL THEN {"'missing'" if column in REQUIRED_COLUMNS else "NULL"}
                      WHEN length({column}) > {MAX_LENGTHS[column]} THEN 'too_long'
                      WHEN {_UNPARSEABLE_CONDITIONS.get(column, "false")} THEN 'unreadable' END"""
    return f"struct('{column}' AS column_name, {reason} AS reason, length({column}) AS value_length)"


_HAS_ERRORS = " OR ".join(
    [
        *(f"{column} IS NULL" for column in REQUIRED_COLUMNS),
        *(_any_longer_than(width) for width in sorted(set(MAX_LENGTHS.values()))),
        *_UNPARSEABLE_CONDITIONS.values(),
    ]
)
_HAS_NO_ERRORS = f"(({_HAS_ERRORS}) IS NOT TRUE)"

# The expression is repeated so that Spark's subexpression elimination compiles it into a separate method. Inlined,
# the checks make the scan's generated loop too large for the JVM to compile, and routing takes four times as long.
IS_VALID = f"least({_HAS_NO_ERRORS}, {_HAS_NO_ERRORS})"


def with_validation_errors(df: DataFrame) -> DataFrame:
    """Add ``faults``, an array with the column name, reason and value length of each validation error in a row."""
    error_structs = ", ".join(_build_error_struct(column) for column in MAX_LENGTHS)
    return df.selectExpr(
        "*",
        f"filter(array({error_structs}), fault -> fault.reason IS NOT NULL) AS faults",
    )
