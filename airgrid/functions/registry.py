"""Register the scalar expressions as SQL functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from airgrid.functions import identifiers, text, times
from airgrid.settings import Settings


def _function_definitions(settings: Settings) -> dict[str, tuple[tuple[str, ...], str]]:
    """Map each function name to its parameters (all of type STRING) and SQL body."""
    local_time = times.parse_local("date_text", "time_text")
    epoch = times.to_epoch(local_time, settings.utc_offset_seconds)
    duration = times.seconds_between(
        times.parse_local("from_date", "from_time"),
        times.parse_local("until_date", "until_time"),
    )
    return {
        "fold_text": (("value",), text.fold("value")),
        "match_key": (("value",), text.match_key("value")),
        "tidy_text": (("value",), text.tidy("value")),
        "derive_program_code": (
            ("title", "genre"),
            identifiers.program_code("title", "genre"),
        ),
        "feed_date": (("date_text",), times.parse_date("date_text")),
        "airing_local": (("date_text", "time_text"), local_time),
        "airing_epoch": (("date_text", "time_text"), epoch),
        "airing_utc": (("date_text", "time_text"), times.from_seconds(epoch)),
        "airing_duration": (
            ("from_date", "from_time", "until_date", "until_time"),
            duration,
        ),
    }


def register_sql_functions(
    spark: SparkSession, settings: Settings, *names: str
) -> None:
    """Register the named functions (all by default) as temporary SQL functions in this session.

    Spark inlines their bodies, so they add no overhead over the equivalent expressions.
    """
    definitions = _function_definitions(settings)
    for name in names or definitions:
        parameters, body = definitions[name]
        signature = ", ".join(f"{parameter} STRING" for parameter in parameters)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURN {body}"
        )
