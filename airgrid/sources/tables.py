"""Explicit schemas for the guide's tables. The library never infers a schema."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from airgrid.functions.text import match_key
from airgrid.functions.times import parse_date


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from the declared columns: on write if ``is_stored``, otherwise on read."""

    name: str
    data_type: str
    expression: str
    is_stored: bool = True

    def added_to(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.expression} AS {self.name}")


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, upsert key and storage layout.

    On read, the ``derived`` column follows the declared columns. ``part`` is the partition column, usually a date: the
    name of a declared or derived column, or a column used only for partitioning. If ``order`` is set, rows are
    clustered by partition and sorted, which reduces the file count and lets a filter on the first sort column skip
    most Parquet pages.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    derived: DerivedColumn | None = None
    part: str | DerivedColumn | None = None
    order: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(
            column.split(maxsplit=1) for column in re.split(r",(?![^<]*>)", self.schema)
        )

    @cached_property
    def partition(self) -> DerivedColumn | None:
        if not isinstance(self.part, str):
            return self.part
        return (
            DerivedColumn(self.part, self.columns[self.part], self.part)
            if self.part in self.columns
            else self.derived
        )

    @cached_property
    def written(self) -> dict[str, str]:
        """Mapping of column name to data type for all stored columns."""
        extra_columns = (
            column
            for column in (self.derived, self.partition)
            if column and column.is_stored
        )
        return self.columns | {
            column.name: column.data_type for column in extra_columns
        }

    @cached_property
    def searched(self) -> list[str]:
        """The key columns that support Parquet predicate pushdown."""
        return [name for name in self.key if self.written[name] != "timestamp_ntz"]

    @cached_property
    def write_options(self) -> dict[str, str]:
        """Options that enable a Parquet Bloom filter, sized per row group, on a sorted table's single-column key.

        Key ranges overlap across the files of a partition, so min/max statistics cannot tell which file contains a key.
        """
        if not self.order or len(self.key) != 1:
            return {}
        return {
            f"parquet.bloom.filter.enabled#{self.key[0]}": "true",
            f"parquet.bloom.filter.candidates.number#{self.key[0]}": "10",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }

    def with_derived(self, df: DataFrame) -> DataFrame:
        return self.derived.added_to(df) if self.derived else df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, cast them to their declared types and append the derived column."""
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return self.with_derived(df.selectExpr(*cast_exprs))

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition-only column, if any, to a conformed DataFrame."""
        return self.part.added_to(df) if isinstance(self.part, DerivedColumn) else df

    def visible(self, df: DataFrame) -> DataFrame:
        """Select only the declared and derived columns. This is the inverse of :meth:`placed`."""
        return df.selectExpr(
            *self.columns, *([self.derived.name] if self.derived else [])
        )


def hash_bucket(name: str, column: str, num_buckets: int) -> DerivedColumn:
    return DerivedColumn(name, "bigint", f"pmod(xxhash64({column}), {num_buckets})")


GUIDE_DAY = DerivedColumn("guide_day", "date", parse_date("broadcast_date"))
START_DAY = DerivedColumn("start_day", "date", parse_date("start_date"))

# The trace and its related tables are range-partitioned by trace id, which increases over time.
TRACE_RANGE = DerivedColumn("trace_range", "bigint", "trace_id DIV 1000000")

# One row per airing as received in a supplier file. Status '0' is pending, '1' is imported.
STAGING = Table(
    "epg_record",
    """broadcast_id string, channel_name string, channel_id bigint, broadcast_date string,
    start_date string, start_time string, end_date string, end_time string, program_id string,
    is_rebroadcast string, title_en string, title_vi string, subtitle_en string, subtitle_vi string,
    summary_en string, summary_vi string, short_summary_en string, short_summary_vi string,
    director string, cast_list string, genre_id string, ott_enabled string, parental_rating string,
    image_url string, date_created timestamp_ntz, date_updated timestamp_ntz, status string,
    file_id string, from_source string, change_type string""",
    key=("broadcast_id",),
    derived=DerivedColumn("is_waiting", "boolean", "status <=> '0'", is_stored=False),
    part=GUIDE_DAY,
    order=("status", "broadcast_id"),
)

# One row per imported airing.
BROADCASTS = Table(
    "broadcasts",
    """broadcast_id string, is_rebroadcast string, channel_id bigint, broadcast_date string,
    start_date string, start_time string, end_date string, end_time string, program_id bigint,
    image_url string, date_created timestamp_ntz, date_updated timestamp_ntz, user_created string,
    change_type string""",
    key=("broadcast_id",),
    derived=START_DAY,
    part=GUIDE_DAY,
    order=("broadcast_id",),
)

# The programme catalogue. Codes are looked up by match key, which is stored to avoid normalizing them on every import.
PROGRAMS = Table(
    "programs",
    """program_id bigint, program_code string, genre_id string, title_en string, title_vi string,
    subtitle_en string, subtitle_vi string, short_summary_en string, short_summary_vi string,
    summary_en string, summary_vi string, image_url string, director string, cast_list string,
    parental_rating string, ott_enabled string, user_created string, date_created timestamp_ntz,
    date_updated timestamp_ntz, duration bigint""",
    key=("program_id",),
    derived=DerivedColumn("code_key", "string", match_key("program_code")),
    part=hash_bucket("code_bucket", "code_key", 16),
    order=("code_key",),
)

# Denormalized airings, the input to all publishing. change_type_ex is the change flag after applying duration rules.
EXPORT = Table(
    "epg_export",
    """broadcast_id string, broadcast_date string, channel_id bigint, start_date string,
    start_time string, end_date string, end_time string, stb_start_time timestamp_ntz,
    stb_end_time timestamp_ntz, unix_start_time bigint, unix_end_time bigint, duration bigint,
    program_id bigint, title_en string, title_vi string, subtitle_en string, subtitle_vi string,
    short_summary_en string, short_summary_vi string, summary_en string, summary_vi string,
    director string, cast_list string, ott_enabled string, image_url string, is_rebroadcast string,
    genre_id string, parental_rating string, from_source string, change_type string, converted string,
    date_converted timestamp_ntz, change_type_ex string, generate_json_status string,
    date_inserted timestamp_ntz""",
    key=("broadcast_id",),
    derived=GUIDE_DAY,
    part="guide_day",
    order=("channel_id", "unix_start_time"),
)

CHANNELS = Table(
    "channels",
    """channel_id bigint, home_made string,
    texts array<struct<lang: string, title: string, short_summary: string, full_summary: string>>,
    ott_denied_genres array<string>""",
    key=("channel_id",),
)

# The services (SD, HD, ...) that carry a channel, with their channel number on each type of set-top box.
SERVICES = Table(
    "channel_service",
    """service_id bigint, channel_id bigint, service_name string, service_type string, logo_url string,
    ott_enabled string, sat_enabled string, web_enabled string, feed_source string,
    sending_updated string, ott_group string, zaps array<struct<stb_type: string, zap_number: bigint>>""",
    key=("service_id",),
)

GENRES = Table(
    "genres", "genre_id string, label_en string, label_vi string", key=("genre_id",)
)

# The code that each website uses for a channel's service, and the pages that show each code.
WEB_MAPPINGS = Table(
    "web_channel_mapping",
    "site_id bigint, channel_id bigint, channel_code string, service_type string, web_enabled string",
)
WEB_PAGES = Table(
    "web_document", "page_id bigint, site_id bigint, epg_id string", key=("page_id",)
)

# One row per JSON file sent to a partner, who acknowledges it with 'P' (processed) or 'F' (failed); 'I' is pending.
TRACE = Table(
    "ott_trace",
    """trace_id bigint, channel_name string, partner string, from_date string, day_count int,
    purge_flag string, event_count bigint, created timestamp_ntz, ack string, ack_time timestamp_ntz""",
    key=("trace_id",),
    part=TRACE_RANGE,
)

# A snapshot of the events in each traced file at send time, and the full history of partner acknowledgements.
SENT_EVENTS = Table(
    "ott_sent_events",
    """detail_id bigint, trace_id bigint, broadcast_id string, broadcast_date string, unix_start_time bigint,
    unix_end_time bigint, title_en string, title_vi string, change_type_ex string""",
    part=TRACE_RANGE,
)
ANSWERS = Table(
    "partner_answers",
    "trace_id bigint, ack string, ack_time timestamp_ntz",
    part=TRACE_RANGE,
)

# Each run logs 'start', then 'alive' heartbeats if it is long-running, and finally 'finish', 'error' or 'skipped'.
JOB_LOG = Table(
    "job_log",
    """log_id bigint, run_id bigint, job string, kind string, row_count bigint, log_code string,
    message string, created timestamp_ntz""",
    key=("log_id",),
    part=DerivedColumn("log_day", "date", "date(created)"),
    order=("created",),
)

CHANNEL_REQUESTS = Table(
    "channel_requests",
    """request_id bigint, channel_name string, short_summary_en string, short_summary_vi string,
    service_type string, ott_enabled string, web_enabled string""",
    key=("request_id",),
)

# The initial tables of an installation. Derived tables are declared next to the job that produces them.
BASE_TABLES = (
    STAGING,
    BROADCASTS,
    PROGRAMS,
    EXPORT,
    CHANNELS,
    SERVICES,
    GENRES,
    WEB_MAPPINGS,
    WEB_PAGES,
    TRACE,
    SENT_EVENTS,
    ANSWERS,
    JOB_LOG,
    CHANNEL_REQUESTS,
)
