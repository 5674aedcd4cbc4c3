"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrid.operators.ordered import SKEW_THRESHOLD_SETTING
from airgrid.plans.context import Guide
from airgrid.plans.lookups import UNFILTERED_JOIN_SETTING
from airgrid.settings import Settings
from airgrid.sources.documents import CHUNK_LINES_SETTING
from airgrid.sources.tables import (
    BASE_TABLES,
    BROADCASTS,
    EXPORT,
    PROGRAMS,
    STAGING,
    Table,
)
from airgrid.sources.warehouse import Warehouse

NOW = datetime(2024, 1, 28, 12)
SETTINGS = Settings(NOW)
NEWS = "0x3_0x0_0"
GENRE_ROWS = [{"genre_id": NEWS, "label_en": "News", "label_vi": "Tin tức"}]
IMPORTED_TABLES = (PROGRAMS, BROADCASTS, EXPORT, STAGING)

# Force the large-data code paths on small inputs: skew splitting, chunked writes, join prefilters, no broadcast joins.
LARGE_DATA_CONF = {
    SKEW_THRESHOLD_SETTING: "3",
    CHUNK_LINES_SETTING: "4",
    UNFILTERED_JOIN_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the local datetime at ``time_of_day``, ``day_offset`` days from the date of ``NOW``."""
    return datetime.fromisoformat(f"{NOW.date()} {time_of_day}") + timedelta(
        days=day_offset
    )


def to_epoch_seconds(local_time: datetime | None) -> int | None:
    return local_time and int((local_time - datetime(1970, 1, 1, 7)).total_seconds())


def _make_time_slot_fields(start: datetime, seconds: int | None) -> dict:
    end = None if seconds is None else start + timedelta(seconds=seconds)
    return {
        "broadcast_date": f"{start:%d/%m/%Y}",
        "start_date": f"{start:%d/%m/%Y}",
        "start_time": f"{start:%H:%M:%S}",
        "end_date": end and f"{end:%d/%m/%Y}",
        "end_time": end and f"{end:%H:%M:%S}",
        "unix_start_time": to_epoch_seconds(start),
        "unix_end_time": to_epoch_seconds(end),
        "duration": seconds,
        "channel_id": 1,
        "title_en": "News",
        "title_vi": "Thời sự",
        "genre_id": NEWS,
        "from_source": "3RD",
        "change_type": "C",
        "date_created": at("09:00", -3),
    }


def make_feed_row(
    broadcast_id: str,
    start: datetime = at("20:00"),
    seconds: int | None = 1800,
    **values,
) -> dict:
    defaults = {
        "channel_name": "Cinema",
        "program_id": "P1",
        "status": "0",
        "file_id": "f1",
    }
    return (
        {"broadcast_id": broadcast_id}
        | _make_time_slot_fields(start, seconds)
        | defaults
        | values
    )


def make_airing_row(
    broadcast_id: str,
    start: datetime = at("20:00"),
    seconds: int | None = 1800,
    **values,
) -> dict:
    """Build a row for the export or broadcasts table."""
    defaults = {
        "program_id": 1,
        "change_type_ex": "C",
        "date_inserted": at("08:00"),
        "user_created": "3RD",
    }
    return (
        {"broadcast_id": broadcast_id}
        | _make_time_slot_fields(start, seconds)
        | defaults
        | values
    )


def make_program_row(program_id: int, **values) -> dict:
    titles = {
        "title_en": f"Programme {program_id}",
        "title_vi": f"Chương trình {program_id}",
    }
    defaults = {
        "program_code": f"P{program_id}",
        "genre_id": NEWS,
        "user_created": "3RD",
    }
    return {"program_id": program_id} | titles | defaults | values


def service(service_id: int, **values) -> dict:
    platform_flags = {"ott_enabled": "Y", "sat_enabled": "Y", "web_enabled": "Y"}
    defaults = {
        "service_name": f"Service {service_id}",
        "service_type": "SD",
        "feed_source": "3RD",
        "ott_group": "G1",
    }
    return (
        {"service_id": service_id, "channel_id": service_id}
        | platform_flags
        | defaults
        | values
    )


def make_trace_row(
    trace_id: int, created: datetime, ack: str | None = "P", **values
) -> dict:
    defaults = {"channel_name": "Service 1", "partner": "partner_a"}
    return {"trace_id": trace_id, "created": created, "ack": ack} | defaults | values


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, schema=to_arrow_schema(StructType.fromDDL(table.schema))
    )


def frame(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return table.with_derived(
        spark.createDataFrame(make_arrow_table(table, rows), table.schema)
    )


def write_snapshot(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    tables_by_name = {table.name: table for table in BASE_TABLES}
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(tables_by_name[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` into a sorted list of scalars for a single column, or tuples for several."""
    rows = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.selectExpr(*columns).collect()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in (row if len(columns) > 1 else [row])
        ],
    )


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        [
            f"{value:.9g}" if isinstance(value, float) else repr(value)
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def list_table_files(warehouse: Warehouse, *tables: Table) -> set[Path]:
    return {
        path
        for table in tables
        for path in Path(warehouse.folder(table)).rglob("*.parquet")
    }


def read_parquet_rows(warehouse: Warehouse, table: Table, *columns: str) -> list:
    """Read every Parquet file under the table's directory without Spark, returning rows as :func:`values` does."""
    rows = (
        row
        for path in list_table_files(warehouse, table)
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    projected_rows = (
        tuple(row[name] for name in columns or table.columns) for row in rows
    )
    sorted_rows = sorted(
        projected_rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def read_imported_tables(guide: Guide) -> dict[str, list]:
    return {
        table.name: read_parquet_rows(guide.warehouse, table)
        for table in IMPORTED_TABLES
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its single scan reads after pruning and data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` against a snapshot's tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for table in BASE_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert to_multiset(actual) == to_multiset(expected)


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_explain_output(df, "simple")


@contextmanager
def session_settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffling_less_than(
    spark: SparkSession, limit: int, unit: str = "Bytes"
) -> Iterator[None]:
    """Assert that the block's total shuffle write, in 'Bytes' or 'Records', is nonzero and below ``limit``."""
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    write_counter = metrics.counter(f"shuffle{unit}Written")
    initial_count = write_counter.getCount()
    yield
    shuffled = write_counter.getCount() - initial_count
    assert 0 < shuffled < limit, f"{shuffled} {unit.lower()} were shuffled"
