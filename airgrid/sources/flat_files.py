"""Read and write CSV and JSON Lines files so that values round-trip losslessly."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.sql import literal, struct_of
from airgrid.sources import folders
from airgrid.sources.documents import write_documents, write_small_document
from airgrid.sources.tables import Table

FORMATS = ("csv", "json")

_ROWS_PER_FILE = 250_000
_STATUS_FILE = "_status.json"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# This option defaults to U+0000, which makes the reader drop that character from quoted fields.
_PRESERVE_NUL_OPTIONS = {"charToEscapeQuoteEscaping": '"'}

# In CSV, null is an empty field and the empty string is "". Spark's reader distinguishes them only when
# nullValue is non-empty, so use a random sentinel that appears in no file.
_WRITE_OPTIONS = {
    "csv": _RFC_4180_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
}
_READ_OPTIONS = {
    "csv": _RFC_4180_OPTIONS
    | _PRESERVE_NUL_OPTIONS
    | {"multiLine": True, "nullValue": uuid.uuid4().hex},
    "json": {},
}

_PERMISSIVE_OPTIONS = {
    "header": False,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
}
_UNPARSED_COLUMN = r"btrim(unparsed, '\r\n') AS unparsed"


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}")
    return file_format


def write_files(df: DataFrame, table: Table, folder: str, file_format: str) -> None:
    """Write the table's columns from ``df`` to a new folder of UTF-8 files."""
    build_file_writer(df.selectExpr(*table.columns), file_format).save(folder)


def build_file_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(_validate_format(file_format)).options(
        **_WRITE_OPTIONS[file_format]
    )


def replace_csv_files(df: DataFrame, table: Table, folder: str) -> int:
    """Overwrite ``folder`` with ``df`` as ``part-<n>.csv`` files with headers, and return the row count.

    The file count never decreases, so every existing part file is overwritten and none has to be deleted.
    """
    spark, row_count = df.sparkSession, df.count()
    file_count = max(
        row_count // _ROWS_PER_FILE + 1,
        len(folders.glob_paths(spark, f"{folder}/part-*.csv")),
    )
    options = ", ".join(
        literal(str(item))
        for option in _WRITE_OPTIONS["csv"].items()
        for item in option
    )
    records = (
        df.selectExpr(f"to_csv({struct_of(table.columns)}, map({options})) AS text")
        .selectExpr(f"pmod(xxhash64(text), {file_count}) AS id", "text")
        .selectExpr(
            "id",
            "row_number() OVER (PARTITION BY id ORDER BY text) AS position",
            "text",
        )
    )
    lines = records.union(
        spark.range(file_count).selectExpr("id", "0", literal(",".join(table.columns)))
    )
    write_documents(
        lines.selectExpr(
            "format_string('part-%05d.csv', id) AS file_name", "position", "text"
        ),
        folder,
    )
    return row_count


def read_files(
    spark: SparkSession,
    table: Table,
    folder: str,
    file_format: str,
    strict: bool = True,
) -> DataFrame:
    """Read files with the table's schema and header. Malformed values raise if ``strict``, and are null otherwise."""
    validation_options = {
        "enforceSchema": False,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
    }
    reader = spark.read.format(_validate_format(file_format)).options(
        **_READ_OPTIONS[file_format], **validation_options
    )
    return reader.schema(table.schema).load(folder)


def read_records(
    spark: SparkSession, table: Table, paths: list[str], file_format: str
) -> DataFrame:
    """Read external files, adding the raw text of corrupt records as ``unparsed`` and the source URI as ``read_from``.

    A CSV header is also read as a record, and has the lowest ``number`` in its file.
    """
    reader = spark.read.format(_validate_format(file_format)).options(
        **_READ_OPTIONS[file_format] | _PERMISSIVE_OPTIONS
    )
    records = reader.schema(f"{table.schema}, unparsed string").load(paths)
    lineage_columns = (
        "_metadata.file_path AS read_from",
        "monotonically_increasing_id() AS number",
    )
    return records.selectExpr(*table.columns, _UNPARSED_COLUMN, *lineage_columns)


def parse_csv_records(raw_records: DataFrame, table: Table) -> DataFrame:
    """Parse the output of ``csv_records.read_raw_records`` into the same form that :func:`read_records` returns."""
    # from_csv treats U+FFFF as the end of the record, so replace it with a unique placeholder while parsing.
    reserved = r"'\uFFFF'"
    placeholder = literal(uuid.uuid4().hex)
    masked = F.expr(f"replace(record, {reserved}, {placeholder})")
    fields = F.from_csv(
        masked,
        f"{table.schema}, unparsed string",
        _READ_OPTIONS["csv"] | _PERMISSIVE_OPTIONS,
    )
    records = raw_records.select("read_from", "number", F.inline_outer(F.array(fields)))
    string_columns = (
        name for name, data_type in records.dtypes if data_type == "string"
    )
    restored = records.withColumns(
        {
            name: F.expr(f"replace({name}, {placeholder}, {reserved})")
            for name in string_columns
        }
    )
    return restored.selectExpr(*table.columns, _UNPARSED_COLUMN, "read_from", "number")


def write_status(spark: SparkSession, folder: str, status: dict) -> None:
    """Write a status file for consumers of ``folder``. Spark and most other tools ignore it when reading data."""
    write_small_document(
        spark, folder, _STATUS_FILE, json.dumps(status, indent=2).encode()
    )


def read_status(spark: SparkSession, folder: str) -> dict:
    """Return the status last written by :func:`write_status`, or an empty dict if there is none."""
    path = f"{folder}/{_STATUS_FILE}"
    return (
        json.loads(folders.read_file(spark, path))
        if folders.exists(spark, path)
        else {}
    )
