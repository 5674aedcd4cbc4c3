"""Conversions between Python values, SQL expressions and columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | int | date | datetime | None

# Escape '$' so that Spark does not apply variable substitution to '${name}' in a value.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Value) -> str:
    """Format ``value`` as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` literals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``expression IN (values)`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({literals}))" if literals else "false"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def struct_of(expressions: Iterable[str]) -> str:
    return f"struct({', '.join(expressions)})"


def row_hash(columns: Iterable[str]) -> str:
    """Hash a row's values and null positions. The hashes can be summed into an order-independent checksum."""
    return f"CAST(xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)}) AS DECIMAL(20))"
