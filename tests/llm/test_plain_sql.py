"""Test that queries with reference SQL return the same schema and rows as that SQL does in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from airgrid.llm import plain_sql, queries
from tests.rows import to_multiset

REFERENCE_SQL_BY_QUERY = {
    queries.warc_round_trip: plain_sql.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_groups: plain_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, sample_data, query):
    data_dir = str(sample_data / "sf0.01")
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
