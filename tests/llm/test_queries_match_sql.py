"""Tests that the built-in corpus queries match their DuckDB SQL equivalents."""

from __future__ import annotations

import duckdb
import pytest

from termsieve.llm import queries, queries_sql
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", ["nearest_embeddings", "line_frequency_verdicts"])
def test_query_matches_sql(spark, medium_dir, name):
    actual = getattr(queries, name)(spark, medium_dir).toArrow()
    with duckdb.connect() as connection:
        for table in queries.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )
