"""Helpers for comparing query results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return in_order(df.select(*columns).collect() if columns else df.collect())


def in_order(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding error cannot reorder them."""
    records = [tuple(record) for record in records]
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(record: tuple) -> list:
        column_order = sorted(range(len(record)), key=lambda i: i in float_indices)
        return [(record[i] is not None, record[i]) for i in column_order]

    return sorted(records, key=sort_key)


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with relative tolerance ``rel``."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(x, y, rel) for x, y in zip(actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return dtypes, connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df.collect(), expected_rows)


@contextmanager
def shuffling_at_most(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block writes between 1 and ``limit`` shuffle bytes (local mode only)."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield
    # Java's File.length() returns 0 if Spark has cleaned up the file since it was listed.
    bytes_written = sum(
        spark._jvm.java.io.File(str(file)).length()
        for file in list_shuffle_files() - existing_files
    )
    assert (
        0 < bytes_written <= limit
    ), f"shuffled {bytes_written} bytes, allowed {limit}"


def _is_close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel * 1e-2)
    return x == y
