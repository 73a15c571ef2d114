"""Tests that every query with a reference SQL statement matches the DuckDB result."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from termsieve.plans import counts_sql
from termsieve.plans.catalog import QUERIES
from tests.support import assert_matches_sql


def _get_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


SQL_STATEMENTS = {name: sql for name in QUERIES if (sql := _get_sql_statement(name))}
SQL_STATEMENTS["word_count_job"] = counts_sql.WORD_COUNT


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir, dirty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {
        "small": small_dir,
        "odd": odd_dir,
        "empty": empty_dir,
        "dirty": dirty_dir,
    }

    def compare(name: str, tables: str) -> None:
        data_dir = data_dirs[tables] or pytest.skip(f"There are no {tables} tables.")
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    pool = ThreadPoolExecutor(6)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["small", "odd", "empty", "dirty"])
def test_query_matches_sql(request, comparisons, tables, name):
    comparisons[request.node.name].result()
