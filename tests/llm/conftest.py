"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def tiny_batches(settings):
    """Shrink Arrow batches so that groups and long texts span batch boundaries."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes DataFrames as Parquet tables in a temporary directory."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
