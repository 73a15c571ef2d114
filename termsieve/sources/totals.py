"""Corpus and category sizes as JSON: ``{"n": 6, "cat_counts": {"books": 2, "toys": 4}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from termsieve.sources.stages import get_overwrite_writer

TOTALS_SCHEMA = "run_id bigint, n bigint, cat_counts map<string, bigint>"


def write_totals(totals: DataFrame, path: str) -> None:
    """Write totals as JSON Lines with one record per run, overwriting previous output."""
    get_overwrite_writer(totals, path).option(
        "writeNonAsciiCharacterAsCodePoint", "true"
    ).json(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Load saved totals. A missing ``run_id`` defaults to 0, as it does for a single input file."""
    totals = spark.read.schema(TOTALS_SCHEMA).option("mode", "FAILFAST").json(path)
    return totals.withColumn("run_id", coalesce("run_id", lit(0)))
