"""Readers for stopword files with one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termsieve.functions.text import strip
from termsieve.sources.lines import is_archive
from termsieve.sources.tables import STOPWORD_SCHEMA

DEFAULT_LIST = "default"


def read_stopword_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines as ``list_name`` and ``entry``, trimming whitespace but keeping case.

    Archives provide their own list names; text files use the file name.
    """
    if is_archive(path):
        lines = spark.read.schema(STOPWORD_SCHEMA).parquet(path)
    else:
        lines = spark.read.text(path).select(
            col("_metadata.file_name").alias("list_name"), col("value").alias("line")
        )
    return lines.select("list_name", strip("line").alias("entry")).filter(
        col("entry") != ""
    )


def read_stopwords(
    spark: SparkSession, path: str, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Read stopwords into a ``term`` column from a text file or an archive's ``list_name`` list."""
    entries = read_stopword_entries(spark, path)
    if is_archive(path):
        entries = entries.filter(col("list_name") == list_name)
    return entries.select(col("entry").alias("term"))
