"""Validate and ingest incoming review files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from termsieve.jobs.inputs import quarantine_path
from termsieve.operators.feed import file_faults
from termsieve.runtime import cached, materialize_lookup_table
from termsieve.sources.files import join_path
from termsieve.sources.incremental import IncrementalTable
from termsieve.sources.lines import Paths, InvalidInputError, read_lines, with_line_ids
from termsieve.sources.quarantine import (
    get_valid_records,
    rejected,
    clear_valid_raw_lines,
)
from termsieve.sources.reviews import parse_reviews
from termsieve.sources.stages import materialize


def run_validation(spark: SparkSession, reviews: Paths, output: str) -> DataFrame:
    """Write per-file error counts to ``file_faults`` and quarantine invalid lines.

    Only files with errors are parsed a second time.
    """
    lines = with_line_ids(read_lines(spark, reviews))
    error_counts = file_faults(parse_reviews(lines, ["category"]))
    file_stats = materialize(error_counts, join_path(output, "file_faults"))
    invalid_files = materialize_lookup_table(
        file_stats.filter("NOT loadable").select("file_id")
    )
    rejected_lines = rejected(
        parse_reviews(lines.join(invalid_files, "file_id", "semi"), [])
    )
    materialize(rejected_lines, quarantine_path(output, "reviews"))
    return file_stats


def run_load_reviews(spark: SparkSession, reviews: Paths, output: str) -> DataFrame:
    """Append review files to the typed ``reviews`` table and return the full table.

    Invalid lines from the same parse go to the ``quarantine`` table. Lines already in either table
    are skipped, so the load is idempotent and can be restarted at any point, and an appended file
    adds only its new lines. The entire load fails if a previously loaded line has changed.
    """
    lines = with_line_ids(read_lines(spark, reviews)).withColumn(
        "line_hash", xxhash64("line")
    )
    quarantine = IncrementalTable(spark, join_path(output, "quarantine"))
    table = IncrementalTable(spark, join_path(output, "reviews"))
    with cached(
        clear_valid_raw_lines(
            parse_reviews(_filter_new_lines(lines, quarantine, table))
        )
    ) as parsed_df:
        rejected_lines = rejected(parsed_df).withColumn("line_hash", xxhash64("line"))
        quarantine.merge(quarantine.next_version(), rejected_lines)
        table.merge(table.next_version(), get_valid_records(parsed_df))
    return table.read()


def _filter_new_lines(lines: DataFrame, *tables: IncrementalTable) -> DataFrame:
    """Return lines not yet in any table. Only lines from previously loaded files are shuffled."""
    file_key = xxhash64("file_id").alias("file")
    loaded_dfs = [
        table.read().select(file_key, "line_id", col("line_hash").alias("loaded_hash"))
        for table in tables
        if table.next_version()
    ]
    if not loaded_dfs:
        return lines
    incoming_df = lines.select("*", file_key)
    loaded_df = reduce(DataFrame.union, loaded_dfs)
    seen_files = materialize_lookup_table(
        incoming_df.select("file").intersect(loaded_df.select("file").distinct())
    )
    joined_df = incoming_df.join(seen_files, "file", "semi").join(
        loaded_df.join(seen_files, "file", "semi"), ["file", "line_id"], "left"
    )
    if (
        changed_row := joined_df.filter("line_hash <> loaded_hash")
        .select("line_id", "file_id")
        .first()
    ):
        raise InvalidInputError(
            "Line {} of {} has changed since it was loaded.".format(*changed_row)
        )
    appended_lines = joined_df.filter("loaded_hash IS NULL").select(*lines.columns)
    return (
        incoming_df.join(seen_files, "file", "anti")
        .select(*lines.columns)
        .union(appended_lines)
    )
