"""Jobs that import and merge key-value text output from previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.inputs import parsed_runs
from termsieve.operators.saved_counts import (
    sum_across_runs,
    merge_counts,
    runs_without_total,
)
from termsieve.runtime import broadcast_if_small, checkpoint
from termsieve.sources.files import join_path
from termsieve.sources.keyed import (
    COUNT_LAYOUT,
    LAYOUTS,
    WORD_COUNT_LAYOUT,
    write_keyed,
)
from termsieve.sources.lines import Paths
from termsieve.sources.quarantine import get_valid_records
from termsieve.sources.stages import materialize


def run_import(
    spark: SparkSession, files: Paths, layout: str, output: str
) -> DataFrame:
    """Load key-value text into the typed table ``tables/<layout>``; export to ``export/<layout>``.

    The export contains only valid lines, in their original order, so duplicate keys still resolve
    to the same record.
    """
    with parsed_runs(spark, files, LAYOUTS[layout], output, numbered=True) as parsed_df:
        table = materialize(
            get_valid_records(parsed_df), join_path(output, f"tables/{layout}")
        )
    write_keyed(table, join_path(output, f"export/{layout}"), LAYOUTS[layout])
    return table


def run_merge_counts(spark: SparkSession, counts: Paths, output: str) -> DataFrame:
    """Merge the corpus counts of all runs and write them to ``merged_counts``, ready for scoring.

    Runs without a corpus size are excluded and listed in ``runs_without_total``.
    """
    with parsed_runs(spark, counts, COUNT_LAYOUT, output) as parsed_df:
        excluded_runs = materialize(
            runs_without_total(parsed_df), join_path(output, "runs_without_total")
        )
        merged_df = checkpoint(
            merge_counts(
                get_valid_records(parsed_df), broadcast_if_small(excluded_runs)
            )
        )
    write_keyed(merged_df, join_path(output, "merged_counts"), COUNT_LAYOUT)
    return merged_df


def run_merge_word_counts(
    spark: SparkSession, word_counts: Paths, output: str
) -> DataFrame:
    """Sum word counts across all runs and write them to ``merged_word_counts``."""
    with parsed_runs(spark, word_counts, WORD_COUNT_LAYOUT, output) as parsed_df:
        merged_df = checkpoint(
            sum_across_runs(get_valid_records(parsed_df), ["word"], "occurrences")
        )
    write_keyed(merged_df, join_path(output, "merged_word_counts"), WORD_COUNT_LAYOUT)
    return merged_df
