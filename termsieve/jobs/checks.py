"""Validate saved files without reading the corpus. Each job writes its results to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.report import compare_rankings
from termsieve.operators.report_checks import check_reports
from termsieve.operators.saved_counts import check_counts
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.operators.stopword_analysis import profile_stopword_entries
from termsieve.operators.terms import TermRule
from termsieve.sources.files import join_path
from termsieve.sources.keyed import COUNT_LAYOUT, parse_keyed
from termsieve.sources.lines import Paths, read_runs
from termsieve.sources.reports import read_report
from termsieve.sources.stages import materialize
from termsieve.sources.stopwords import read_stopword_entries


def run_check_counts(spark: SparkSession, counts: Paths, output: str) -> DataFrame:
    """Write totals that are missing or inconsistent with detail rows to ``count_violations``."""
    violations = check_counts(
        parse_keyed(read_runs(spark, counts, numbered=False), COUNT_LAYOUT)
    )
    return materialize(violations, join_path(output, "count_violations"))


def run_check_reports(
    spark: SparkSession, reports: Paths, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Check whether each report is well formed and write the results to ``report_checks``."""
    checks = check_reports(read_runs(spark, reports), k=k)
    return materialize(checks, join_path(output, "report_checks"))


def run_compare_reports(
    spark: SparkSession, baseline: str, candidate: str, output: str, rtol: float = 0.0
) -> DataFrame:
    """Write the ranking entries that differ between two reports to ``report_differences``."""
    differences = compare_rankings(
        read_report(spark, baseline),
        read_report(spark, candidate),
        check_terms=True,
        names=("baseline", "candidate"),
        rtol=rtol,
    )
    return materialize(differences, join_path(output, "report_differences"))


def run_check_stopwords(spark: SparkSession, file: str, output: str) -> DataFrame:
    """Write a stopword file's entries, and whether each can match a term, to ``stopwords``."""
    entries = profile_stopword_entries(read_stopword_entries(spark, file), TermRule())
    return materialize(entries, join_path(output, "stopwords"))
