"""Jobs and checks on the archived output of earlier runs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from termsieve.jobs.archive import run_import, run_merge_counts, run_merge_word_counts
from termsieve.jobs.finish_runs import run_report_from_counts
from termsieve.jobs.stages import (
    run_chi_squared,
    run_corpus_totals,
    run_format_report,
    run_top_terms,
)
from termsieve.operators.counts import explode_category_sizes
from termsieve.operators.report import compare_rankings, explode_ranked_lists
from termsieve.operators.report_checks import check_reports
from termsieve.operators.saved_counts import check_counts
from termsieve.runtime import new_scratch_path, run_concurrently
from termsieve.sources.files import join_path
from termsieve.sources.keyed import COUNT_LAYOUT, LAYOUTS, parse_keyed
from termsieve.sources.reports import parse_reports
from termsieve.sources.tables import load_table, table_path

_REPORT = ["run_id", "edition"]
_EDITIONS = ("baseline", "candidate")


def corpus_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's corpus and category sizes as JSON; return one row per run and category."""
    output_dir = new_scratch_path(spark, "totals")
    totals = run_corpus_totals(spark, table_path(data_dir, "count_lines"), output_dir)
    return explode_category_sizes(totals, ["run_id"]).withColumnsRenamed(
        {"nc": "category_docs", "n": "corpus_docs"}
    )


def chi_squared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved run's category-term pairs and write the scores as key-value text."""
    counts_path = table_path(data_dir, "count_lines")
    output_dir = new_scratch_path(spark, "scores")
    run_corpus_totals(spark, counts_path, output_dir)
    return run_chi_squared(
        spark, counts_path, join_path(output_dir, "totals"), output_dir
    )


def top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 75 terms per run and category as ranked lists; return one row per entry."""
    output_dir = new_scratch_path(spark, "top-terms")
    return explode_ranked_lists(
        run_top_terms(spark, table_path(data_dir, "score_lines"), output_dir)
    )


def format_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run's top terms as a report file; return one row per line."""
    output_dir = new_scratch_path(spark, "reports")
    reports = run_format_report(
        spark, table_path(data_dir, "toplist_lines"), output_dir
    )
    terms = array_join("entries.term", " ").alias("terms")
    return reports.select("run_id", "line_no", "category", terms, "line")


def report_from_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports from valid runs' counts; return one row per entry or run without entries."""
    counts_path = table_path(data_dir, "count_lines")
    output_dir = new_scratch_path(spark, "finished")
    result = run_report_from_counts(spark, counts_path, output_dir)
    entries = explode_ranked_lists(result.top_lists).join(
        result.runs, "run_id", "right"
    )
    return entries.select(*result.runs.columns, "category", "rank", "term", "chi2")


def import_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all four key-value text layouts through tables and union their records."""
    output_dir = new_scratch_path(spark, "import")
    import_jobs = [
        partial(run_import, spark, table_path(data_dir, name), name, output_dir)
        for name in LAYOUTS
    ]
    counts, scores, top_lists, word_counts = (
        table.withColumn("layout", lit(name))
        for name, table in zip(LAYOUTS, run_concurrently(spark, import_jobs))
    )
    layout_dfs = [
        counts.withColumnRenamed("docs", "amount"),
        scores,
        explode_ranked_lists(top_lists, "position"),
        word_counts.withColumnsRenamed({"word": "term", "occurrences": "amount"}),
    ]
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layout_dfs
    )
    return records.fillna(1, ["position"]).select(
        "layout",
        "run_id",
        "line_no",
        "position",
        "kind",
        "category",
        "term",
        "amount",
        "chi2",
    )


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the document counts of all saved runs into counts for the combined corpus."""
    output_dir = new_scratch_path(spark, "merge")
    return run_merge_counts(spark, table_path(data_dir, "count_lines"), output_dir)


def merge_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the word counts across all saved runs."""
    output_dir = new_scratch_path(spark, "merge")
    return run_merge_word_counts(
        spark, table_path(data_dir, "word_count_lines"), output_dir
    )


def check_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals in the saved counts that are missing or inconsistent with their detail rows."""
    return check_counts(
        parse_keyed(load_table(spark, data_dir, "count_lines"), COUNT_LAYOUT)
    )


def parse_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all saved reports into a single ranking table."""
    return parse_reports(load_table(spark, data_dir, "report_lines"), _REPORT)


def compare_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each run's candidate and baseline reports."""
    lines = load_table(spark, data_dir, "report_lines")
    rankings = [
        parse_reports(lines.filter(col("edition") == edition)) for edition in _EDITIONS
    ]
    differences = compare_rankings(
        *rankings, check_terms=True, within=["run_id"], names=_EDITIONS
    )
    edition_cols = [
        f"{edition}_{field}" for edition in _EDITIONS for field in ("term", "chi2")
    ]
    return differences.select("run_id", "category", "rank", "problem", *edition_cols)


def check_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved report's sort order, entry limit and dictionary line."""
    return check_reports(load_table(spark, data_dir, "report_lines"), _REPORT)
