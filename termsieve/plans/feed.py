"""Queries that run the file-based jobs on the archived review feed and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.intake import run_load_reviews, run_validation
from termsieve.jobs.maintenance import run_refresh_counts, run_upsert
from termsieve.jobs.refresh_report import run_refresh_report
from termsieve.jobs.stages import run_corpus_counts
from termsieve.jobs.term_report import run_term_report
from termsieve.jobs.word_count import run_word_count
from termsieve.operators.report import explode_ranked_lists
from termsieve.plans.inputs import stopword_path
from termsieve.runtime import new_scratch_path
from termsieve.sources.reviews import REVIEW_FIELDS
from termsieve.sources.tables import table_path


def term_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's term report and return one row per term on each report line."""
    output_path = new_scratch_path(spark, "term-report")
    report = run_term_report(
        spark, _feed_path(data_dir), stopword_path(data_dir), output_path
    )
    terms = explode_ranked_lists(report, "position")
    return terms.select("line_no", "position", "category", "term", "chi2")


def corpus_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's four kinds of document count as key-value text; return one row per line."""
    output_path = new_scratch_path(spark, "counts")
    return run_corpus_counts(
        spark, _feed_path(data_dir), stopword_path(data_dir), output_path
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts of ``text_lines`` as key-value text; return one row per line."""
    output_path = new_scratch_path(spark, "word-count")
    return run_word_count(spark, table_path(data_dir, "text_lines"), output_path)


def validate_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's validation errors and whether it would load in strict mode."""
    return run_validation(
        spark, _feed_path(data_dir), new_scratch_path(spark, "validation")
    )


def load_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a typed reviews table, quarantining invalid lines."""
    reviews = run_load_reviews(
        spark, _feed_path(data_dir), new_scratch_path(spark, "load")
    )
    return reviews.select("line_id", *REVIEW_FIELDS)


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored reviews and return the latest per reviewer and product."""
    output_path = new_scratch_path(spark, "upsert")
    merged = run_upsert(
        spark, table_path(data_dir, "reviews"), _feed_path(data_dir), output_path
    )
    return merged.select(
        "reviewer_id", "product_id", "category", "review_text", "outcome"
    )


def refresh_counts_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values of the pair counts changed by feed inserts and updates."""
    reviews_path = table_path(data_dir, "reviews")
    output_path = new_scratch_path(spark, "refresh")
    return run_refresh_counts(
        spark, reviews_path, _feed_path(data_dir), stopword_path(data_dir), output_path
    )


def refresh_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed and republish the report, with no stopword filtering.

    Return one row per category-term pair in either the old or the new report.
    """
    reviews_path = table_path(data_dir, "reviews")
    output_path = new_scratch_path(spark, "republish")
    return run_refresh_report(
        spark, reviews_path, _feed_path(data_dir), output_path
    ).movements


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, "review_feed")
