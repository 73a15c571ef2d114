"""Audit a saved report against its source reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.inputs import load_rule
from termsieve.jobs.outcome import MAX_ERRORS_SHOWN, JobResult
from termsieve.operators.report_checks import audit_report
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.operators.terms import as_corpus
from termsieve.sources.files import join_path, write_text_file
from termsieve.sources.lines import read_runs
from termsieve.sources.reviews import open_reviews
from termsieve.sources.stages import materialize


@dataclass(frozen=True)
class Audit(JobResult):
    """Rank-by-rank comparison of saved and recomputed report entries, with a mismatch count."""

    places: DataFrame
    mismatches: int

    @property
    def verdict(self) -> str:
        """One-line summary of the audit result."""
        return f"Mismatches: {self.mismatches}" if self.mismatches else "All match"

    @property
    def failed(self) -> bool:
        return self.mismatches > 0

    def messages(self) -> list[str]:
        mismatched_rows = (
            self.places.filter("NOT matches")
            .orderBy("category", "rank")
            .take(MAX_ERRORS_SHOWN)
        )
        return [self.verdict] + [
            f"{row.category} #{row.rank}: saved {_format_entry(row.saved_term, row.saved_chi2)},"
            f" expected {_format_entry(row.expected_term, row.expected_chi2)}"
            for row in mismatched_rows
        ]


def run_audit(
    spark: SparkSession,
    report: str,
    reviews: str,
    stopwords: str,
    output: str,
    k: int = DEFAULT_TOP_K,
    rtol: float = 0.0,
    strict: bool = False,
) -> Audit:
    """Write a rank-by-rank comparison to ``audit`` and a summary to ``verdict.txt``.

    ``reviews`` is a review table or JSON Lines input. ``rtol`` is a relative tolerance that covers
    floating-point differences in large scores (in the millions) computed by another program.
    """
    corpus = as_corpus(open_reviews(spark, reviews, strict), "category", "review_text")
    rule = load_rule(spark, stopwords)
    return save_audit(
        audit_report(read_runs(spark, report), corpus, rule, k, rtol=rtol), output
    )


def save_audit(comparison_df: DataFrame, output: str) -> Audit:
    """Save the comparison to the ``audit`` table and its summary to ``verdict.txt``."""
    audit_df = materialize(comparison_df, join_path(output, "audit"))
    audit = Audit(audit_df, audit_df.filter("NOT matches").count())
    write_text_file(
        audit_df.sparkSession, join_path(output, "verdict.txt"), f"{audit.verdict}\n"
    )
    return audit


def _format_entry(term: str | None, chi2: float | None) -> str:
    return "nothing" if term is None else f"{term}:{chi2}"
