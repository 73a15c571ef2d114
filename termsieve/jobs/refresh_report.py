"""Incrementally refresh the report from new or updated reviews and show what changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.audit import Audit, save_audit
from termsieve.jobs.maintenance import apply_changes
from termsieve.jobs.outcome import JobResult
from termsieve.operators.counts import roll_up_counts
from termsieve.operators.report import build_report, build_ranked_lists
from termsieve.operators.report_checks import compare_with_selection
from termsieve.operators.saved_counts import rank_counts
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.runtime import checkpoint
from termsieve.sources.files import join_path
from termsieve.sources.lines import Paths, read_runs
from termsieve.sources.reports import write_report
from termsieve.sources.stages import is_finished, load_stage, materialize


@dataclass(frozen=True)
class RefreshedReport(JobResult):
    """Each selected term's old and new rank and score, plus the audit of the baseline report."""

    movements: DataFrame
    audit: Audit

    @property
    def failed(self) -> bool:
        """Always false, since a refresh is expected to differ from the baseline report."""
        return False

    def messages(self) -> list[str]:
        return self.audit.messages()


def run_refresh_report(
    spark: SparkSession,
    reviews: str,
    changes: Paths,
    output: str,
    stopwords: str = "",
    k: int = DEFAULT_TOP_K,
) -> RefreshedReport:
    """Apply new and updated reviews to the saved counts and write the refreshed report.

    The baseline ``counts`` (all four kinds), ``report`` and ``ranking`` of the stored reviews are
    written once to ``before``. The same outputs with all changes so far are derived from the counts
    alone and written to ``after``. The baseline report is audited against the new scores, and
    ``movements`` compares the two rankings. The job is idempotent: no change is applied twice.
    """
    count_store = apply_changes(spark, reviews, changes, stopwords, output)
    baseline_dir = join_path(output, "before")
    if not is_finished(spark, join_path(baseline_dir, "ranking")):
        _publish(count_store.read(0), baseline_dir, k)
    before = load_stage(spark, join_path(baseline_dir, "ranking"))
    after = _publish(count_store.read(), join_path(output, "after"), k)

    lines = read_runs(spark, join_path(baseline_dir, "report"))
    categories = before.filter("rank = 1")
    audit = save_audit(compare_with_selection(lines, after, categories), output)
    old_ranking, new_ranking = (
        ranking.withColumnsRenamed({"rank": f"rank_{suffix}", "chi2": f"chi2_{suffix}"})
        for suffix, ranking in (("before", before), ("after", after))
    )
    rank_changes = old_ranking.join(new_ranking, ["category", "term"], "full")
    return RefreshedReport(
        materialize(rank_changes, join_path(output, "movements")), audit
    )


def _publish(stored_counts: DataFrame, output_dir: str, k: int) -> DataFrame:
    """Write the counts, report and ranking. The ranking goes last as the completion marker."""
    counts = materialize(roll_up_counts(stored_counts), join_path(output_dir, "counts"))
    ranking = checkpoint(
        rank_counts(counts, k).select("category", "term", "rank", "chi2")
    )
    write_report(
        build_report(build_ranked_lists(ranking)), join_path(output_dir, "report")
    )
    return materialize(ranking, join_path(output_dir, "ranking"))
