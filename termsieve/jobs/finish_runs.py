"""Build reports from saved counts, processing each run independently with strict validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.inputs import parsed_runs, quarantine_path
from termsieve.jobs.outcome import MAX_ERRORS_SHOWN, JobResult
from termsieve.jobs.stages import save_scores, save_top_lists
from termsieve.operators.counts import COUNT_KEY, get_corpus_totals
from termsieve.operators.report import build_report
from termsieve.operators.saved_counts import DONE, get_latest_per_key, get_run_statuses
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.runtime import broadcast_if_small
from termsieve.sources.files import join_path
from termsieve.sources.keyed import COUNT_LAYOUT
from termsieve.sources.lines import Paths
from termsieve.sources.quarantine import get_valid_records
from termsieve.sources.reports import write_run_reports
from termsieve.sources.stages import load_stage, materialize
from termsieve.sources.totals import read_totals, write_totals


@dataclass(frozen=True)
class FinishedRuns(JobResult):
    """Each run's ``status`` and first ``bad_line_no``, plus the top terms of successful runs."""

    runs: DataFrame
    top_lists: DataFrame

    @property
    def failed(self) -> bool:
        return not self._failures.isEmpty()

    def messages(self) -> list[str]:
        failed_runs = self._failures.orderBy("run_id").take(MAX_ERRORS_SHOWN)
        reasons = [
            f"Run {run_id}: {status}"
            + ("" if line_no is None else f" at line {line_no}")
            for run_id, status, line_no in failed_runs
        ]
        return [
            f"Failed runs: {self._failures.count()} of {self.runs.count()}",
            *reasons,
        ]

    @property
    def _failures(self) -> DataFrame:
        return self.runs.filter(self.runs.status != DONE)


def run_report_from_counts(
    spark: SparkSession, counts: Paths, output: str, k: int = DEFAULT_TOP_K
) -> FinishedRuns:
    """Write ``totals``, ``scores``, ``top_lists`` and ``reports`` from each run's saved counts.

    Each stage reads the saved output of the previous one. A run with a malformed line or no corpus
    size fails and produces none of these outputs; other runs are unaffected. The ``runs`` table
    records which runs failed and why.
    """
    with parsed_runs(spark, counts, COUNT_LAYOUT, output) as parsed_df:
        rejected_lines = load_stage(spark, quarantine_path(output, COUNT_LAYOUT.name))
        runs = materialize(
            get_run_statuses(parsed_df, rejected_lines), join_path(output, "runs")
        )
        valid_runs = runs.filter(runs.status == DONE).select("run_id")
        valid_df = get_valid_records(parsed_df).join(
            broadcast_if_small(valid_runs), "run_id", "semi"
        )
        latest_df = get_latest_per_key(valid_df, COUNT_KEY, "docs")
        write_totals(
            get_corpus_totals(latest_df, ["run_id"]), join_path(output, "totals")
        )
        scores = save_scores(
            latest_df, read_totals(spark, join_path(output, "totals")), output
        )
    top_lists = save_top_lists(scores, output, k)
    write_run_reports(build_report(top_lists, valid_runs), join_path(output, "reports"))
    return FinishedRuns(runs, top_lists)
