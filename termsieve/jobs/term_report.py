"""Main job: read review files and report each category's most distinctive terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.jobs.inputs import count_reviews
from termsieve.operators.counts import get_corpus_totals
from termsieve.operators.report import build_report, build_ranked_lists
from termsieve.operators.scoring import get_saved_marginals, score
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.runtime import checkpoint
from termsieve.sources.files import join_path
from termsieve.sources.lines import Paths
from termsieve.sources.reports import write_report
from termsieve.sources.stages import StagedRun


def run_term_report(
    spark: SparkSession,
    reviews: Paths,
    stopwords: str,
    output: str,
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Write each category's most distinctive terms and their dictionary to ``report/report.txt``.

    The ``counts``, ``totals``, ``scores`` and ``top_lists`` stages are saved alongside it. All are
    overwritten unless ``resume`` is set, which continues a run with the same arguments after its
    last completed stage. Invalid lines are quarantined, or fail the job in ``strict`` mode.
    """
    settings = {"reviews": reviews, "stopwords": stopwords, "k": k, "strict": strict}
    run = StagedRun(spark, output, settings, resume)
    if not run.has("counts"):
        run.save("counts", count_reviews(spark, reviews, stopwords, output, strict))
    if not run.has("totals"):
        run.save("totals", get_corpus_totals(run.load("counts")))
    if not run.has("scores"):
        scores = score(get_saved_marginals(run.load("counts"), run.load("totals")))
        run.save("scores", scores.select("category", "term", "chi2"))
    if not run.has("top_lists"):
        run.save("top_lists", build_ranked_lists(top_terms(run.load("scores"), k)))
    report = checkpoint(build_report(run.load("top_lists")))
    write_report(report, join_path(output, "report"))
    return report
