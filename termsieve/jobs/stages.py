"""The stages of the term report as standalone jobs that exchange keyed text files.

The stage order is counts, totals, scores, top lists, reports. After the counts stage, each job can
process multiple saved runs at once, independently of each other. Invalid input is quarantined; in
``strict`` mode the job fails instead, before overwriting its previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termsieve.jobs.inputs import count_reviews, parsed_runs, raise_if_invalid
from termsieve.operators.counts import COUNT_KEY, get_corpus_totals
from termsieve.operators.report import (
    sort_entries_by_score,
    build_report,
    build_ranked_lists,
)
from termsieve.operators.saved_counts import get_latest_per_key
from termsieve.operators.scoring import get_saved_marginals, score
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.runtime import checkpoint
from termsieve.sources.files import join_path
from termsieve.sources.keyed import (
    COUNT_LAYOUT,
    COUNT_TAGS,
    SCORE_LAYOUT,
    TOPLIST_LAYOUT,
    parse_keyed,
    save_keyed,
)
from termsieve.sources.lines import (
    Paths,
    InvalidInputError,
    filter_with_line_numbers,
    read_runs,
)
from termsieve.sources.quarantine import get_valid_records, is_rejected, rejected
from termsieve.sources.reports import write_run_reports
from termsieve.sources.stages import materialize
from termsieve.sources.totals import read_totals, write_totals


def run_corpus_counts(
    spark: SparkSession,
    reviews: Paths,
    stopwords: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Write the four kinds of document count for the review files to ``counts``."""
    counts = count_reviews(spark, reviews, stopwords, output, strict)
    return save_keyed(counts, join_path(output, "counts"), COUNT_LAYOUT)


def run_corpus_totals(
    spark: SparkSession, counts: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Write each run's corpus and category sizes to ``totals``.

    Runs with no corpus size are listed in ``runs_without_total`` instead. Lines tagged as a term
    or pair count, which make up nearly all of the input, are only parsed in strict mode.
    """
    lines = read_runs(spark, counts, numbered=False)
    is_term_or_pair = col("line").rlike(
        rf'\A\["(?:{COUNT_TAGS["term"]}|{COUNT_TAGS["pair"]})"'
    )
    sizes = get_valid_records(
        parse_keyed(filter_with_line_numbers(lines, ~is_term_or_pair), COUNT_LAYOUT)
    )
    totals = get_corpus_totals(get_latest_per_key(sizes, COUNT_KEY, "docs"), ["run_id"])
    valid_totals = totals.filter("n IS NOT NULL")
    run_ids = lines.select("run_id").distinct()
    if strict:
        raise_if_invalid(
            rejected(
                filter_with_line_numbers(
                    parse_keyed(lines, COUNT_LAYOUT), is_rejected()
                )
            )
        )
        raise_if_invalid(run_ids.join(valid_totals, "run_id", "anti"), "No corpus size")
        if run_ids.isEmpty():
            raise InvalidInputError(f"There are no {COUNT_LAYOUT.name} in {counts}.")
    write_totals(valid_totals, join_path(output, "totals"))
    saved_totals = read_totals(spark, join_path(output, "totals"))
    materialize(
        run_ids.join(saved_totals, "run_id", "anti"),
        join_path(output, "runs_without_total"),
    )
    return saved_totals


def run_chi_squared(
    spark: SparkSession, counts: Paths, totals: str, output: str, strict: bool = False
) -> DataFrame:
    """Write the chi-squared score of every (category, term) pair in each run to ``scores``."""
    with parsed_runs(spark, counts, COUNT_LAYOUT, output, strict) as parsed:
        if strict:
            run_ids = parsed.select("run_id").distinct()
            raise_if_invalid(
                run_ids.join(read_totals(spark, totals), "run_id", "anti"), "No totals"
            )
        latest_counts = get_latest_per_key(get_valid_records(parsed), COUNT_KEY, "docs")
        return save_scores(latest_counts, read_totals(spark, totals), output)


def run_top_terms(
    spark: SparkSession,
    scores: Paths,
    output: str,
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Write the top ``k`` terms per run and category to ``top_lists`` as ranked lists."""
    with parsed_runs(spark, scores, SCORE_LAYOUT, output, strict) as parsed:
        return save_top_lists(get_valid_records(parsed), output, k)


def run_format_report(
    spark: SparkSession, top_lists: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Write one report file per run to ``reports`` and return their lines."""
    with parsed_runs(spark, top_lists, TOPLIST_LAYOUT, output, strict) as parsed:
        latest_lists = get_latest_per_key(
            get_valid_records(parsed), ["category"], "entries"
        )
        ranked_lists = latest_lists.withColumn(
            "entries", sort_entries_by_score("entries")
        )
        reports = checkpoint(
            build_report(ranked_lists, parsed.select("run_id").distinct())
        )
    write_run_reports(reports, join_path(output, "reports"))
    return reports


def save_scores(counts: DataFrame, totals: DataFrame, output: str) -> DataFrame:
    """Score each run's counts and write them to ``scores`` as keyed text. Keys must be unique."""
    scores = score(get_saved_marginals(counts, totals, ["run_id"])).select(
        "run_id", *SCORE_LAYOUT.columns
    )
    return save_keyed(scores, join_path(output, "scores"), SCORE_LAYOUT)


def save_top_lists(scores: DataFrame, output: str, k: int) -> DataFrame:
    """Write the top ``k`` terms per run and category to ``top_lists`` as keyed text."""
    ranked_lists = build_ranked_lists(
        top_terms(scores, k, ["run_id", "category"]), ["run_id"]
    )
    return save_keyed(ranked_lists, join_path(output, "top_lists"), TOPLIST_LAYOUT)
