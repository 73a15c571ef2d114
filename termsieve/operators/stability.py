"""Leave-one-out stability analysis for term selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from termsieve.operators.counts import compute_base_counts
from termsieve.operators.scoring import score, with_term_totals
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.terms import TermRule
from termsieve.runtime import (
    checkpoint,
    evaluate_once,
    materialize_lookup_table,
    partition_by,
)


def compute_leave_one_out_stability(
    corpus: DataFrame, rule: TermRule, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Measure how often terms stay selected when each ``period`` is left out in turn.

    For each pair selected on the full corpus, ``kept`` counts the ``trials`` that also select it,
    and ``worst_rank`` is its worst rank in those. Documents without a period stay in all trials.

    The text is scanned once: a trial's counts are the overall counts minus the period's. Trials
    first run on the top terms only. This gives a lower bound on the cutoff score, which is used
    to prune the many terms that are too rare to reach it.
    """
    base_counts = checkpoint(compute_base_counts(corpus, rule, ["period", "category"]))
    term_counts = base_counts.filter("term IS NOT NULL")
    sizes = materialize_lookup_table(
        _compute_sizes_by_period(base_counts.filter("term IS NULL"))
    )
    pair_counts = term_counts.groupBy("category", "term").agg(F.sum("docs").alias("a"))
    pairs = checkpoint(with_term_totals(pair_counts))
    top_pairs = checkpoint(top_terms(score(pairs.join(sizes, "category")), 2 * k))

    def run_trials(terms: DataFrame) -> DataFrame:
        filtered_counts = term_counts.join(
            materialize_lookup_table(terms.select("term").distinct()), "term", "semi"
        )
        return top_terms(
            score(_compute_trial_counts(filtered_counts, sizes)),
            k,
            ["left_out", "category"],
        )

    thresholds = _compute_pruning_thresholds(
        run_trials(top_pairs).filter(col("rank") == k)
    )
    candidates = pairs.join(
        materialize_lookup_table(thresholds), "category", "left"
    ).filter("least_a IS NULL OR a >= least_a OR nt >= least_nt")
    trial_summary = (
        run_trials(candidates.filter("category IS NOT NULL"))
        .groupBy("category", "term")
        .agg(count("*").alias("kept"), F.max("rank").alias("worst_rank"))
    )
    selection = top_pairs.filter(col("rank") <= k).join(
        trial_summary, ["category", "term"], "left"
    )
    return selection.selectExpr(
        "category", "term", "rank", "trials", "zeroifnull(kept) AS kept", "worst_rank"
    )


def _compute_pruning_thresholds(cutoffs: DataFrame) -> DataFrame:
    """Compute, per category, the minimum counts needed to reach any trial's cutoff score.

    Only categories with a full top-k list in every trial are included. An overrepresented term
    scores highest if no other category has it, so ``a`` bounds its score. An underrepresented
    term scores highest if the category lacks it, so ``nt`` bounds its score.
    """
    return (
        cutoffs.groupBy("category", "trials")
        .agg(
            expr(
                "floor(min(chi2 * nc * n / (double(n) * (n - nc) + chi2 * nc))) AS least_a"
            ),
            expr(
                "floor(min(chi2 * n / (double(n) * nc / (n - nc) + chi2))) AS least_nt"
            ),
            count("*").alias("filled"),
        )
        .filter("filled = trials")
        .select("category", "least_a", "least_nt")
    )


def _compute_trial_counts(term_counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute ``a, nc, nt, n`` per ``left_out`` period for each pair that still occurs."""
    by_term = partition_by(term_counts, "term")
    pair_trials = (
        _aggregate_by_period(by_term, ["term", "category"], "a")
        .join(_aggregate_by_period(by_term, ["term"], "nt"), "term")
        .join(sizes, "category")
        .withColumn("left_out", explode(map_keys("n_parts")))
    )
    remaining_counts = [
        expr(
            f"{count_col} - zeroifnull(try_element_at({count_col}_parts, left_out))"
        ).alias(count_col)
        for count_col in ("a", "nc", "nt", "n")
    ]
    trials = evaluate_once(pair_trials, remaining=struct(*remaining_counts))
    return trials.select(
        "category", "term", "trials", "left_out", "remaining.*"
    ).filter("a > 0")


def _compute_sizes_by_period(doc_counts: DataFrame) -> DataFrame:
    corpus_totals = _aggregate_by_period(doc_counts, [], "n").selectExpr(
        "struct(*, bigint(size(n_parts)) AS trials)"
    )
    sizes = _aggregate_by_period(doc_counts, ["category"], "nc")
    return sizes.withColumn("whole", corpus_totals.scalar()).select(
        *sizes.columns, "whole.*"
    )


def _aggregate_by_period(
    counts: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Sum document counts per key into a total ``name`` and a per-period map ``<name>_parts``."""
    map_entry = when(col("period").isNotNull(), struct("period", "docs"))
    period_counts = counts.groupBy(*keys, "period").agg(F.sum("docs").alias("docs"))
    return period_counts.groupBy(*keys).agg(
        F.sum("docs").alias(name),
        map_from_entries(collect_list(map_entry)).alias(f"{name}_parts"),
    )
