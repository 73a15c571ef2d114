"""Merge, validate and re-rank the counts saved by earlier runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, max_by, when, zeroifnull

from termsieve.operators.counts import COUNT_KEY, select_counts
from termsieve.operators.scoring import with_marginals, score, with_corpus_total
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.word_lists import WordList

DONE = "done"


def get_latest_per_key(
    records: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Deduplicate by run and ``keys``, keeping the value with the highest line number."""
    return records.groupBy("run_id", *keys).agg(
        max_by(value_column, "line_no").alias(value_column)
    )


def sum_across_runs(
    records: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Sum the latest value per key across runs, and count the ``runs`` that contain each key."""
    latest = get_latest_per_key(records, keys, value_column)
    return latest.groupBy(*keys).agg(
        F.sum(value_column).alias(value_column), count("*").alias("runs")
    )


def runs_without_total(parsed: DataFrame) -> DataFrame:
    """Return the runs with no valid corpus total, including those with only invalid lines."""
    is_corpus_total = col("reason").isNull() & col("kind").eqNullSafe("corpus")
    runs = parsed.groupBy("run_id").agg(bool_or(is_corpus_total).alias("has_total"))
    return runs.filter(~col("has_total")).select("run_id")


def get_run_statuses(parsed: DataFrame, bad_lines: DataFrame) -> DataFrame:
    """Return each run's ``status`` (malformed, no_total or done) and first ``bad_line_no``."""
    total_flags = parsed.selectExpr(
        "run_id", "reason IS NULL AND kind <=> 'corpus' AS is_total"
    )
    first_bad_line = F.min("line_no")
    status = when(first_bad_line.isNotNull(), "malformed").when(
        ~bool_or("is_total"), "no_total"
    )
    return (
        total_flags.unionByName(
            bad_lines.select("run_id", "line_no"), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(
            status.otherwise(DONE).alias("status"), first_bad_line.alias("bad_line_no")
        )
    )


def merge_counts(records: DataFrame, excluded_runs: DataFrame) -> DataFrame:
    """Sum the counts of separately counted corpora, skipping ``excluded_runs``."""
    return sum_across_runs(
        records.join(excluded_runs, "run_id", "anti"), COUNT_KEY, "docs"
    )


def check_counts(parsed: DataFrame) -> DataFrame:
    """Return the totals that are missing or do not reconcile with their detail counts.

    By ``rule``: the ``corpus`` size must equal the sum of the category sizes, a ``term`` count
    must equal the sum of the term's pair counts, and a ``category`` size must be at least its
    largest pair count. A run's invalid lines are collapsed into one row with a null ``kind``, so
    that the corpus rule also covers runs with no valid lines.
    """
    masked_columns = {
        name: when(isnull("reason"), col(name)) for name in (*COUNT_KEY, "docs")
    }
    rule_inputs = get_latest_per_key(
        parsed.withColumns(masked_columns), COUNT_KEY, "docs"
    ).selectExpr(
        "run_id",
        "kind",
        "docs",
        """stack(3,
                 'corpus', NULL, NULL, kind IS NULL OR kind IN ('corpus', 'category'),
                 'category', category, NULL, kind IN ('category', 'pair'),
                 'term', NULL, term, kind IN ('term', 'pair')
           ) AS (rule, category, term, applies)""",
    )
    is_total = col("kind") == col("rule")
    is_category_rule = col("rule") == "category"
    detail_count = when(~is_total, col("docs")).cast("decimal(28, 0)")
    derived_expr = when(is_category_rule, F.max(detail_count)).otherwise(
        zeroifnull(F.sum(detail_count))
    )
    stated = col("stated")
    derived = col("derived")
    return (
        rule_inputs.filter("applies")
        .groupBy("run_id", "rule", "category", "term")
        .agg(
            F.max(when(is_total, col("docs"))).alias("stated"),
            derived_expr.alias("derived"),
        )
        .filter(derived.isNotNull())
        .filter(
            stated.isNull()
            | (stated < derived)
            | (~is_category_rule & (stated > derived))
        )
        .withColumn("derived", derived.cast("decimal(38, 0)"))
    )


def rank_counts(
    counts: DataFrame,
    k: int = DEFAULT_TOP_K,
    stopwords: WordList | None = None,
    min_docs: int = 1,
) -> DataFrame:
    """Select the top terms from saved counts, without reading the text.

    Additional ``stopwords`` and pairs in fewer than ``min_docs`` documents are filtered out. This
    does not affect other pairs' scores, so the result matches a fresh run with these settings.
    """
    sizes = with_corpus_total(
        select_counts(counts, "category"), select_counts(counts, "corpus")
    )
    pairs = with_marginals(select_counts(counts, "pair"), sizes).filter(
        col("a") >= min_docs
    )
    return top_terms(score(stopwords.exclude(pairs) if stopwords else pairs), k)
