"""Vocabulary statistics: size, frequency distribution and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    percentile,
    size,
    when,
)

from termsieve.functions.text import distinct_terms
from termsieve.operators.counts import count_documents, word_count
from termsieve.operators.ordering import with_running_totals
from termsieve.operators.scoring import with_corpus_total
from termsieve.operators.terms import TermRule, explode_terms, term_sequences
from termsieve.runtime import checkpoint


def summarise_categories(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Return each category's document count ``nc``, along with the corpus total ``n``.

    ``empty_docs`` counts the category's documents that have no terms.
    """
    category_sizes = (
        term_sequences(corpus, rule)
        .groupBy("category")
        .agg(count("*").alias("nc"), count_if(size("terms") == 0).alias("empty_docs"))
    )
    return with_corpus_total(category_sizes, count_documents(corpus))


def profile_vocabulary(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Profile each category's vocabulary size, rare and exclusive terms, and terms per document.

    A single pass counts documents per term and, using a null marker term, per number of distinct
    terms. That histogram gives the exact median number of distinct terms per document.
    """
    documents = term_sequences(corpus, rule).select(
        "category", size("terms").alias("uses"), distinct_terms("terms").alias("terms")
    )
    is_marker = col("term").isNull()
    counts = checkpoint(
        documents.withColumn("width", size("terms"))
        .select(
            "*", explode(array_append("terms", lit(None).cast("string"))).alias("term")
        )
        .groupBy("category", "term", when(is_marker, col("width")).alias("width"))
        .agg(count("*").alias("docs"), F.sum("uses").alias("uses"))
    )
    doc_stats = (
        counts.filter(is_marker)
        .groupBy("category")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("uses").alias("occurrences"),
            percentile("width", 0.5, col("docs")).alias("median_terms"),
        )
    )
    term_stats = (
        counts.filter(~is_marker)
        .withColumn("categories", count("*").over(Window.partitionBy("term")))
        .groupBy(col("category").alias("owner"))
        .agg(
            count("*").alias("vocabulary"),
            count_if(col("docs") == 1).alias("rare_terms"),
            count_if(col("categories") == 1).alias("exclusive_terms"),
        )
    )
    count_cols = ["vocabulary", "rare_terms", "exclusive_terms"]
    joined = doc_stats.join(
        term_stats, col("category").eqNullSafe(col("owner")), "left"
    )
    return joined.fillna(0, count_cols).select(
        "category", "docs", "occurrences", *count_cols, "median_terms"
    )


def compute_vocabulary_growth(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Count new terms and cumulative documents, terms and pairs per calendar ``period``.

    A term or category-term pair is counted in the period it first occurs. Running totals are
    computed after aggregating to one row per period.
    """
    dated_docs = corpus.filter("period IS NOT NULL")
    first_period = F.min("period").alias("period")
    pairs = (
        explode_terms(dated_docs, rule).groupBy("category", "term").agg(first_period)
    )
    first_seen = pairs.groupingSets(
        [["category", "term"], ["term"]], "category", "term"
    ).agg(first_period, grouping("category").alias("is_term"))
    events = first_seen.selectExpr(
        "period", "0 AS docs", "is_term AS terms", "1 - is_term AS pairs"
    ).unionByName(
        dated_docs.selectExpr("period", "1 AS docs", "0 AS terms", "0 AS pairs")
    )
    count_cols = ("docs", "terms", "pairs")
    period_counts = events.groupBy("period").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    cumulative_window = Window.orderBy("period")
    return period_counts.select(
        "period",
        "docs",
        col("terms").alias("new_terms"),
        *[
            F.sum(name).over(cumulative_window).alias(f"total_{name}")
            for name in count_cols
        ],
    )


def compute_word_rank_coverage(lines: DataFrame) -> DataFrame:
    """Rank words by descending frequency, with the cumulative text coverage at each ``rank``."""
    counts = checkpoint(word_count(lines, keep_empty=False))
    ranked = with_running_totals(
        counts, [desc("occurrences"), "word"], rank=lit(1), covered=col("occurrences")
    )
    coverage = col("covered") / counts.agg(F.sum("occurrences")).scalar()
    return ranked.select("word", "occurrences", "rank", coverage.alias("coverage"))
