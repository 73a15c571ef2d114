"""Word counts and the four document counts: corpus, category, term and pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from termsieve.functions.text import tokenize, words
from termsieve.operators.terms import TermRule, explode_terms
from termsieve.runtime import repartition_small_input

COUNT_KEY = ("kind", "category", "term")

# Maps each kind of count to its key columns and the value column name used in scoring.
_COUNT_KINDS = {
    "corpus": ((), "n"),
    "category": (("category",), "nc"),
    "term": (("term",), "nt"),
    "pair": (("category", "term"), "a"),
}


def explode_words(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``line`` into raw ``word`` rows, optionally keeping empty leading/trailing tokens."""
    tokens = tokenize("line") if keep_empty else words("line")
    return repartition_small_input(lines).select(explode(tokens).alias("word"))


def word_count(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, case-sensitively and without term filtering."""
    return (
        explode_words(lines, keep_empty)
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def count_documents(corpus: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count all documents as ``n``, including those with no terms."""
    return corpus.groupBy(*within).agg(count("*").alias("n"))


def count_documents_by_category(
    corpus: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Count documents per category as ``nc``, without reading the text column."""
    return corpus.groupBy(*by).agg(count("*").alias("nc"))


def compute_document_frequency(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Count the documents containing each term as ``nt``."""
    return explode_terms(corpus, rule).groupBy("term").agg(count("*").alias("nt"))


def count_documents_by_category_term(
    corpus: DataFrame, rule: TermRule, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Count the documents containing each term, per category, as ``a``."""
    return explode_terms(corpus, rule).groupBy(*by, "term").agg(count("*").alias("a"))


def compute_base_counts(
    corpus: DataFrame, rule: TermRule, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Count ``docs`` per category and term in one pass; null-term rows hold the category totals."""
    terms = explode_terms(corpus, rule, mark_documents=True)
    return terms.groupBy(*by, "term").agg(count("*").alias("docs"))


def roll_up_counts(base_counts: DataFrame) -> DataFrame:
    """Roll up :func:`compute_base_counts` into all four counts. The corpus row always exists."""
    stacked_counts = base_counts.selectExpr(
        """stack(2,
                 if(term IS NULL, 'category', 'pair'), category,
                 if(term IS NULL, 'corpus', 'term'), NULL) AS (kind, category)""",
        "term",
        "docs",
    )
    default_corpus_row = base_counts.sparkSession.range(1, numPartitions=1).selectExpr(
        "'corpus' AS kind", "0L AS docs"
    )
    return sum_counts(
        stacked_counts.unionByName(default_corpus_row, allowMissingColumns=True)
    )


def corpus_counts(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Compute all four counts in one scan, as ``kind``, ``category``, ``term`` and ``docs``."""
    return roll_up_counts(compute_base_counts(corpus, rule))


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum stacked counts into one row per kind and key."""
    return counts.groupBy(*COUNT_KEY).agg(F.sum("docs").alias("docs"))


def select_counts(
    counts: DataFrame, kind: str, within: Sequence[str] = ()
) -> DataFrame:
    """Select one kind of count, aliased for scoring as ``n``, ``nc``, ``nt`` or ``a``."""
    keys, alias = _COUNT_KINDS[kind]
    return counts.filter(col("kind") == kind).select(
        *within, *keys, col("docs").alias(alias)
    )


def get_corpus_totals(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` (null if missing) and a ``cat_counts`` map of the non-null categories."""
    kind, category = col("kind"), col("category")
    category_entry = when(
        (kind == "category") & category.isNotNull(), struct(category, "docs")
    )
    return (
        counts.filter(kind.isin("corpus", "category"))
        .groupBy(*within)
        .agg(
            F.max(when(kind == "corpus", col("docs"))).alias("n"),
            map_from_entries(sort_array(collect_list(category_entry))).alias(
                "cat_counts"
            ),
        )
    )


def explode_category_sizes(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Explode :func:`get_corpus_totals` into one row per ``category`` with ``nc`` and ``n``."""
    return totals.select(*within, explode("cat_counts").alias("category", "nc"), "n")
