"""Compute chi-squared scores from counts.

``within`` names the columns that split the data into independent corpora, such as years or runs,
and ``label`` names the column whose values are compared within each corpus. Keys are listed with
the highest-cardinality column first, because Spark sorts fastest when the first key has few ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.statistics import chi_squared
from termsieve.operators.batches import aggregate_in_batches
from termsieve.operators.counts import (
    count_documents_by_category,
    explode_category_sizes,
    count_documents_by_category_term,
    select_counts,
)
from termsieve.operators.terms import TermRule
from termsieve.runtime import join_totals


def with_term_totals(
    pairs: DataFrame, term_counts: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Join ``nt`` from ``term_counts``, dropping unmatched terms.

    Without ``term_counts`` the pairs must be complete and are summed per term instead. That takes
    a single shuffle, and each window partition has at most one row per category.
    """
    keys = ["term", *within]
    if term_counts is None:
        return pairs.withColumn("nt", F.sum("a").over(Window.partitionBy(*keys)))
    return pairs.join(term_counts, keys)


def with_category_totals(
    pairs: DataFrame,
    sizes: DataFrame,
    label: str = "category",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of ``sizes``, dropping pairs whose category is null or unknown."""
    return join_totals(pairs, sizes, [label, *within])


def with_corpus_total(
    df: DataFrame, corpus_totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``n`` from ``corpus_totals``, which has one row per corpus."""
    if within:
        return join_totals(df, corpus_totals, within)
    return df.withColumn("n", corpus_totals.select("n").scalar())


def compute_label_sizes(
    corpus: DataFrame, label: str = "category", within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``nc`` and ``n`` for each label. Unlabelled documents count towards ``n``.

    Both come from one scan of the labels. ``inline`` blocks predicate pushdown of later filters
    on the label, which would otherwise split that scan into two.
    """
    sizes = count_documents_by_category(corpus, [*within, label]).selectExpr(
        "inline(array(struct(*)))"
    )
    return with_corpus_total(
        sizes, sizes.groupBy(*within).agg(F.sum("nc").alias("n")), within
    )


def with_marginals(
    pairs: DataFrame,
    sizes: DataFrame,
    label: str = "category",
    within: Sequence[str] = (),
    high_cardinality: bool = False,
) -> DataFrame:
    """Add the marginal totals ``nt``, ``nc`` and ``n`` to the pair counts ``a``.

    Set ``high_cardinality`` if the number of labels grows with the corpus, as with products. Term
    totals are then aggregated and joined, so that a frequent term's pairs need not be processed
    in one task. That join comes last, so a downstream ranking cannot reuse the partitioning by
    label and leave a hot label in a single partition. Both are shuffle hash joins: each task holds
    only its partition of the totals and streams the pairs without sorting them.
    """
    if not high_cardinality:
        return with_category_totals(
            with_term_totals(pairs, within=within), sizes, label, within
        )
    keys = ["term", *within]
    sizes = sizes.hint("shuffle_hash")
    # Aggregating after the join reuses its shuffle of the pairs, so they are computed only once.
    # Use a left join because unlabelled pairs count towards ``nt``.
    all_pairs = join_totals(pairs, sizes, [label, *within], "left")
    term_counts = (
        all_pairs.groupBy(*keys).agg(F.sum("a").alias("nt")).hint("shuffle_hash")
    )
    return join_totals(
        with_category_totals(pairs, sizes, label, within), term_counts, keys
    )


def compute_term_marginals(
    corpus: DataFrame,
    rule: TermRule,
    label: str = "category",
    within: Sequence[str] = (),
    high_cardinality: bool = False,
) -> DataFrame:
    """Compute ``a``, ``nt``, ``nc`` and ``n`` for each (label, term) pair in the corpus."""
    group_keys = [*within, label]
    if high_cardinality:
        pairs = aggregate_in_batches(
            corpus,
            group_keys,
            lambda batch: count_documents_by_category_term(
                batch, rule, ["group_hash", *group_keys]
            ),
        )
    else:
        pairs = count_documents_by_category_term(corpus, rule, group_keys)
    return with_marginals(
        pairs,
        compute_label_sizes(corpus, label, within),
        label,
        within,
        high_cardinality,
    )


def get_saved_marginals(
    counts: DataFrame, totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join the saved marginals to the pair counts as is, dropping pairs with a missing marginal."""
    pairs = select_counts(counts, "pair", within)
    terms = select_counts(counts, "term", within)
    sizes = explode_category_sizes(totals, within)
    return with_category_totals(
        with_term_totals(pairs, terms, within), sizes, within=within
    )


def drop_degenerate(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose score is undefined because a contingency table row or column is empty."""
    return pairs.filter("nc <> 0 AND nt <> 0 AND nc <> n AND nt <> n")


def with_contingency_cells(pairs: DataFrame) -> DataFrame:
    """Add the contingency cells ``b`` (term only), ``c`` (category only) and ``d`` (neither)."""
    return pairs.selectExpr("*", "nt - a AS b", "nc - a AS c", "n - nt - nc + a AS d")


def with_chi_squared(pairs: DataFrame) -> DataFrame:
    """Add ``excess``, signed by the direction of association, and ``chi2``, null if degenerate."""
    chi2_exprs = chi_squared("a", "nc", "nt", "n")
    return pairs.selectExpr("*", *chi2_exprs).selectExpr(
        *pairs.columns, "excess", "chi2"
    )


def score(pairs: DataFrame) -> DataFrame:
    """Compute chi-squared for the non-degenerate pairs, keeping zero scores."""
    return with_chi_squared(drop_degenerate(pairs))
