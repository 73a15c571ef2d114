"""Top-k term selection per category and the dictionary of selected terms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, shiftrightunsigned, xxhash64

from termsieve.functions.text import WORD_CHARACTERS
from termsieve.operators.ordering import top_per_group, with_position
from termsieve.operators.scoring import score, compute_term_marginals
from termsieve.operators.terms import TermRule, as_corpus
from termsieve.operators.word_lists import WordList

DEFAULT_TOP_K = 75


def top_terms(
    scores: DataFrame,
    k: int = DEFAULT_TOP_K,
    group_cols: Sequence[str] = ("category",),
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows by ``chi2`` in each group, with their ``rank``.

    Ties are broken by term, or share a rank if ``keep_ties`` is set.
    """
    order_by = [desc("chi2")] if keep_ties else [desc("chi2"), "term"]
    return top_per_group(scores, group_cols, order_by, k, keep_ties=keep_ties)


def select_terms(
    corpus: DataFrame,
    rule: TermRule,
    k: int = DEFAULT_TOP_K,
    within: Sequence[str] = (),
    keep_ties: bool = False,
) -> DataFrame:
    """Return the *selection*: each category's top ``k`` terms with rank, score and counts."""
    scores = score(compute_term_marginals(corpus, rule, within=within))
    return top_terms(scores, k, [*within, "category"], keep_ties)


def distinctive_terms(
    df: DataFrame,
    category: Column | str,
    text: Column | str,
    stopwords: Iterable[str] | DataFrame = (),
    k: int = DEFAULT_TOP_K,
    *,
    characters: str = WORD_CHARACTERS,
    min_length: int = 2,
    keep_ties: bool = False,
) -> DataFrame:
    """Return each category's ``k`` most distinctive terms as ``category, rank, term, chi2``.

    Each row of ``df`` is a document. The score is Pearson's chi-squared statistic for category
    membership against term presence. It is unsigned, so an underrepresented term can rank highly.
    Documents without a category or without terms still count in the totals.
    """
    rule = TermRule(WordList(stopwords), characters, min_length)
    selection = select_terms(
        as_corpus(df, category, text), rule, k, keep_ties=keep_ties
    )
    return selection.select("category", "rank", "term", "chi2")


def merged_dictionary(selection: DataFrame) -> DataFrame:
    """Return each distinct term with its sorted ``position``, category count and highest score."""
    terms = selection.groupBy("term").agg(
        count("*").alias("categories"), F.max("chi2").alias("best_chi2")
    )
    indexed_terms = with_position(terms, ["term"], "position")
    return indexed_terms.select("term", "position", "categories", "best_chi2")


def is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that samples each document with probability ``fraction``.

    Sampling uses a hash of ``doc_id``, so it does not depend on partitioning or task retries.
    """
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11)
    return doc_hash < int(fraction * 2**53)
