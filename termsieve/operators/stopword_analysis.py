"""Stopword list analysis: entry profiling, corpus impact and candidate discovery."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lower,
    sort_array,
    when,
    zeroifnull,
)

from termsieve.operators.counts import (
    count_documents_by_category,
    count_documents_by_category_term,
    count_documents,
)
from termsieve.operators.ordering import top_overall
from termsieve.operators.scoring import (
    score,
    compute_term_marginals,
    with_chi_squared,
    with_corpus_total,
    with_term_totals,
)
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.terms import TermRule, extract_dictionary_terms
from termsieve.operators.word_lists import WordList
from termsieve.runtime import join_totals


def profile_stopword_entries(entries: DataFrame, rule: TermRule) -> DataFrame:
    """Count the ``copies`` of each entry per list and flag whether it ``can_match`` a term."""
    entry = col("entry")
    is_word = entry.rlike(rf"\A[{rule.characters}]{{{rule.min_length},}}+\z")
    return entries.groupBy("list_name", "entry").agg(
        count("*").alias("copies"),
        (is_word & (entry == lower(entry))).alias("can_match"),
    )


def compute_stopword_impact(
    corpus: DataFrame, entries: DataFrame, rule: TermRule
) -> DataFrame:
    """Count the word ``occurrences`` each entry would remove and the ``docs`` it would affect."""
    stopwords = WordList(entries.select(col("entry").alias("term")))
    matches = extract_dictionary_terms(
        corpus.select("text"), rule, stopwords, repeats=True
    )
    occurrences = matches.select(sort_array("terms").alias("terms")).select(
        inline(arrays_zip("terms", array_prepend("terms", "").alias("previous")))
    )
    removal_counts = occurrences.groupBy(col("terms").alias("entry")).agg(
        count("*").alias("occurrences"),
        count_if(col("terms") != col("previous")).alias("docs"),
    )
    impact = (
        entries.distinct()
        .join(removal_counts, "entry", "left")
        .fillna(0, ["occurrences", "docs"])
    )
    return impact.select("list_name", "entry", "occurrences", "docs")


def find_stopword_candidates(
    corpus: DataFrame, rule: TermRule, k: int, min_percent: int
) -> DataFrame:
    """Return the ``k`` frequent terms with the lowest maximum score across categories.

    A term is frequent if it occurs in at least ``min_percent`` percent of the documents.
    """
    pairs = with_term_totals(count_documents_by_category_term(corpus, rule))
    frequent_pairs = with_corpus_total(pairs, count_documents(corpus)).filter(
        100 * col("nt") >= min_percent * col("n")
    )
    scores = with_chi_squared(
        join_totals(
            frequent_pairs, count_documents_by_category(corpus), ["category"], "left"
        )
    )
    max_scores = scores.groupBy("term", col("nt").alias("docs")).agg(
        zeroifnull(F.max("chi2")).alias("max_chi2")
    )
    return top_overall(max_scores, ["max_chi2", "term"], k).select(
        "rank", "term", "docs", "max_chi2"
    )


def compare_stopword_lists(
    corpus: DataFrame, rule: TermRule, new_stopwords: WordList, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare each category's selection under the rule's stopwords and ``new_stopwords``.

    Returns ``old_rank``, ``new_rank`` and the ``movement`` between them. A pair's score does not
    depend on the list, so the corpus is scored once, without stopword filtering, and ranked twice.
    """
    scores = score(compute_term_marginals(corpus, replace(rule, stopwords=WordList())))
    flagged = new_stopwords.flag(rule.stopwords.flag(scores, "old_stop"), "new_stop")
    filtered_scores = flagged.selectExpr(
        "category",
        "term",
        "chi2",
        "stack(2, false, old_stop, true, new_stop) AS (is_new, stop)",
    ).filter("NOT stop")
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(old_rank == new_rank, "same")
        .otherwise("moved")
    )
    return (
        top_terms(filtered_scores, k, ["is_new", "category"])
        .groupBy("category", "term", "chi2")
        .agg(
            F.max(when(~col("is_new"), col("rank"))).alias("old_rank"),
            F.max(when(col("is_new"), col("rank"))).alias("new_rank"),
        )
        .withColumn("movement", movement)
    )
