"""Queries on the stored stopword lists and their effect on the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators import stopword_analysis
from termsieve.operators.terms import TermRule
from termsieve.plans.inputs import (
    load_review_corpus,
    load_reviews_and_rule,
    stopword_path,
    load_term_rule,
)
from termsieve.sources.stopwords import read_stopword_entries


def load_stopword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stopword list's normalized entries, flagging those that can never match a term."""
    entries = read_stopword_entries(spark, stopword_path(data_dir))
    return stopword_analysis.profile_stopword_entries(entries, TermRule())


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed and the reviews affected by each stopword in each list."""
    entries = read_stopword_entries(spark, stopword_path(data_dir))
    return stopword_analysis.compute_stopword_impact(
        load_review_corpus(spark, data_dir), entries, TermRule()
    )


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 least discriminative terms that occur in at least 1% of the reviews."""
    corpus, rule = load_reviews_and_rule(spark, data_dir)
    return stopword_analysis.find_stopword_candidates(corpus, rule, k=50, min_percent=1)


def stopword_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected terms and their ranks under the default and extended stopword lists."""
    corpus, rule = load_reviews_and_rule(spark, data_dir)
    extended_stopwords = load_term_rule(spark, data_dir, "extended").stopwords
    return stopword_analysis.compare_stopword_lists(
        corpus, rule, extended_stopwords
    ).withColumnsRenamed({"old_rank": "default_rank", "new_rank": "extended_rank"})
