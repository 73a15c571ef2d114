"""Input loaders shared by most queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from termsieve.jobs.inputs import load_rule
from termsieve.operators.selection import select_terms
from termsieve.operators.terms import TermRule, as_corpus
from termsieve.runtime import materialize_lookup_table
from termsieve.sources.stopwords import DEFAULT_LIST
from termsieve.sources.tables import load_table, table_path


def stopword_path(data_dir: str) -> str:
    """Return the path to the table of stopword lists."""
    return table_path(data_dir, "stopword_lines")


def load_term_rule(
    spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST
) -> TermRule:
    """Load the term rule with the named stopword list."""
    return load_rule(spark, stopword_path(data_dir), list_name)


def load_review_corpus(
    spark: SparkSession, data_dir: str, **extra_cols: Column | str
) -> DataFrame:
    """Load the stored reviews as a corpus, including any ``extra_cols``."""
    reviews = load_table(spark, data_dir, "reviews")
    return as_corpus(
        reviews, "category", "review_text", doc_id="review_id", **extra_cols
    )


def load_reviews_and_rule(
    spark: SparkSession, data_dir: str, **extra_cols: Column | str
) -> tuple[DataFrame, TermRule]:
    """Load the review corpus and the term rule with the default stopwords."""
    return load_review_corpus(spark, data_dir, **extra_cols), load_term_rule(
        spark, data_dir
    )


def load_reviews_and_selection(
    spark: SparkSession, data_dir: str, **extra_cols: Column | str
) -> tuple[DataFrame, DataFrame, TermRule]:
    """Return the review corpus, its selected terms as a lookup table, and the term rule used."""
    corpus, rule = load_reviews_and_rule(spark, data_dir, **extra_cols)
    return corpus, materialize_lookup_table(select_terms(corpus, rule)), rule
