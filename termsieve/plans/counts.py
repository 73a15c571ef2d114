"""Queries for tokenization, term counts and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termsieve.functions.calendar import utc_month
from termsieve.operators import counts, terms, vocabulary
from termsieve.plans.inputs import load_review_corpus, load_reviews_and_rule
from termsieve.sources.tables import load_table


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw tokens with their positions, for inspecting tokenization."""
    tokens = terms.explode_raw_tokens(load_review_corpus(spark, data_dir))
    return tokens.selectExpr("doc_id AS review_id", "position", "token")


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned text and the number of words removed by each filter."""
    cleaned = terms.clean_text(*load_reviews_and_rule(spark, data_dir))
    return cleaned.drop("category").withColumnRenamed("doc_id", "review_id")


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms of each review, from which all document counts are derived."""
    exploded = terms.explode_terms(*load_reviews_and_rule(spark, data_dir))
    return exploded.selectExpr("doc_id AS review_id", "term", "category")


def category_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all reviews and those with no terms per category, along with the corpus total."""
    return vocabulary.summarise_categories(
        *load_reviews_and_rule(spark, data_dir)
    ).selectExpr("category", "nc AS category_docs", "empty_docs", "n AS corpus_docs")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that contain each term."""
    frequencies = counts.compute_document_frequency(
        *load_reviews_and_rule(spark, data_dir)
    )
    return frequencies.withColumnRenamed("nt", "docs")


def category_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that contain each term, per category."""
    pair_counts = counts.count_documents_by_category_term(
        *load_reviews_and_rule(spark, data_dir)
    )
    return pair_counts.withColumnRenamed("a", "docs")


def review_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus, category, term and pair counts for the stored reviews in a single scan."""
    return counts.corpus_counts(*load_reviews_and_rule(spark, data_dir))


def vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each category: vocabulary size, rare and exclusive terms, median terms per review."""
    return vocabulary.profile_vocabulary(*load_reviews_and_rule(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth in reviews, distinct terms and distinct category-term pairs."""
    month = utc_month(col("unix_review_time"))
    growth = vocabulary.compute_vocabulary_growth(
        *load_reviews_and_rule(spark, data_dir, period=month)
    )
    return growth.selectExpr(
        "left(string(period), 7) AS review_month", "* EXCEPT (period)"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in ``text_lines``, including the empty token."""
    return counts.word_count(load_table(spark, data_dir, "text_lines"))


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in ``text_lines`` by frequency, with the cumulative coverage at each rank."""
    return vocabulary.compute_word_rank_coverage(
        load_table(spark, data_dir, "text_lines")
    )
