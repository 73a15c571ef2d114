"""Queries that apply the selected terms and measure relationships among terms and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, zeroifnull

from termsieve.jobs.modelling import run_feature_vectors
from termsieve.operators import categories, cooccurrence, dictionary
from termsieve.operators.centrality import centrality, build_adjacency_edges
from termsieve.plans.inputs import load_reviews_and_rule, load_reviews_and_selection
from termsieve.runtime import new_scratch_path


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews matching each category's terms, inside and outside the category."""
    return dictionary.dictionary_coverage(*load_reviews_and_selection(spark, data_dir))


def example_reviews_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews for each selected term within its category."""
    helpful_votes = zeroifnull(get("helpful", 0))
    inputs = load_reviews_and_selection(
        spark, data_dir, helpful_votes=helpful_votes, summary="summary"
    )
    return dictionary.select_example_documents(
        *inputs, merit="helpful_votes", k=3
    ).selectExpr(
        "category", "term", "place", "doc_id AS review_id", "helpful_votes", "summary"
    )


def dictionary_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as a sparse TF-IDF vector over the merged dictionary."""
    output_path = new_scratch_path(spark, "vectors")
    vectors = run_feature_vectors(*load_reviews_and_rule(spark, data_dir), output_path)
    return vectors.withColumnRenamed("doc_id", "review_id")


def covering_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 terms per category by greedy maximum coverage of its reviews."""
    return dictionary.select_covering_terms(
        *load_reviews_and_selection(spark, data_dir), k=10
    )


def selected_term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise co-occurrence of each category's selected terms to reveal redundancy."""
    return cooccurrence.compute_category_cooccurrence(
        *load_reviews_and_selection(spark, data_dir)
    )


def term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dictionary terms by co-occurrence.

    Two terms are linked if they share at least three reviews and at least 10% of their reviews.
    """
    inputs = load_reviews_and_selection(spark, data_dir)
    return cooccurrence.cluster_terms(*inputs, min_docs=3, min_percent=10)


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term centrality in each category's adjacency graph; needs no comparison group."""
    return centrality(build_adjacency_edges(*load_reviews_and_rule(spark, data_dir)))


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise category similarity by full vocabulary and by selected terms."""
    return categories.compute_category_similarity(
        *load_reviews_and_rule(spark, data_dir)
    )


def category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the categories onto the first two axes of a correspondence analysis."""
    return categories.compute_correspondence_coordinates(
        *load_reviews_and_rule(spark, data_dir)
    )
