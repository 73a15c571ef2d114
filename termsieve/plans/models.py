"""Queries that fit models to the reviews. Predictive models train on reviews from before 2024."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from termsieve.jobs.modelling import run_classifier, run_clustering
from termsieve.models.naive_bayes import NaiveBayes
from termsieve.models.rating import RatingModel, whole_stars
from termsieve.models.topics import learn_topics
from termsieve.models.word_vectors import learn_word_vectors, expand_selection
from termsieve.operators.terms import as_corpus
from termsieve.plans.inputs import (
    load_reviews_and_rule,
    load_reviews_and_selection,
    load_term_rule,
)
from termsieve.runtime import new_scratch_path
from termsieve.sources.tables import load_table

START_OF_2024 = 1_704_067_200
TRIED_LIST_LENGTHS = (5, 25, 75, 200)


def naive_bayes_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each newer, undated or unlabelled review with naive Bayes."""
    corpus, rule = load_reviews_and_rule(spark, data_dir, written="unix_review_time")
    training, holdout = _split_by_time(corpus)
    model = NaiveBayes.train(training, rule, new_scratch_path(spark, "naive-bayes"))
    return model.predict(holdout).selectExpr(
        "doc_id AS review_id", "predicted", "log_score"
    )


def dictionary_size_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes accuracy by number of terms per category, to check if 75 is enough."""
    corpus, rule = load_reviews_and_rule(spark, data_dir, written="unix_review_time")
    training, holdout = _split_by_time(corpus)
    model = NaiveBayes.train(
        training, rule, new_scratch_path(spark, "tuning"), TRIED_LIST_LENGTHS
    )
    return model.accuracy(holdout, TRIED_LIST_LENGTHS)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tuned classifier's predicted category and confidence for each holdout review."""
    corpus, rule = load_reviews_and_rule(spark, data_dir, written="unix_review_time")
    predictions = run_classifier(
        *_split_by_time(corpus), rule, new_scratch_path(spark, "classifier")
    )
    return predictions.selectExpr(
        "doc_id AS review_id", "category", "predicted", "confidence"
    )


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each newer, undated or unrated review from its text."""
    corpus = as_corpus(
        load_table(spark, data_dir, "reviews"),
        whole_stars(col("overall")),
        "review_text",
        review_id="review_id",
        overall="overall",
        written="unix_review_time",
    )
    training, holdout = _split_by_time(corpus)
    model = RatingModel.train(
        training, load_term_rule(spark, data_dir), new_scratch_path(spark, "rating")
    )
    return model.predict(holdout).select("review_id", "overall", "predicted")


def review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reviews into 20 clusters by their dictionary terms, regardless of category."""
    output_path = new_scratch_path(spark, "clusters")
    clustered = run_clustering(
        *load_reviews_and_rule(spark, data_dir), output_path, clusters=20
    )
    return clustered.selectExpr(
        "doc_id AS review_id", "category", "cluster", "distance"
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top terms and each category's topic mixture, tagged by ``kind``."""
    topics = learn_topics(*load_reviews_and_rule(spark, data_dir))
    combined = topics.terms.withColumn("kind", lit("term")).unionByName(
        topics.mixes.withColumn("kind", lit("category")), allowMissingColumns=True
    )
    return combined.select("topic", "kind", "rank", "term", "category", "weight")


def similar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 unselected terms nearest to each category's selected terms by word vector."""
    corpus, selection, rule = load_reviews_and_selection(spark, data_dir)
    return expand_selection(selection, learn_word_vectors(corpus, rule), k=25)


def _split_by_time(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (labelled, ``written`` before 2024) and a holdout of the rest."""
    is_training = expr(f"category IS NOT NULL AND (written < {START_OF_2024}) IS TRUE")
    return corpus.filter(is_training).drop("written"), corpus.filter(~is_training).drop(
        "written"
    )
