"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators import sketches
from termsieve.operators.scoring import score, compute_term_marginals
from termsieve.operators.terms import explode_terms
from termsieve.plans.inputs import load_reviews_and_rule
from termsieve.runtime import new_scratch_path
from termsieve.sources.reviews import read_reviews
from termsieve.sources.stages import materialize
from termsieve.sources.tables import load_table, table_path


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per category and overall from saved, mergeable sketches."""
    vocabulary_sketches = sketches.build_vocabulary_sketches(
        *load_reviews_and_rule(spark, data_dir)
    )
    return sketches.estimate_vocabulary_sizes(
        materialize(vocabulary_sketches, new_scratch_path(spark, "vocabulary"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in ``text_lines`` at a 0.1% threshold, without a count for every word."""
    return sketches.find_frequent_words(
        load_table(spark, data_dir, "text_lines"), one_in=1_000
    )


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed term's document frequency in the stored reviews via a count-min sketch."""
    corpus, rule = load_reviews_and_rule(spark, data_dir)
    sketch_path = new_scratch_path(spark, "frequencies")
    sketch = materialize(sketches.build_count_min_sketch(corpus, rule), sketch_path)
    feed = read_reviews(
        spark, table_path(data_dir, "review_feed"), ["review_text"], strict=False
    )
    return sketches.estimate_frequencies(explode_terms(feed.toDF("text"), rule), sketch)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's p50, p90 and p99 scores to help choose a score threshold."""
    scores = score(compute_term_marginals(*load_reviews_and_rule(spark, data_dir)))
    return sketches.estimate_score_quantiles(scores, [50, 90, 99])
