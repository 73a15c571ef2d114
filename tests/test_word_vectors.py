"""Tests for word vector training: shuffle size and invariance to partitioning."""

import numpy as np

from termsieve.models.word_vectors import learn_word_vectors, nearest_terms
from termsieve.operators import shards
from tests.support import collect_sorted_rows, shuffling_at_most


def test_shuffle_size_scales_with_vocabulary_not_pair_count(
    spark, settings, wordy, rule
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    with shuffling_at_most(spark, 8_000_000):
        vectors = learn_word_vectors(wordy, rule).collect()
    assert len(vectors) == 1000


def test_similarities_are_unchanged_when_pairs_are_tiled(monkeypatch, wordy, rule):
    similarities = []
    for max_links in (1_000_000, 20_000):
        monkeypatch.setattr(shards, "_MOST_LINKS_PER_SHARD", max_links)
        rows = collect_sorted_rows(
            learn_word_vectors(wordy, rule, dimensions=8, passes=2)
        )
        vectors = np.array([vector for _, vector in rows])
        similarities.append(vectors @ vectors.T)
    np.testing.assert_allclose(*similarities, rtol=0, atol=1e-5)


def test_nearest_terms_breaks_ties_alphabetically(spark):
    duplicate_vector, *query_vectors = (
        np.random.default_rng(5).normal(size=(40, 48)).tolist()
    )
    schema = "term string, vector array<float>"
    queries = spark.createDataFrame(
        [(f"q{n}", vector) for n, vector in enumerate(query_vectors)], schema
    )
    candidates = spark.createDataFrame(
        [(f"t{n:03}", duplicate_vector) for n in range(149)], schema
    )
    assert (
        collect_sorted_rows(nearest_terms(queries, candidates, k=1), "neighbour")
        == [("t000",)] * 39
    )


def test_terms_without_cooccurrences_have_no_vectors(make_corpus, rule):
    assert learn_word_vectors(
        make_corpus([("x", None), ("x", "lonely")]), rule, passes=1
    ).isEmpty()
