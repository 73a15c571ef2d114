"""Tests for ML models: held-out accuracy, recovery of synthetic structure and edge cases."""

import random
from collections import Counter, defaultdict
from itertools import batched, islice, product
from string import ascii_lowercase

import numpy as np
import pytest

from termsieve.jobs.modelling import run_classifier, run_clustering
from termsieve.models import clusters
from termsieve.models.features import Vectorizer
from termsieve.models.rating import STARS, RatingModel
from termsieve.models.topics import learn_topics
from termsieve.models.word_vectors import (
    learn_word_vectors,
    nearest_terms,
    expand_selection,
)
from termsieve.operators import term_table
from termsieve.plans import models
from termsieve.plans.catalog import QUERIES
from termsieve.plans.inputs import load_reviews_and_selection
from termsieve.sources.stages import load_stage
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows

THEMES = {
    theme: [theme + letter for letter in "abcdefgh"]
    for theme in ("sea", "hill", "town")
}


@pytest.fixture
def themed(make_corpus):
    """Build synthetic documents, each sampled from one theme and labelled with that theme."""
    rng = random.Random(5)
    texts = [
        (theme, " ".join(rng.choices(THEMES[theme], k=8)))
        for theme in list(THEMES) * 60
    ]
    return make_corpus([*texts, ("sea", None), (None, "")])


def older(data_dir: str) -> list[dict]:
    reviews = brute_force.table(data_dir, "reviews")
    dated_reviews = [row for row in reviews if row["unix_review_time"] is not None]
    return [
        row for row in dated_reviews if row["unix_review_time"] < models.START_OF_2024
    ]


def assert_covers_all_others(predictions, training, data_dir):
    texts = {
        row["review_id"]: row["review_text"]
        for row in brute_force.table(data_dir, "reviews")
    }
    holdout_ids = texts.keys() - {row["review_id"] for row in training}
    assert sorted(row.review_id for row in predictions) == sorted(holdout_ids)
    text_prediction_pairs = {
        (texts[row.review_id], row.predicted) for row in predictions
    }
    assert len(text_prediction_pairs) == len(dict(text_prediction_pairs))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_classifier_beats_majority_class_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training = [row for row in older(data_dir) if row["category"] is not None]
    class_counts = Counter(row["category"] for row in training)
    predictions = models.category_classifier(spark, data_dir).collect()
    assert_covers_all_others(predictions, training, data_dir)
    assert all(
        row.predicted in class_counts and 0 <= row.confidence <= 1
        for row in predictions
    )
    if len(training) >= 2_000:
        labelled = [row for row in predictions if row.category is not None]
        baseline_errors = sum(
            row.category != class_counts.most_common(1)[0][0] for row in labelled
        )
        assert (
            sum(row.category != row.predicted for row in labelled)
            <= baseline_errors / 2
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_rating_model_beats_training_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training = [row for row in older(data_dir) if row["overall"] in STARS]
    predictions = models.rating_from_text(spark, data_dir).collect()
    assert_covers_all_others(predictions, training, data_dir)
    assert all(1 <= row.predicted <= 5 for row in predictions)
    if len(training) >= 2_000:
        ratings, predicted = np.array(
            [row[1:] for row in predictions if row.overall in STARS]
        ).T
        mean = np.mean([row["overall"] for row in training])
        assert np.linalg.norm(ratings - predicted) <= 0.9 * np.linalg.norm(
            ratings - mean
        )


def test_classifier_job_writes_evaluation_metrics(
    spark, tmp_path, themed, make_corpus, rule
):
    holdout_df = make_corpus(
        [("sea", "seaa"), ("sea", "hilla"), ("hill", "hillb"), (None, "towna")]
    )
    run_classifier(themed, holdout_df, rule, str(tmp_path))
    confusion_matrix = [("hill", "hill", 1), ("sea", "hill", 1), ("sea", "sea", 1)]
    assert (
        collect_sorted_rows(load_stage(spark, f"{tmp_path}/confusion"))
        == confusion_matrix
    )
    metrics = [("hill", 1, 0.5, 1.0), ("sea", 2, 1.0, 0.5)]
    assert (
        collect_sorted_rows(load_stage(spark, f"{tmp_path}/precision_recall"))
        == metrics
    )


@pytest.mark.parametrize(
    ("training", "category", "stars"), [([], None, 3.0), ([("4", "ok")], "4", 4.0)]
)
def test_models_handle_empty_or_single_row_training_set(
    tmp_path, make_corpus, rule, training, category, stars
):
    holdout_df = make_corpus([(None, "anything")])
    predictions = run_classifier(make_corpus(training), holdout_df, rule, str(tmp_path))
    assert collect_sorted_rows(predictions, "predicted") == [(category,)]
    model = RatingModel.train(make_corpus(training), rule, f"{tmp_path}/rating")
    assert collect_sorted_rows(model.predict(holdout_df), "predicted") == [(stars,)]


def test_dictionary_over_inline_limit_produces_same_vectors(spark, make_corpus, rule):
    dictionary = spark.createDataFrame(
        [("plot",), ("great",), ("plot",), ("bit",)], "term string"
    )
    expected = [[0, 1, 1], [0, 1, 1], [0, 1, 0], [1, 0, 0], [0, 0, 0], [0, 0, 0]]
    for limit in (1, 100):
        vectors = Vectorizer(dictionary, rule, inline_limit=limit).vectors(
            make_corpus()
        )
        assert [
            row.features.toArray().tolist() for row in sorted(vectors.collect())
        ] == expected


@pytest.mark.parametrize(
    "name",
    [
        "category_classifier",
        "rating_from_text",
        "review_clusters",
        "dictionary_feature_vectors",
        "dictionary_coverage",
    ],
)
def test_dictionary_join_matches_inline_lookup(spark, small_dir, monkeypatch, name):
    inline_rows = QUERIES[name](spark, small_dir).collect()
    monkeypatch.setattr(term_table, "fits_broadcast", lambda _: False)
    assert_rows_equal(QUERIES[name](spark, small_dir).collect(), inline_rows, rel=1e-7)


def test_clustering_iterates_until_convergence_threshold(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(clusters, "_FIRST_ITERATIONS", 1)
    corpus, selection, rule = load_reviews_and_selection(spark, medium_dir)
    converged_fractions = []
    for threshold in (0, 0.99):
        assignments = clusters.cluster_documents(
            corpus, selection, rule, 20, settled_share=threshold
        )
        distances = clusters.with_distances(
            assignments, clusters.cluster_term_counts(assignments)
        )
        converged_fractions.append(
            np.mean(collect_sorted_rows(distances, "is_settled"))
        )
    assert converged_fractions[0] < 0.99 <= converged_fractions[1]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_reviews_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    terms = sorted(brute_force.dictionary(brute_force.reviews(data_dir)))
    term_masks = {
        doc.doc_id: np.isin(terms, doc.terms) for doc in brute_force.reviews(data_dir)
    }
    ids, _, cluster_ids, distances = zip(
        *collect_sorted_rows(models.review_clusters(spark, data_dir))
    )
    assert list(ids) == sorted(
        doc_id for doc_id, vector in term_masks.items() if vector.any()
    )

    vectors = np.array(
        [term_masks[doc_id] / np.sqrt(term_masks[doc_id].sum()) for doc_id in ids]
    )
    unique_clusters, labels = np.unique(cluster_ids, return_inverse=True)
    centroids = [
        vectors[labels == cluster].mean(axis=0)
        for cluster in range(len(unique_clusters))
    ]
    centroid_distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assert len(unique_clusters) >= 10 and set(unique_clusters) <= set(range(20))
    assert distances == pytest.approx(
        centroid_distances[labels, np.arange(len(ids))], abs=1e-7
    )
    assert np.mean(np.array(distances) <= centroid_distances.min(axis=0) + 1e-7) >= 0.95
    assignments = {
        (vector.tobytes(), cluster) for vector, cluster in zip(vectors, cluster_ids)
    }
    assert len(assignments) == len(dict(assignments))


def test_cluster_summaries_list_terms_of_each_cluster(spark, tmp_path, themed, rule):
    run_clustering(themed, rule, str(tmp_path), clusters=3)
    summaries = load_stage(spark, f"{tmp_path}/clusters").collect()
    actual = [
        (row.docs, sorted(entry.term for entry in row.entries)) for row in summaries
    ]
    assert sorted(actual) == sorted((60, words) for words in THEMES.values())


def test_topics_recover_synthetic_themes(themed, rule):
    topics = learn_topics(themed, rule, topics=6, leading_terms=3)
    top_terms = defaultdict(set)
    topic_weights = defaultdict(dict)
    for row in topics.terms.collect():
        top_terms[row.topic].add(row.term)
    for row in topics.mixes.collect():
        topic_weights[row.category][row.topic] = row.weight
    assert topic_weights.keys() == THEMES.keys()
    for theme, weights in topic_weights.items():
        assert sum(weights.values()) == pytest.approx(1)
        assert (
            sum(
                weights[topic]
                for topic in weights
                if top_terms[topic] <= set(THEMES[theme])
            )
            > 0.9
        )


@pytest.fixture
def with_a_rare_theme(make_corpus):
    """Build a synthetic corpus: 4,200 words with a document frequency of 12, and 600 with 8."""
    rng, texts = random.Random(6), []
    for theme, vocab_size, doc_freq in (
        ("sea", 2100, 12),
        ("hill", 2100, 12),
        ("rare", 600, 8),
    ):
        words = [
            theme + "".join(suffix)
            for suffix in islice(product(ascii_lowercase, repeat=3), vocab_size)
        ]
        for _ in range(doc_freq):
            texts += [
                (theme, " ".join(batch))
                for batch in batched(rng.sample(words, vocab_size), 100)
            ]
    return make_corpus(texts)


def test_topics_recover_low_frequency_theme_in_large_vocabulary(
    with_a_rare_theme, rule
):
    topics = learn_topics(with_a_rare_theme, rule, topics=6)
    dominant_topics = topics.mixes.filter("category = 'rare' AND weight > 0.3").select(
        "topic"
    )
    top_terms = collect_sorted_rows(topics.terms.join(dominant_topics, "topic"), "term")
    assert top_terms and all(term.startswith("rare") for (term,) in top_terms)


def test_review_topics_have_mostly_distinct_top_terms(spark, medium_dir):
    term_counts = Counter(
        collect_sorted_rows(
            models.review_topics(spark, medium_dir).filter("kind = 'term'"), "term"
        )
    )
    assert len(term_counts) >= 170 and max(term_counts.values()) <= 4


def test_all_terms_with_context_get_vectors_and_rare_terms_expand_selection(
    spark, with_a_rare_theme, make_corpus, rule
):
    extra_docs = make_corpus(
        [("rare", "rareaaa once rareaab"), ("rare", "lonely"), (None, "odd pair")]
    )
    vectors = learn_word_vectors(with_a_rare_theme.union(extra_docs), rule)
    norms = {term: np.linalg.norm(vector) for term, vector in vectors.collect()}
    assert "lonely" not in norms and list(norms.values()) == pytest.approx([1] * 4803)
    selection = spark.createDataFrame(
        [("rare", "once", 1.0)], ["category", "term", "excess"]
    )
    expanded_rows = expand_selection(selection, vectors, k=5).collect()
    assert [(row.term[:4], row.closest_to) for row in expanded_rows] == [
        ("rare", "once")
    ] * 5


def test_word_vectors_expand_selection_with_terms_from_same_theme(spark, themed, rule):
    seed_terms = [
        (theme, word, 1.0) for theme, words in THEMES.items() for word in words[:2]
    ]
    selection = spark.createDataFrame(
        seed_terms, "category string, term string, excess double"
    )
    expanded_df = expand_selection(
        selection, learn_word_vectors(themed, rule), k=6, neighbours=7
    )
    expected = [(theme, word) for theme, words in THEMES.items() for word in words[2:]]
    assert collect_sorted_rows(expanded_df, "category", "term") == sorted(expected)


def test_nearest_terms_are_exact_across_query_blocks(spark):
    matrix = np.random.default_rng(2).normal(size=(90, 5))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    records = [(f"{index:02}", vector.tolist()) for index, vector in enumerate(matrix)]
    vectors = spark.createDataFrame(records, "term string, vector array<double>")
    nearest = nearest_terms(
        vectors.filter("term < '30'"), vectors, k=3, block_bytes=500
    )
    ranked = np.argsort(-matrix[:30] @ matrix.T, axis=1)
    expected = [
        (f"{i:02}", r, f"{ranked[i, r]:02}") for i in range(30) for r in (1, 2, 3)
    ]
    assert collect_sorted_rows(nearest, "term", "rank", "neighbour") == expected


def test_topics_and_similar_terms_handle_edge_case_reviews(spark, odd_dir):
    kind_counts = Counter(
        row.kind for row in models.review_topics(spark, odd_dir).collect()
    )
    categories_with_terms = {
        doc.category for doc in brute_force.reviews(odd_dir) if doc.terms
    }
    assert kind_counts == {"term": 20 * 10, "category": 20 * len(categories_with_terms)}
    selection = brute_force.selection(brute_force.reviews(odd_dir))
    suggestions = models.similar_terms(spark, odd_dir).collect()
    assert suggestions
    for row in suggestions:
        selected_terms = {score.term for score in selection[row.category]}
        assert row.term not in selected_terms and row.closest_to in selected_terms
