"""Jobs that build feature vectors from a corpus, train models and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termsieve.models.classifier import (
    CategoryClassifier,
    confusion_matrix,
    precision_and_recall,
)
from termsieve.models.clusters import (
    cluster_documents,
    cluster_term_counts,
    describe_clusters,
    with_distances,
)
from termsieve.operators.dictionary import build_tfidf_vectors, build_indexed_dictionary
from termsieve.operators.selection import DEFAULT_TOP_K, select_terms
from termsieve.operators.terms import TermRule
from termsieve.sources.files import join_path
from termsieve.sources.stages import materialize


def run_feature_vectors(
    corpus: DataFrame, rule: TermRule, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write the indexed term ``dictionary`` and the documents' TF-IDF ``vectors``."""
    indexed_terms = build_indexed_dictionary(select_terms(corpus, rule, k))
    dictionary = materialize(indexed_terms, join_path(output, "dictionary"))
    return materialize(
        build_tfidf_vectors(corpus, dictionary, rule), join_path(output, "vectors")
    )


def run_classifier(
    train_df: DataFrame, test_df: DataFrame, rule: TermRule, output: str
) -> DataFrame:
    """Train and save a ``classifier``, then write its ``predictions`` for ``test_df``.

    Test documents with a category are also used for ``confusion`` and ``precision_recall``.
    """
    classifier = CategoryClassifier.train(
        train_df, rule, join_path(output, "classifier")
    )
    predictions = materialize(
        classifier.predict(test_df), join_path(output, "predictions")
    )
    confusion = materialize(
        confusion_matrix(predictions), join_path(output, "confusion")
    )
    materialize(precision_and_recall(confusion), join_path(output, "precision_recall"))
    return predictions


def run_clustering(
    corpus: DataFrame, rule: TermRule, output: str, clusters: int
) -> DataFrame:
    """Write cluster sizes and top terms to ``clusters`` and return each document's cluster."""
    dictionary = select_terms(corpus, rule).select("term")
    clustered = cluster_documents(corpus, dictionary, rule, clusters)
    term_counts = cluster_term_counts(clustered)
    materialize(
        describe_clusters(clustered, term_counts), join_path(output, "clusters")
    )
    return with_distances(clustered, term_counts)
