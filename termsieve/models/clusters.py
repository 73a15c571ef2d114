"""Cluster documents by the dictionary terms they contain."""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, lit, sqrt

from termsieve.models.features import Vectorizer
from termsieve.operators.report import build_ranked_lists
from termsieve.operators.scoring import compute_label_sizes, with_marginals, score
from termsieve.operators.selection import top_terms
from termsieve.operators.terms import TermRule
from termsieve.runtime import (
    checkpoint,
    join_totals,
    materialize_lookup_table,
    partition_by,
)

_FIRST_ITERATIONS = 25
_ROUNDING = 1e-12


def cluster_documents(
    corpus: DataFrame,
    dictionary: DataFrame,
    rule: TermRule,
    clusters: int,
    settled_share: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Replace ``text`` with its dictionary ``terms`` and a k-means ``cluster`` assignment.

    Documents are encoded as L2-normalized binary term vectors; those with no dictionary terms are
    dropped. The model is refit with a growing iteration limit until the fraction of documents
    assigned to their nearest centroid reaches ``settled_share``.
    """
    vectorizer = Vectorizer(dictionary, rule)
    # Initial centroids are sampled by row position, so partition and sort by id for determinism.
    doc_terms = partition_by(
        vectorizer.terms(corpus).filter("size(terms) > 0"), "doc_id"
    )
    normalizer = Normalizer(inputCol="features", outputCol="unit")
    vectors = normalizer.transform(
        vectorizer.encode(doc_terms.sortWithinPartitions("doc_id"))
    )
    vectors = checkpoint(vectors.drop("features"))
    if vectors.isEmpty():
        return vectors.drop("unit").withColumn("cluster", lit(0))
    k_means = KMeans(
        k=clusters, tol=0.0, seed=seed, featuresCol="unit", predictionCol="cluster"
    )
    for attempt in count():
        model = k_means.setMaxIter(_FIRST_ITERATIONS * 4**attempt).fit(vectors)
        clustered_docs = checkpoint(model.transform(vectors).drop("unit"))
        distances = with_distances(clustered_docs, cluster_term_counts(clustered_docs))
        if (
            distances.agg(avg(col("is_settled").cast("int"))).first()[0]
            >= settled_share
        ):
            return clustered_docs


def cluster_term_counts(clustered_docs: DataFrame) -> DataFrame:
    """Compute the document count ``a`` and centroid weight ``mean`` per cluster and term."""
    exploded_terms = clustered_docs.selectExpr(
        "cluster", "explode(terms) AS term", "size(terms) AS held"
    )
    term_totals = exploded_terms.groupBy("cluster", "term").agg(
        F.count("*").alias("a"), F.sum(1 / sqrt("held")).alias("weight")
    )
    term_stats = join_totals(
        term_totals, clustered_docs.groupBy("cluster").count(), ["cluster"]
    )
    return materialize_lookup_table(
        term_stats.selectExpr("cluster", "term", "a", "weight / count AS mean")
    )


def with_distances(clustered_docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Replace ``terms`` with each document's Euclidean ``distance`` to its cluster centroid.

    Also adds ``is_settled``, which is true if no other centroid is closer.
    """
    passthrough_cols = [name for name in clustered_docs.columns if name != "terms"]
    squared_norms = dict(
        term_counts.groupBy("cluster").agg(F.sum(F.pow("mean", 2))).collect()
    ) or {0: 0}
    weight_exprs = [
        F.sum(expr(f"if(cluster = {cluster}, mean, 0)")) for cluster in squared_norms
    ]
    centroid_weights = materialize_lookup_table(
        term_counts.groupBy("term").agg(array(*weight_exprs).alias("means"))
    )
    squared_distances_sql = ", ".join(
        f"{cluster}, 1 - 2 * sum(means[{i}]) / sqrt(count(*)) + {squared_norm!r}D"
        for i, (cluster, squared_norm) in enumerate(squared_norms.items())
    )
    return (
        clustered_docs.select(*passthrough_cols, explode("terms").alias("term"))
        .join(centroid_weights, "term")
        .groupBy(*passthrough_cols)
        .agg(expr(f"map({squared_distances_sql}) AS squares"))
        .selectExpr(
            *passthrough_cols,
            "sqrt(greatest(squares[cluster], 0)) AS distance",
            f"squares[cluster] <= array_min(map_values(squares)) + {_ROUNDING} AS is_settled",
        )
    )


def describe_clusters(
    clustered_docs: DataFrame, term_counts: DataFrame, k: int = 10
) -> DataFrame:
    """Return each cluster's size (``docs``) and ``k`` most overrepresented terms (``entries``)."""
    cluster_sizes = checkpoint(compute_label_sizes(clustered_docs, "cluster"))
    scores = score(with_marginals(term_counts, cluster_sizes, "cluster")).filter(
        "excess > 0"
    )
    ranking = top_terms(scores.withColumnRenamed("cluster", "category"), k)
    ranked_lists = build_ranked_lists(ranking).withColumnRenamed("category", "cluster")
    return cluster_sizes.join(ranked_lists, "cluster", "left").selectExpr(
        "cluster", "nc AS docs", "entries"
    )
