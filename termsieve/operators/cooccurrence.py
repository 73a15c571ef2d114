"""Document-level co-occurrence and clustering of selected terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from termsieve.operators.components import connected_components
from termsieve.operators.gram import compute_gram_matrix_from_rows
from termsieve.operators.ordering import with_position
from termsieve.operators.term_table import TermTable
from termsieve.operators.terms import TermRule
from termsieve.runtime import checkpoint, join_totals, materialize_lookup_table


def compute_category_cooccurrence(
    corpus: DataFrame, selection: DataFrame, rule: TermRule
) -> DataFrame:
    """Compute the shared document count and Jaccard ``overlap`` of term pairs in each category."""
    features = _index_terms(
        selection.select("category", "term", col("a").alias("docs"))
    )
    return _count_shared_documents(corpus, features, ["category", "term"], rule).select(
        "one.category",
        least("one.term", "two.term").alias("term_a"),
        greatest("one.term", "two.term").alias("term_b"),
        col("shared").alias("docs"),
        (col("shared") / col("either")).alias("overlap"),
    )


def cluster_terms(
    corpus: DataFrame,
    selection: DataFrame,
    rule: TermRule,
    min_docs: int,
    min_percent: int,
) -> DataFrame:
    """Cluster the selected terms into connected components of their co-occurrence graph.

    Two terms share an edge if they co-occur in at least ``min_docs`` documents and their Jaccard
    similarity is at least ``min_percent`` percent. Each cluster is named after its first term in
    sort order.
    """
    features = _index_terms(
        selection.select("term", col("nt").alias("docs")).distinct()
    )
    shared_docs = col("shared")
    edges = _count_shared_documents(corpus, features, ["term"], rule).filter(
        (shared_docs >= min_docs) & (100 * shared_docs >= min_percent * col("either"))
    )
    labels = connected_components(edges).withColumnRenamed("node", "feature")
    members = checkpoint(
        features.join(labels, "feature", "left").select(
            "term", coalesce("component", "feature").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("term").alias("group_term"), count("*").alias("group_size")
    )
    return join_totals(members, clusters, ["component"]).drop("component")


def _index_terms(terms: DataFrame) -> DataFrame:
    return materialize_lookup_table(
        with_position(terms, terms.columns, "feature", start=0)
    )


def _count_shared_documents(
    corpus: DataFrame, features: DataFrame, keys: Sequence[str], rule: TermRule
) -> DataFrame:
    """Count documents with both (``shared``) or ``either`` of the features ``one`` and ``two``."""
    term_features = collect_list(struct("feature", *keys)).alias("owners")
    matches = TermTable(features.groupBy("term").agg(term_features), rule).look_up(
        corpus
    )
    matched_features = flatten("entries.owners")
    if "category" in keys:
        matched_features = F.filter(
            matched_features, lambda x: x["category"] == col("category")
        )
    doc_features = matches.select(
        sort_array(matched_features["feature"]).alias("feature")
    )
    details = struct(*keys, "docs")
    return (
        compute_gram_matrix_from_rows(
            doc_features.withColumn("weight", array_repeat(lit(1.0), size("feature")))
        )
        .filter("i < j")
        .join(features.select(col("feature").alias("i"), details.alias("one")), "i")
        .join(features.select(col("feature").alias("j"), details.alias("two")), "j")
        .withColumn("either", expr("one.docs + two.docs - shared"))
    )
