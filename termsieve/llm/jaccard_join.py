"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from termsieve.llm.chosen_path import Recall, leaf_buckets
from termsieve.llm.execution import (
    prepare_for_udf,
    checkpoint_and_release_shuffles,
    unique_column_name,
    text_or_empty,
)
from termsieve.llm.jaccard_links import find_exact_links
from termsieve.llm.shingles import EMBEDDING_SCHEMA, minhash_embed
from termsieve.operators.components import connected_components
from termsieve.runtime import join_totals


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard similarity self-join.

    Documents are linked when their sets of ``shingle_words``-word shingles have a similarity of at
    least ``threshold``. ``recall`` is the minimum probability of finding a link exactly at the
    threshold. Buckets of up to ``leaf_size`` sets are compared by brute force; this size affects
    performance but not the recall guarantee.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError(
                "A shingle needs at least one word, and a leaf room for two sets."
            )


def link_documents(
    documents: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    ``n_links`` counts the other rows whose Jaccard similarity meets the threshold (inclusive),
    verified on the full shingle sets. A duplicate class is a connected component of these links,
    identified by its smallest ``doc_id``. Words are split on ASCII whitespace and lowercased.
    Identical sets are deduplicated first, so exact duplicates add no comparison cost.

    A text shorter than one shingle is treated as a single shingle. Null or empty texts have no
    links. Repeated rows count as duplicates of each other. Rows with a null or duplicate id are
    processed normally; a class with only null ids has a null ``class_id``. Other columns are
    ignored. Texts are never truncated, and empty input produces empty output.
    """
    doc_nodes, classes = _find_duplicate_classes(documents, join, id_col, text_col)
    return doc_nodes.join(classes, "node").select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each duplicate class of :func:`link_documents`.

    All columns are preserved. Rows with the same id and text are deduplicated, even if the text
    is empty.
    """
    key_col = unique_column_name(documents, "key")
    representatives = _find_duplicate_classes(documents, join, id_col, text_col)[
        1
    ].filter("key = leader")
    deduplicated = documents.withColumn(
        key_col, _row_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return deduplicated.join(
        representatives.select(col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def _row_key(id_col: str, text_col: str) -> Column:
    return xxhash64(id_col, text_or_empty(text_col))


def _min_id_key(key_col: str) -> Column:
    """Return the key of the row with the smallest id in each group, ordering null ids last."""
    return F.min(struct(isnull("doc_id"), "doc_id", key_col))[key_col]


def _find_duplicate_classes(
    documents: DataFrame, join: JaccardJoinConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and each node's link count, class and class representative."""

    @arrow_udf(EMBEDDING_SCHEMA)
    def embed_texts(column: pa.Array) -> pa.Array:
        return minhash_embed(column, join.shingle_words)

    texts = prepare_for_udf(documents).select(
        col(id_col).alias("doc_id"),
        _row_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    has_words = col("n_shingles") > 0
    embeddings = checkpoint_and_release_shuffles(
        texts.select("doc_id", "key", embed_texts("text").alias("set"))
        .select("doc_id", "key", "set.*")
        .withColumn("node", when(has_words, col("node")).otherwise(col("key")))
    )
    distinct_sets = checkpoint_and_release_shuffles(
        embeddings.groupBy("node", "n_shingles", "tokens", "sketch").agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            _min_id_key("key").alias("key"),
        )
    )
    recall = Recall(join.threshold, join.recall)
    links = find_exact_links(
        leaf_buckets(
            distinct_sets.filter(has_words), join.threshold, recall, join.leaf_size
        ),
        distinct_sets,
        texts.drop("doc_id"),
        join.shingle_words,
        join.threshold,
        recall.least_agreement,
        join.leaf_size,
    )
    edges = links.filter("node <> peer").selectExpr("node AS i", "peer AS j")
    n_links = when(has_words, col("copies") - 1 + zeroifnull("links")).otherwise(0)
    nodes = checkpoint_and_release_shuffles(
        distinct_sets.drop("tokens", "sketch")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumns({"n_links": n_links, "component": coalesce("component", "node")})
    )
    class_stats = nodes.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum(when(has_words, col("copies")).otherwise(1)).alias("class_size"),
        _min_id_key("key").alias("leader"),
    )
    members = nodes.select("node", "key", "n_links", "component")
    return embeddings.select("doc_id", "node"), checkpoint_and_release_shuffles(
        join_totals(members, class_stats, ["component"])
    )
