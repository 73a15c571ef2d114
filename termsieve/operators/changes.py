"""Review upserts: version resolution and incremental count updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from termsieve.operators.terms import TermRule, as_corpus, explode_terms
from termsieve.sources.quarantine import add_rejection_check
from termsieve.sources.review_versions import (
    CONTENT_COLUMNS,
    REVIEW_KEY_COLUMNS,
    version_sort_key,
)
from termsieve.sources.reviews import parse_reviews

NO_KEY = "no_key"


def parse_changes(lines: DataFrame) -> DataFrame:
    """Parse numbered change feed lines, rejecting records missing a reviewer or product ID."""
    has_no_key = col("reviewer_id").isNull() | col("product_id").isNull()
    return add_rejection_check(
        parse_reviews(lines, REVIEW_KEY_COLUMNS + CONTENT_COLUMNS),
        when(has_no_key, NO_KEY),
    )


def get_stored_versions(reviews: DataFrame) -> DataFrame:
    """Convert stored reviews with non-null keys to versions that precede any incoming change."""
    return reviews.dropna(subset=REVIEW_KEY_COLUMNS).selectExpr(
        *REVIEW_KEY_COLUMNS,
        "CAST(NULL AS TIMESTAMP) AS delivered_at",
        "review_id AS sequence",
        *CONTENT_COLUMNS,
        "true AS was_stored",
    )


def get_incoming_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to versions, sequenced by delivery time and then by line ID."""
    return changes.selectExpr(
        *REVIEW_KEY_COLUMNS,
        "delivered_at",
        "line_id AS sequence",
        *CONTENT_COLUMNS,
        "false AS was_stored",
    )


def filter_newer_versions(versions: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the ``versions`` whose review has no equal or newer version in ``applied``."""
    applied_versions = applied.select(
        *REVIEW_KEY_COLUMNS, version_sort_key().alias("applied")
    )
    joined = versions.join(applied_versions, REVIEW_KEY_COLUMNS, "left")
    return joined.filter(
        col("applied").isNull() | (version_sort_key() > col("applied"))
    ).drop("applied")


def with_upsert_outcome(versions: DataFrame) -> DataFrame:
    """Add an ``outcome`` column marking each review as ``kept``, ``updated`` or ``inserted``."""
    change_type = when(col("was_stored"), "updated").otherwise("inserted")
    outcome = when(col("delivered_at").isNull(), "kept").otherwise(change_type)
    return versions.withColumn("outcome", outcome)


def count_changes(added: DataFrame, removed: DataFrame, rule: TermRule) -> DataFrame:
    """Compute the signed ``docs`` delta for each base count from added and removed reviews."""
    added_docs, removed_docs = (
        as_corpus(reviews, "category", "review_text", docs=lit(sign))
        for reviews, sign in ((added, 1), (removed, -1))
    )
    return sum_pair_counts(
        explode_terms(added_docs.unionByName(removed_docs), rule, mark_documents=True)
    )


def sum_pair_counts(counts: DataFrame) -> DataFrame:
    """Sum signed ``docs`` per category and term, dropping pairs that net to zero."""
    return (
        counts.groupBy("category", "term")
        .agg(F.sum("docs").alias("docs"))
        .filter("docs <> 0")
    )
