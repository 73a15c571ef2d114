"""Incrementally update saved reviews and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termsieve.jobs.inputs import load_rule, quarantine_path
from termsieve.operators.changes import (
    count_changes,
    get_incoming_versions,
    filter_newer_versions,
    parse_changes,
    get_stored_versions,
    sum_pair_counts,
    with_upsert_outcome,
)
from termsieve.operators.counts import (
    corpus_counts,
    roll_up_counts,
    compute_base_counts,
)
from termsieve.operators.saved_counts import rank_counts
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.operators.terms import as_corpus
from termsieve.runtime import materialize_lookup_table
from termsieve.sources.files import join_path
from termsieve.sources.incremental import IncrementalTable, is_incremental
from termsieve.sources.lines import Paths, read_lines, with_line_ids
from termsieve.sources.quarantine import get_valid_records, rejected
from termsieve.sources.review_versions import REVIEW_KEY_COLUMNS, newest_versions
from termsieve.sources.reviews import open_reviews
from termsieve.sources.stages import load_stage, materialize
from termsieve.sources.stopwords import DEFAULT_LIST
from termsieve.sources.tables import read_table


def run_upsert(
    spark: SparkSession, reviews: str, changes: Paths, output: str
) -> DataFrame:
    """Upsert new and updated reviews into the ``current_reviews`` table and return it.

    The first run initializes the table from the stored ``reviews``. Each merge writes only the
    changes. Merges are idempotent and order-independent: the latest version of a review is kept.
    """
    table = IncrementalTable(
        spark, join_path(output, "current_reviews"), newest_versions
    )
    table.merge(
        0, newest_versions(get_stored_versions(read_table(spark, reviews, "reviews")))
    )
    table.merge(table.next_version(), _load_latest_changes(spark, changes, output))
    return with_upsert_outcome(table.read())


def run_refresh_counts(
    spark: SparkSession, reviews: str, changes: Paths, stopwords: str, output: str
) -> DataFrame:
    """Apply new and updated reviews to the ``pair_counts`` table, tokenizing only the changes.

    Returns the pairs whose count now differs from that of the stored reviews, with ``docs_before``
    and ``docs_after``. The table also stores the category sizes, so it can be re-ranked.
    """
    counts = apply_changes(spark, reviews, changes, stopwords, output)
    return _diff_counts(counts.read(0), counts.read()).filter("term IS NOT NULL")


def apply_changes(
    spark: SparkSession, reviews: str, changes: Paths, stopwords: str, output: str
) -> IncrementalTable:
    """Update the base counts in ``pair_counts``. Version 0 is computed from the stored reviews.

    ``applied_changes`` acts as a write-ahead log: changes are recorded before the counts are
    updated, so a repeated or restarted run never applies a change twice.
    """
    stored_df = read_table(spark, reviews, "reviews")
    rule = load_rule(spark, stopwords)
    counts = IncrementalTable(spark, join_path(output, "pair_counts"), sum_pair_counts)
    counts.merge(
        0, compute_base_counts(as_corpus(stored_df, "category", "review_text"), rule)
    )

    change_log = IncrementalTable(spark, join_path(output, "applied_changes"))
    latest_changes = _load_latest_changes(spark, changes, output)
    target_version = max(change_log.next_version(), 1)
    new_changes = (
        latest_changes
        if target_version == 1
        else filter_newer_versions(latest_changes, newest_versions(change_log.read()))
    )
    change_log.merge(
        target_version, new_changes.withColumn("version", lit(target_version))
    )

    for version in range(counts.next_version(), target_version + 1):
        added_df, removed_df = _get_batch_delta(version, change_log.read(), stored_df)
        counts.merge(version, count_changes(added_df, removed_df, rule))
    return counts


def run_save_counts(
    spark: SparkSession, reviews: str, stopwords: str, output: str, strict: bool = False
) -> DataFrame:
    """Save the reviews' four corpus counts to the ``saved_counts`` table for later re-ranking."""
    corpus = as_corpus(open_reviews(spark, reviews, strict), "category", "review_text")
    counts = corpus_counts(corpus, load_rule(spark, stopwords))
    return materialize(counts, join_path(output, "saved_counts"))


def run_rerank(
    spark: SparkSession,
    counts: str,
    stopwords: str,
    output: str,
    k: int = DEFAULT_TOP_K,
    min_docs: int = 1,
    list_name: str = DEFAULT_LIST,
) -> DataFrame:
    """Write a new ``ranking`` using only saved or refreshed counts, with additional stopwords."""
    extra_stopwords = load_rule(spark, stopwords, list_name).stopwords
    if is_incremental(spark, counts):
        counts_df = roll_up_counts(
            IncrementalTable(spark, counts, sum_pair_counts).read()
        )
    else:
        counts_df = load_stage(spark, counts)
    ranking = rank_counts(counts_df, k, extra_stopwords, min_docs)
    output_df = ranking.selectExpr("category", "rank", "term", "a AS docs", "chi2")
    return materialize(output_df, join_path(output, "ranking"))


def _load_latest_changes(spark: SparkSession, changes: Paths, output: str) -> DataFrame:
    parsed_df = parse_changes(with_line_ids(read_lines(spark, changes)))
    materialize(rejected(parsed_df), quarantine_path(output, "changes"))
    return newest_versions(get_incoming_versions(get_valid_records(parsed_df)))


def _get_batch_delta(
    version: int, change_log: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the reviews added by a logged batch and the reviews they replace.

    A change replaces the previous change to the same review or, if there is none, all stored rows
    for that review.
    """
    added_df = change_log.filter(col("version") == version)
    previous_df = newest_versions(change_log.filter(col("version") < version)).join(
        added_df, REVIEW_KEY_COLUMNS, "semi"
    )
    first_change_keys = materialize_lookup_table(
        added_df.select(*REVIEW_KEY_COLUMNS).join(
            previous_df, REVIEW_KEY_COLUMNS, "anti"
        )
    )
    original_df = stored.join(first_change_keys, REVIEW_KEY_COLUMNS, "semi")
    return added_df, original_df.unionByName(previous_df, allowMissingColumns=True)


def _diff_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = before_df.selectExpr(
        "category", "term", "docs AS old", "0 AS new"
    ).unionByName(after_df.selectExpr("category", "term", "0 AS old", "docs AS new"))
    comparison_df = combined_df.groupBy("category", "term").agg(
        F.sum("old").alias("docs_before"), F.sum("new").alias("docs_after")
    )
    return comparison_df.filter("docs_before <> docs_after")
