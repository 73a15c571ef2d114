"""Operators on parsed lines of delivered review files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, struct, when

from termsieve.operators.counts import compute_base_counts
from termsieve.operators.terms import TermRule
from termsieve.runtime import checkpoint
from termsieve.sources.quarantine import (
    BLANK,
    add_rejection_check,
    is_rejected,
    quarantine_columns,
)
from termsieve.sources.reviews import BAD_JSON, NO_TEXT


def aggregate_feed_counts(
    parsed: DataFrame, rule: TermRule, group_keys: Sequence[str] = ("category",)
) -> tuple[DataFrame, DataFrame]:
    """Return the base counts of valid reviews and the rejected lines, computed in a single pass.

    Each distinct rejected line forms its own aggregation group, which also counts its ``copies``.
    Only counts are checkpointed, so the input is neither persisted nor parsed twice.
    """
    is_valid = col("reason").isNull()
    corpus = parsed.filter(is_valid | is_rejected()).select(
        *group_keys,
        when(is_valid, col("review_text")).alias("text"),
        when(~is_valid, struct(*quarantine_columns(parsed))).alias("rejected"),
    )
    counts = checkpoint(compute_base_counts(corpus, rule, [*group_keys, "rejected"]))
    rejected = counts.filter("rejected IS NOT NULL").selectExpr(
        "rejected.*", "docs AS copies"
    )
    return counts.filter("rejected IS NULL").drop("rejected"), rejected.hint(
        "rebalance"
    )


def file_faults(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by status; a file is ``loadable`` if a strict run would accept it."""
    category_status = when(col("category").isNull(), "no_category").otherwise("good")
    line_status = coalesce("reason", category_status)
    statuses = (BLANK, BAD_JSON, NO_TEXT, "no_category", "good")
    file_stats = parsed.groupBy("file_id").agg(
        count("*").alias("total_lines"),
        *[count_if(line_status == status).alias(status) for status in statuses],
        F.min(when(is_rejected(), col("line_id"))).alias("first_bad_line_id"),
    )
    return file_stats.withColumn("loadable", col("first_bad_line_id").isNull())


def reject_invalid_event_times(parsed: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Reject reviews that are ``undated``, dated in the ``future`` or delivered too ``late``.

    Each event time is validated against the review's own delivery time rather than a watermark,
    so the result does not depend on batch boundaries.
    """
    delay = expr(
        "CAST(unix_micros(delivered_at) AS DECIMAL(19)) * 0.000001 - unix_review_time"
    )
    reason = (
        when(col("unix_review_time").isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > max_delay_seconds, "late")
    )
    return add_rejection_check(parsed, reason)
