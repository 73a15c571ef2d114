"""Split parsed lines into valid records and quarantined lines.

Parsers return one row per line. The ``reason`` column is null for valid lines and otherwise holds
the rejection reason. Blank lines contain no data, so they are dropped rather than quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from termsieve.sources.lines import ORIGIN_COLUMNS

BLANK = "blank"


def is_rejected() -> Column:
    """Return a predicate matching parsed lines that should be quarantined."""
    return col("reason").isNotNull() & (col("reason") != BLANK)


def quarantine_columns(parsed_df: DataFrame) -> list[str]:
    """Return the quarantine column names: source metadata, raw line and rejection reason."""
    return [
        *(name for name in ORIGIN_COLUMNS if name in parsed_df.columns),
        "line",
        "reason",
    ]


def fail_on_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Fail the job with the line's details as soon as a task encounters a rejected line."""
    details = to_json(struct(*quarantine_columns(parsed_df)))
    error = raise_error(concat(lit("Unusable line: "), details))
    return parsed_df.withColumn(
        "reason", when(is_rejected(), error).otherwise(col("reason"))
    )


def get_valid_records(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records. With ``strict``, a rejected line fails the job."""
    checked_df = fail_on_rejected_lines(parsed_df) if strict else parsed_df
    return checked_df.filter("reason IS NULL").drop("line", "reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, rebalanced to avoid writing one small file per input split."""
    return (
        parsed_df.filter(is_rejected())
        .select(*quarantine_columns(parsed_df))
        .hint("rebalance")
    )


def add_rejection_check(parsed_df: DataFrame, reason: Column) -> DataFrame:
    """Apply another check to lines that are still valid; ``reason`` is null if a line passes."""
    return parsed_df.withColumn("reason", coalesce("reason", reason))


def clear_valid_raw_lines(parsed_df: DataFrame) -> DataFrame:
    """Set the raw text of valid lines to null, which halves the cached size."""
    return parsed_df.withColumn("line", when(is_rejected(), col("line")))
