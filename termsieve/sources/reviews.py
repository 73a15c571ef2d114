"""Read and parse reviews delivered as JSON Lines."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    try_variant_get,
    when,
)

from termsieve.functions import json_values as js
from termsieve.functions.text import is_blank
from termsieve.runtime import evaluate_once, repartition_small_input
from termsieve.sources.incremental import IncrementalTable, is_incremental
from termsieve.sources.lines import Paths, InvalidInputError, is_parquet, read_lines
from termsieve.sources.quarantine import BLANK, get_valid_records, is_rejected
from termsieve.sources.review_versions import newest_versions

BAD_JSON = "bad_json"
NO_TEXT = "no_text"

# Maps each table column to its source JSON field and expected type.
REVIEW_FIELDS = {
    "reviewer_id": ("reviewerID", "string"),
    "product_id": ("asin", "string"),
    "reviewer_name": ("reviewerName", "string"),
    "helpful_votes": ("helpful", "first of two integers"),
    "total_votes": ("helpful", "second of two integers"),
    "review_text": ("reviewText", "string"),
    "overall": ("overall", "number"),
    "summary": ("summary", "string"),
    "unix_review_time": ("unixReviewTime", "integer"),
    "review_time": ("reviewTime", "string"),
    "category": ("category", "string"),
}


def parse_reviews(
    lines: DataFrame, columns: Sequence[str] = tuple(REVIEW_FIELDS)
) -> DataFrame:
    """Add ``review_text``, the other requested ``columns`` and a rejection ``reason`` to each line.

    A line is valid if it is exactly one standard JSON object with a string ``reviewText``. Any
    other missing or mistyped field becomes null without invalidating the record, and duplicate keys
    use the last value. The parsing schema includes only the requested fields, so the rest of the
    line is checked for syntax and discarded.
    """
    js.allow_duplicate_json_keys(lines.sparkSession)
    field_specs = {name: REVIEW_FIELDS[name] for name in (*columns, "review_text")}
    string_schema = ", ".join(
        f"{field} string"
        for field, field_type in field_specs.values()
        if field_type == "string"
    )
    records = _with_parsed_record(
        repartition_small_input(lines), dict(field_specs.values())
    )
    decoded_df = evaluate_once(
        records, strings=js.parse_json_if_non_ascii(col("line"), string_schema)
    )
    typed_df = evaluate_once(
        decoded_df,
        **{name: _extract_field(*spec) for name, spec in field_specs.items()},
    )
    reason = (
        when(isnotnull("review_text"), None)
        .when(isnotnull("record"), NO_TEXT)
        .when(is_blank("line"), BLANK)
        .otherwise(BAD_JSON)
    )
    return typed_df.select(*lines.columns, *field_specs, reason.alias("reason"))


def read_reviews(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str] = tuple(REVIEW_FIELDS),
    strict: bool = True,
) -> DataFrame:
    """Read JSON Lines reviews. Invalid lines fail the job if ``strict``, or else are skipped."""
    return get_valid_records(
        parse_reviews(read_lines(spark, paths), columns), strict
    ).select(*columns)


def open_reviews(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Load reviews from a table or JSON Lines, with at least ``category`` and ``review_text``.

    The table may be plain Parquet or a versioned table written by a load or upsert. Invalid lines
    fail the job if ``strict``; otherwise they are counted and skipped with a warning. Non-empty
    input with no valid reviews raises an error.
    """
    if is_incremental(spark, path):
        table = IncrementalTable(spark, path).read()
        table = newest_versions(table) if "was_stored" in table.columns else table
    elif is_parquet(spark, path):
        table = spark.read.parquet(path)
    else:
        table = read_lines(spark, path)
    if "review_text" in table.columns:
        return table
    if "line" not in table.columns:
        raise InvalidInputError(f"{path} is a table with neither review_text nor line.")
    parsed_df = parse_reviews(table, ["category"])
    if not strict:
        _warn_skipped_lines(parsed_df, path)
    return get_valid_records(parsed_df, strict).select("category", "review_text")


def _warn_skipped_lines(parsed_df: DataFrame, path: str) -> None:
    valid_count, rejected_count = parsed_df.agg(
        count("review_text"), count_if(is_rejected())
    ).first()
    if rejected_count and not valid_count:
        raise InvalidInputError(
            f"None of the {rejected_count} lines in {path} is a review."
        )
    if rejected_count:
        warnings.warn(
            f"Skipping {rejected_count} unusable lines in {path}.", stacklevel=3
        )


def _with_parsed_record(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add ``record``, a struct of ``fields`` as variants; null unless the line is one JSON object."""
    fields_ddl = ", ".join(f"{field} variant" for field in (*fields, "seal"))
    schema = f"items array<struct<{fields_ddl}>>, corrupt string"
    sentinel = js.seal(col("line"))
    sentinel_json = concat(lit('{"seal":'), sentinel, lit("}"))
    wrapped_json = concat(
        lit('{"items":['),
        concat_ws(",", sentinel_json, "line", sentinel_json),
        lit("]}"),
    )
    parsed_df = evaluate_once(
        lines, json=from_json(wrapped_json, schema, js.STANDARD_JSON)
    )

    leading_item, record, trailing_item = (get("json.items", i) for i in range(3))
    is_single_object = (
        isnull("json.corrupt")
        & (try_variant_get(leading_item["seal"], "$", "bigint") == sentinel)
        & (try_variant_get(trailing_item["seal"], "$", "bigint") == sentinel)
    )
    return evaluate_once(parsed_df, record=when(is_single_object, record))


def _extract_field(field: str, field_type: str) -> Column:
    value = col(f"record.{field}")
    if field_type == "string":
        return js.as_string(value, col(f"strings.{field}"))
    if field_type == "number":
        return js.as_number(value)
    if field_type == "integer":
        return js.as_integer(value)
    first, second = (js.as_integer(js.get_json_value(value, f"$[{i}]")) for i in (0, 1))
    is_pair = (
        first.isNotNull() & second.isNotNull() & js.has_at_most_two_elements(value)
    )
    return when(is_pair, first if field_type == "first of two integers" else second)
