"""Key-value text format for exchanging data between stages: tab-separated JSON key and value.

======================  ==========================================
``COUNT_LAYOUT``        ``["_A_", "books", "plot"]<TAB>2``
``SCORE_LAYOUT``        ``["books", "plot"]<TAB>{"chi2": 6.0}``
``TOPLIST_LAYOUT``      ``"books"<TAB>[[6.0, "plot"], [3.0, "great"]]``
``WORD_COUNT_LAYOUT``   ``"plot"<TAB>12``
======================  ==========================================
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    length,
    lit,
    nvl,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from termsieve.functions import json_values as js
from termsieve.runtime import evaluate_once, repartition_small_input
from termsieve.sources.quarantine import BLANK, get_valid_records
from termsieve.sources.stages import get_overwrite_writer

MALFORMED = "malformed"

# The first element of the JSON key for each count type.
COUNT_TAGS = {"corpus": "_n_", "category": "_cat_", "term": "_w_", "pair": "_A_"}


class Layout(ABC):
    """Defines how a record type is serialized to and parsed from key-value text."""

    name: str
    columns: tuple[str, ...]

    @abstractmethod
    def decode(self, key_value_df: DataFrame) -> tuple[DataFrame, Column]:
        """Add ``columns`` from the JSON ``key`` and ``value``; also return a validity predicate."""

    @abstractmethod
    def encode(self) -> tuple[Column, Column]:
        """Return expressions that serialize a record's key and value as JSON."""


class _CountLayout(Layout):
    name = "count_lines"
    columns = ("kind", "category", "term", "docs")

    def decode(self, key_value_df: DataFrame) -> tuple[DataFrame, Column]:
        typed_df = evaluate_once(
            key_value_df, names=_parse_array_key(), docs=js.as_integer(col("value"))
        )
        tag, second, third = (get("names", i) for i in range(3))
        is_kind = {kind: tag == kind_tag for kind, kind_tag in COUNT_TAGS.items()}
        has_category = is_kind["category"] | is_kind["pair"]
        has_term = is_kind["term"] | is_kind["pair"]
        records = typed_df.withColumns(
            {
                "kind": coalesce(
                    *[when(condition, kind) for kind, condition in is_kind.items()]
                ),
                "category": when(has_category, second),
                "term": when(is_kind["term"], second).when(is_kind["pair"], third),
            }
        )
        return records, (
            col("kind").isNotNull()
            & (size("names") == 1 + has_category.cast("int") + has_term.cast("int"))
            & (has_term == col("term").isNotNull())
            & (col("docs") >= 0)
        )

    def encode(self) -> tuple[Column, Column]:
        kind = col("kind")
        key = _format_json_array(
            coalesce(
                *[when(kind == name, f'"{tag}"') for name, tag in COUNT_TAGS.items()]
            ),
            when(kind.isin("category", "pair"), js.to_json_literal("category")),
            when(kind.isin("term", "pair"), js.to_json_literal("term")),
        )
        return key, col("docs").cast("string")


class _ScoreLayout(Layout):
    name = "score_lines"
    columns = ("category", "term", "chi2")

    def decode(self, key_value_df: DataFrame) -> tuple[DataFrame, Column]:
        records = evaluate_once(
            key_value_df,
            names=_parse_array_key(),
            chi2=js.as_number(js.get_json_value(col("value"), "$.chi2")),
        ).withColumns({"category": get("names", 0), "term": get("names", 1)})
        return records, (
            (size("names") == 2)
            & col("category").isNotNull()
            & col("term").isNotNull()
            & js.is_finite(col("chi2"))
        )

    def encode(self) -> tuple[Column, Column]:
        value = concat(lit('{"chi2": '), col("chi2").cast("string"), lit("}"))
        return (
            _format_json_array(
                js.to_json_literal("category"), js.to_json_literal("term")
            ),
            value,
        )


class _ToplistLayout(Layout):
    name = "toplist_lines"
    columns = ("category", "entries")

    def decode(self, key_value_df: DataFrame) -> tuple[DataFrame, Column]:
        def parse_entry(pair: Column, decoded_pair: Column) -> Column:
            term = js.as_string(
                js.get_json_value(pair, "$[1]"), get(decoded_pair, 1)
            ).alias("term")
            chi2 = js.as_number(js.get_json_value(pair, "$[0]")).alias("chi2")
            return when(js.has_at_most_two_elements(pair), struct(term, chi2))

        decoded_pairs = js.parse_json_if_non_ascii(
            _value_text(), "array<array<string>>"
        )
        entries = zip_with(
            js.as_array(col("value")), nvl(decoded_pairs, array()), parse_entry
        )
        records = evaluate_once(
            key_value_df, category=_parse_string_key(), entries=entries
        )
        all_entries_valid = forall(
            "entries", lambda e: e["term"].isNotNull() & js.is_finite(e["chi2"])
        )
        return records, col("category").isNotNull() & all_entries_valid

    def encode(self) -> tuple[Column, Column]:
        pairs = transform(
            "entries",
            lambda e: _format_json_array(
                e["chi2"].cast("string"), js.to_json_literal(e["term"])
            ),
        )
        return js.to_json_literal("category"), _format_json_array(pairs)


class _WordCountLayout(Layout):
    name = "word_count_lines"
    columns = ("word", "occurrences")

    def decode(self, key_value_df: DataFrame) -> tuple[DataFrame, Column]:
        records = evaluate_once(
            key_value_df,
            word=_parse_string_key(),
            occurrences=js.as_integer(col("value")),
        )
        return records, col("word").isNotNull() & (col("occurrences") >= 0)

    def encode(self) -> tuple[Column, Column]:
        return js.to_json_literal("word"), col("occurrences").cast("string")


COUNT_LAYOUT = _CountLayout()
SCORE_LAYOUT = _ScoreLayout()
TOPLIST_LAYOUT = _ToplistLayout()
WORD_COUNT_LAYOUT = _WordCountLayout()
LAYOUTS = {
    layout.name: layout
    for layout in (COUNT_LAYOUT, SCORE_LAYOUT, TOPLIST_LAYOUT, WORD_COUNT_LAYOUT)
}


def parse_keyed(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's columns and a rejection ``reason``. Any layout mismatch is malformed."""
    js.allow_duplicate_json_keys(lines.sparkSession)
    line, json = col("line"), col("json")
    sentinel = js.seal(line)
    wrapped_json = _format_json_array(
        _key_text(), sentinel.cast("string"), _value_text(), sentinel.cast("string")
    )
    sentinels_match = (try_variant_get(json, "$[1]", "bigint") == sentinel) & (
        try_variant_get(json, "$[3]", "bigint") == sentinel
    )
    key_value_df = evaluate_once(
        evaluate_once(
            repartition_small_input(lines), json=try_parse_json(wrapped_json)
        ),
        key=when(sentinels_match, js.get_json_value(json, "$[0]")),
        value=js.get_json_value(json, "$[2]"),
    )
    records, is_valid = layout.decode(key_value_df)
    reason = when(is_valid, None).when(line == "", BLANK).otherwise(MALFORMED)
    return records.select(*lines.columns, *layout.columns, reason.alias("reason"))


def write_keyed(records: DataFrame, path: str, layout: Layout) -> None:
    """Write records as key-value text, overwriting previous output.

    Records with a ``run_id`` are partitioned by run, and a large run spans several files. If they
    also have a ``line_no``, reading a run's files in name order yields the lines in that order.
    """
    line = concat_ws("\t", *layout.encode()).alias("value")
    if "run_id" not in records.columns:
        get_overwrite_writer(records.select(line), path).text(path)
        return
    lines = records.withColumn("value", line)
    if "line_no" in records.columns:
        output_df = lines.orderBy("run_id", "line_no")
    else:
        output_df = lines.hint("rebalance", "run_id")
    get_overwrite_writer(output_df.select("run_id", "value"), path).partitionBy(
        "run_id"
    ).text(path)


def save_keyed(records: DataFrame, path: str, layout: Layout) -> DataFrame:
    """Write records as key-value text and read them back, to avoid storing a second copy."""
    write_keyed(records, path, layout)
    return read_keyed(
        records.sparkSession, path, layout, by_run="run_id" in records.columns
    )


def read_keyed(
    spark: SparkSession,
    path: str,
    layout: Layout,
    by_run: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read records from key-value text. Set ``by_run`` for output partitioned by ``run_id``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if by_run:
        run_id = col("run_id") if "run_id" in lines.columns else lit(None)
        lines = lines.withColumn("run_id", run_id.cast("bigint"))
    return get_valid_records(parse_keyed(lines, layout), strict)


def _key_text() -> Column:
    return substring_index("line", "\t", 1)


def _value_text() -> Column:
    return substr("line", length(_key_text()) + 2)


def _parse_string_key() -> Column:
    decoded = js.parse_json_if_non_ascii(
        _format_json_array(_key_text()), "array<string>"
    )
    return js.as_string(col("key"), get(decoded, 0))


def _parse_array_key() -> Column:
    return js.as_strings(
        col("key"), js.parse_json_if_non_ascii(_key_text(), "array<string>")
    )


def _format_json_array(*items: Column) -> Column:
    """Format JSON-encoded items, or arrays of them, as a JSON array, skipping SQL nulls."""
    return concat(lit("["), concat_ws(", ", *items), lit("]"))
