"""Validate saved reports against the report format and against the corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lag,
    length,
    lit,
    size,
    startswith,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from termsieve.functions.text import array_tail
from termsieve.operators.counts import count_documents_by_category_term
from termsieve.operators.report import (
    SCORE_TOLERANCE,
    align_rankings,
    replace_line_breaks,
)
from termsieve.operators.scoring import compute_label_sizes, with_marginals, score
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.terms import TermRule
from termsieve.runtime import checkpoint, evaluate_once, repartition_small_input
from termsieve.sources.reports import (
    split_report_line,
    mark_dictionary,
    parse_entry,
    parse_reports,
)

SINGLE_FIELD_PATTERN = r"(?U)\A\S++\z"

_LINES_PER_BLOCK = 4_096


def check_reports(
    lines: DataFrame, report_keys: Sequence[str] = ("run_id",), k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row per report with line and field counts and the result of each format check.

    Categories must be strictly ascending, each category line must have at most ``k`` entries in
    descending score order, and the dictionary must list exactly the terms of all entries, sorted.
    """
    parsed = checkpoint(_summarise_lines(lines, report_keys, k))
    check_results = (
        parsed.drop("line_no", "is_dictionary", "category", "terms")
        .unionByName(
            _check_category_order(parsed, report_keys), allowMissingColumns=True
        )
        .unionByName(
            _check_dictionary_membership(parsed, report_keys), allowMissingColumns=True
        )
    )
    count_columns = ("category_lines", "entries", "bad_fields")
    check_columns = (
        "categories_sorted",
        "entries_sorted",
        "within_limit",
        "dictionary_ok",
    )
    return check_results.groupBy(*report_keys).agg(
        *[F.sum(name).alias(name) for name in count_columns],
        *[coalesce(bool_and(name), lit(True)).alias(name) for name in check_columns],
    )


def audit_report(
    lines: DataFrame,
    corpus: DataFrame,
    rule: TermRule,
    k: int = DEFAULT_TOP_K,
    atol: float = SCORE_TOLERANCE,
    rtol: float = 0.0,
) -> DataFrame:
    """Compare the numbered lines of one report with the selection recomputed from the corpus."""
    sizes = checkpoint(compute_label_sizes(corpus))
    selection = top_terms(
        score(with_marginals(count_documents_by_category_term(corpus, rule), sizes)), k
    )
    return compare_with_selection(lines, selection, sizes, atol, rtol)


def compare_with_selection(
    lines: DataFrame,
    selection: DataFrame,
    categories: DataFrame,
    atol: float = SCORE_TOLERANCE,
    rtol: float = 0.0,
) -> DataFrame:
    """Compare the numbered lines of a report on ``categories`` with the expected selection.

    A rank ``matches`` if both sides have an entry and the scores are within tolerance; tied terms
    may differ. Category names that are empty or contain whitespace cannot be parsed back from a
    report, so they are excluded from both sides.
    """
    is_parseable = col("category").rlike(SINGLE_FIELD_PATTERN)
    saved = parse_reports(_drop_category_lines(lines, categories.filter(~is_parseable)))
    expected = selection.filter(is_parseable)
    aligned = align_rankings(
        expected, saved, names=("expected", "saved"), atol=atol, rtol=rtol
    )
    return aligned.select(
        "category",
        "rank",
        "saved_term",
        "saved_chi2",
        "expected_term",
        "expected_chi2",
        (col("problem").isNull() | (col("problem") == "term")).alias("matches"),
    )


def _drop_category_lines(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Drop lines that start with a formatted name from ``categories`` followed by an entry."""
    prefixes = categories.select(
        concat(replace_line_breaks("category"), lit(" ")).alias("name")
    )
    same_first_token = substring_index("line", " ", 1) == substring_index(
        "name", " ", 1
    )
    suffix = substr("line", length("name") + 1)
    matches_category = startswith("line", "name") & suffix.rlike(r"\A[^\s:]++:")
    return lines.join(prefixes, same_first_token & matches_category, "anti")


def _summarise_lines(lines: DataFrame, report_keys: Sequence[str], k: int) -> DataFrame:
    """Run the line-level checks and extract each line's terms."""
    tokenized = evaluate_once(
        mark_dictionary(repartition_small_input(lines), report_keys),
        fields=split_report_line("line"),
    )
    is_dictionary = col("is_dictionary")
    entry_fields = when(is_dictionary, array()).otherwise(array_tail("fields"))
    parsed = evaluate_once(
        tokenized, good=array_compact(transform(entry_fields, parse_entry))
    )

    def is_in_rank_order(left: Column, right: Column) -> Column:
        is_ordered_tie = (left["chi2"] == right["chi2"]) & (
            left["term"] <= right["term"]
        )
        return (left["chi2"] > right["chi2"]) | is_ordered_tie

    return parsed.select(
        *report_keys,
        "line_no",
        "is_dictionary",
        "category",
        when(is_dictionary, col("fields")).otherwise(col("good.term")).alias("terms"),
        (~is_dictionary).cast("int").alias("category_lines"),
        size("good").alias("entries"),
        (size(entry_fields) - size("good")).alias("bad_fields"),
        _all_adjacent_pairs_satisfy("good", is_in_rank_order).alias("entries_sorted"),
        (size("good") <= k).alias("within_limit"),
        when(
            is_dictionary, _all_adjacent_pairs_satisfy("fields", lambda a, b: a < b)
        ).alias("dictionary_ok"),
    )


def _all_adjacent_pairs_satisfy(
    array_column: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    checks = zip_with(
        array_column,
        array_tail(array_column),
        lambda a, b: b.isNull() | predicate(a, b),
    )
    return ~array_contains(checks, False)


def _check_category_order(parsed: DataFrame, report_keys: Sequence[str]) -> DataFrame:
    """Check that categories are strictly ascending within blocks of lines, then across blocks."""
    block_window = Window.partitionBy(*report_keys, "block").orderBy("line_no")
    blocks = (
        parsed.filter(~col("is_dictionary"))
        .withColumn("block", expr(f"line_no DIV {_LINES_PER_BLOCK}"))
        .withColumn("rises", lag("category").over(block_window) < col("category"))
        .groupBy(*report_keys, "block")
        .agg(
            bool_and("rises").alias("rises"),
            F.min("category").alias("lowest"),
            F.max("category").alias("highest"),
        )
    )
    blocks_sorted = lag("highest").over(
        Window.partitionBy(*report_keys).orderBy("block")
    ) < col("lowest")
    return blocks.select(
        *report_keys, (col("rises") & blocks_sorted).alias("categories_sorted")
    )


def _check_dictionary_membership(
    parsed: DataFrame, report_keys: Sequence[str]
) -> DataFrame:
    """Check that each term in a report appears both in an entry and in the dictionary."""
    is_in_both = bool_or("is_dictionary") & ~bool_and("is_dictionary")
    terms = parsed.select(*report_keys, "is_dictionary", explode("terms").alias("term"))
    return (
        terms.groupBy(*report_keys, "term")
        .agg(is_in_both.alias("dictionary_ok"))
        .drop("term")
    )
