"""Build ranked lists and report lines from a ranking, and compare two rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

SCORE_TOLERANCE = 1e-9


def build_ranked_lists(ranking: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Collect each category's top terms and scores into an ``entries`` array, sorted by rank."""
    ordered = sort_array(collect_list(struct("rank", "term", "chi2")))
    entries = transform(ordered, lambda entry: entry.dropFields("rank"))
    return ranking.groupBy(*within, "category").agg(entries.alias("entries"))


def explode_ranked_lists(
    ranked_lists: DataFrame, rank_column: str = "rank"
) -> DataFrame:
    """Invert :func:`build_ranked_lists`: one row per entry, numbered from 1 in ``rank_column``."""
    other_columns = [column for column in ranked_lists.columns if column != "entries"]
    entries = ranked_lists.select(
        *other_columns, posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        *other_columns, (col("index") + 1).cast("bigint").alias(rank_column), "entry.*"
    )


def sort_entries_by_score(entries: Column | str) -> Column:
    """Sort an array of entries by descending score, then by term."""
    keyed = transform(
        entries, lambda e: struct((-e["chi2"]).alias("key"), e.alias("entry"))
    )
    return sort_array(keyed)["entry"]


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each carriage return and newline with a space to keep text on one report line."""
    return translate(text, "\r\n", "  ")


def format_line(category: Column | str, entries: Column | str) -> Column:
    """Format a line as ``category term:score term:score ...``. Scores round-trip as doubles."""
    fields = transform(
        entries, lambda e: concat_ws(":", e["term"], e["chi2"].cast("string"))
    )
    return replace_line_breaks(concat_ws(" ", category, fields))


def build_report(
    ranked_lists: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """Build one row per report line: ``line_no``, ``category``, ``entries`` and the ``line`` text.

    The last line is the merged dictionary; it has no category and no scores. To build many
    reports at once, pass their keys as ``reports``; each gets a dictionary line, even if empty.
    """
    within = [] if reports is None else reports.columns
    terms = ranked_lists.select(
        *within, explode("entries.term").alias("term")
    ).distinct()
    if reports is not None:
        terms = terms.unionByName(reports, allowMissingColumns=True)
    null_score = lit(None).cast("double").alias("chi2")
    dictionary_lines = (
        terms.groupBy(*within)
        .agg(sort_array(collect_list("term")).alias("terms"))
        .select(
            *within,
            transform("terms", lambda t: struct(t.alias("term"), null_score)).alias(
                "entries"
            ),
            replace_line_breaks(array_join("terms", " ")).alias("line"),
        )
    )
    category_lines = ranked_lists.select(
        *within, "category", "entries", format_line("category", "entries").alias("line")
    )
    return order_report(
        category_lines.unionByName(dictionary_lines, allowMissingColumns=True), within
    )


def order_report(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``line_no``, ordering categories by code point with the dictionary line last."""
    window = Window.partitionBy(*within).orderBy(asc_nulls_last("category"))
    return lines.withColumn("line_no", row_number().over(window).cast("bigint"))


def align_rankings(
    expected: DataFrame,
    actual: DataFrame,
    within: Sequence[str] = (),
    names: tuple[str, str] = ("expected", "actual"),
    atol: float = SCORE_TOLERANCE,
    rtol: float = 0.0,
) -> DataFrame:
    """Full outer join two rankings on category and rank, using ``names`` as column prefixes.

    ``problem`` is the first that applies of ``missing`` (no actual entry), ``extra`` (no expected
    entry), ``score`` (difference exceeds ``atol + rtol * abs(expected)``) and ``term`` (terms
    differ), or null if the entries match.
    """
    join_keys = [*within, "category", "rank"]
    left, right = (
        ranking.selectExpr(
            *join_keys, f"term AS {prefix}_term", f"chi2 AS {prefix}_chi2"
        )
        for ranking, prefix in zip((expected, actual), names)
    )
    expected_score, actual_score = (col(f"{prefix}_chi2") for prefix in names)
    mismatch_type = (
        when(actual_score.isNull(), "missing")
        .when(expected_score.isNull(), "extra")
        .when(
            F.abs(actual_score - expected_score) > atol + rtol * F.abs(expected_score),
            "score",
        )
        .when(col(f"{names[0]}_term") != col(f"{names[1]}_term"), "term")
    )
    return left.join(right, join_keys, "full").withColumn("problem", mismatch_type)


def compare_rankings(
    expected: DataFrame, actual: DataFrame, check_terms: bool = False, **align_kwargs
) -> DataFrame:
    """Return the rows of :func:`align_rankings` where the two rankings differ.

    Tied terms may appear in any order, so term mismatches are reported only with ``check_terms``.
    """
    mismatch_types = ["missing", "extra", "score", *(["term"] if check_terms else [])]
    return align_rankings(expected, actual, **align_kwargs).filter(
        col("problem").isin(mismatch_types)
    )
