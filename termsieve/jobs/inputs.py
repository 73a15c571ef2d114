"""Input loading helpers shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.counts import roll_up_counts
from termsieve.operators.feed import aggregate_feed_counts
from termsieve.operators.terms import TermRule
from termsieve.operators.word_lists import WordList
from termsieve.runtime import cached
from termsieve.sources.files import join_path
from termsieve.sources.keyed import Layout, parse_keyed
from termsieve.sources.lines import (
    Paths,
    InvalidInputError,
    filter_with_line_numbers,
    read_lines,
    read_runs,
)
from termsieve.sources.quarantine import (
    get_valid_records,
    fail_on_rejected_lines,
    is_rejected,
    rejected,
    clear_valid_raw_lines,
)
from termsieve.sources.reviews import parse_reviews
from termsieve.sources.stages import materialize
from termsieve.sources.stopwords import DEFAULT_LIST, read_stopwords


def quarantine_path(output: str, source: str) -> str:
    """Return the quarantine path for rejected lines from ``source``."""
    return join_path(output, f"rejected_{source}")


def load_rule(
    spark: SparkSession, stopwords: str, list_name: str = DEFAULT_LIST
) -> TermRule:
    """Build the default term rule, with optional stopwords from a file or a list in an archive."""
    return TermRule(
        WordList(read_stopwords(spark, stopwords, list_name) if stopwords else ())
    )


def count_reviews(
    spark: SparkSession, reviews: Paths, stopwords: str, output: str, strict: bool
) -> DataFrame:
    """Compute the four corpus counts from review files.

    Invalid lines are quarantined, or raise an error if ``strict``.
    """
    parsed_df = parse_reviews(read_lines(spark, reviews), ["category"])
    if strict:
        parsed_df = fail_on_rejected_lines(parsed_df)
    base_counts, rejected_lines = aggregate_feed_counts(
        parsed_df, load_rule(spark, stopwords)
    )
    materialize(rejected_lines, quarantine_path(output, "reviews"))
    return roll_up_counts(base_counts)


@contextmanager
def parsed_runs(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    output: str,
    strict: bool = False,
    numbered: bool = False,
) -> Iterator[DataFrame]:
    """Parse saved runs, quarantine malformed lines and yield the cached parse results.

    If ``strict``, raise an error when a line is malformed or the input has no records.
    """
    lines = read_runs(spark, paths, numbered)
    with cached(clear_valid_raw_lines(parse_keyed(lines, layout))) as parsed_df:
        rejected_lines = rejected(filter_with_line_numbers(parsed_df, is_rejected()))
        quarantined_df = materialize(
            rejected_lines, quarantine_path(output, layout.name)
        )
        if strict:
            raise_if_invalid(quarantined_df)
            if get_valid_records(parsed_df).isEmpty():
                raise InvalidInputError(f"There are no {layout.name} in {paths}.")
        yield parsed_df


def raise_if_invalid(invalid_df: DataFrame, message: str = "Unusable line") -> None:
    """Raise ``InvalidInputError`` with a sample row if ``invalid_df`` is not empty."""
    if invalid_row := invalid_df.first():
        raise InvalidInputError(f"{message}: {invalid_row.asDict()}")
