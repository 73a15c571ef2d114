"""Streaming jobs that maintain running word and document counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termsieve.functions.calendar import SECONDS_PER_DAY, utc_week
from termsieve.operators.counts import roll_up_counts, sum_counts, word_count
from termsieve.operators.feed import reject_invalid_event_times, aggregate_feed_counts
from termsieve.operators.terms import TermRule
from termsieve.sources.reviews import parse_reviews
from termsieve.streaming.base import StreamJob


class WordCountStream(StreamJob):
    """Maintains ``word_counts``, equivalent to a batch word count over all processed lines."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.word_counts = self._table(
            "word_counts", _make_sum_aggregator("occurrences")
        )

    def apply(self, lines: DataFrame, version: int) -> None:
        self.word_counts.merge(version, word_count(lines))

    def result(self) -> DataFrame:
        return self.word_counts.read()


class CorpusCountStream(StreamJob):
    """Maintains corpus, category, term and category-term document ``counts`` over all reviews.

    Invalid lines are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, rule: TermRule) -> None:
        super().__init__(spark, output_dir)
        self._rule = rule
        self.counts = self._table("counts", sum_counts)
        self.quarantine = self._table("quarantine")

    def apply(self, lines: DataFrame, version: int) -> None:
        counts_df, rejected_df = aggregate_feed_counts(
            parse_reviews(lines, ["category"]), self._rule
        )
        self.quarantine.merge(version, rejected_df)
        self.counts.merge(version, roll_up_counts(counts_df))

    def result(self) -> DataFrame:
        return self.counts.read()


class WeeklyTermCountStream(StreamJob):
    """Maintains ``weekly_counts``: document counts by event-time week, category and term.

    Invalid lines and reviews that are undated, future-dated or more than ``max_delay_days`` late
    are written to ``set_aside`` with a rejection reason. Weekly windows are never finalized, so the
    table always includes the most recent weeks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: TermRule,
        max_delay_days: int = 30,
    ) -> None:
        super().__init__(spark, output_dir)
        self._rule = rule
        self._max_delay_seconds = max_delay_days * SECONDS_PER_DAY
        self.weekly_counts = self._table("weekly_counts", _make_sum_aggregator("docs"))
        self.set_aside = self._table("set_aside")

    def apply(self, lines: DataFrame, version: int) -> None:
        parsed_df = parse_reviews(lines, ["category", "unix_review_time"])
        with_week_df = reject_invalid_event_times(
            parsed_df, self._max_delay_seconds
        ).withColumn("week_start", utc_week(col("unix_review_time")))
        counts_df, rejected_df = aggregate_feed_counts(
            with_week_df, self._rule, ["week_start", "category"]
        )
        self.set_aside.merge(version, rejected_df)
        self.weekly_counts.merge(version, counts_df.filter("term IS NOT NULL"))

    def result(self) -> DataFrame:
        return self.weekly_counts.read()


def _make_sum_aggregator(value_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sums ``value_col``, grouping by all other columns."""
    return lambda df: df.groupBy(*df.drop(value_col).columns).agg(
        F.sum(value_col).alias(value_col)
    )
