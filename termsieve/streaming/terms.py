"""Streaming jobs that rank terms, detect new terms and route reviews using a stored corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.operators.counts import corpus_counts
from termsieve.operators.dictionary import (
    build_term_category_lookup,
    suggest_categories,
)
from termsieve.operators.saved_counts import rank_counts
from termsieve.operators.selection import DEFAULT_TOP_K, select_terms
from termsieve.operators.terms import TermRule, explode_terms
from termsieve.runtime import cached
from termsieve.sources.lines import with_line_ids
from termsieve.sources.quarantine import (
    get_valid_records,
    rejected,
    clear_valid_raw_lines,
)
from termsieve.sources.reviews import parse_reviews
from termsieve.streaming.base import StreamJob
from termsieve.streaming.counts import CorpusCountStream


class RankingStream(CorpusCountStream):
    """Republishes the ``ranking`` over stored and streamed reviews after each micro-batch.

    The stored corpus is counted once. After that, the ranking is computed from the counts alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: TermRule,
        stored: DataFrame,
        k: int = DEFAULT_TOP_K,
    ) -> None:
        super().__init__(spark, output_dir, rule)
        self._stored = stored
        self._k = k
        self.ranking = self._table("ranking")

    def prepare(self) -> None:
        self.counts.merge(0, corpus_counts(self._stored, self._rule))
        self._publish(0)

    def apply(self, lines: DataFrame, version: int) -> None:
        super().apply(lines, version)
        self._publish(version)

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _publish(self, version: int) -> None:
        if not self.ranking.holds(version):
            ranking = rank_counts(self.counts.read(version), self._k)
            self.ranking.replace(
                version, ranking.select("category", "rank", "term", "chi2")
            )


class NewTermStream(StreamJob):
    """Maintains ``new_terms``: terms absent from the stored corpus, with their first occurrence."""

    def __init__(
        self, spark: SparkSession, output_dir: str, rule: TermRule, stored: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._rule = rule
        self._stored = stored
        self.known_terms = self._table("known_terms")
        self.new_terms = self._table("new_terms", _aggregate_first_occurrences)

    def prepare(self) -> None:
        self.known_terms.merge(
            0, explode_terms(self._stored.select("text"), self._rule).distinct()
        )

    def apply(self, lines: DataFrame, version: int) -> None:
        reviews = get_valid_records(
            parse_reviews(with_line_ids(lines), ["category"])
        ).selectExpr(
            "review_text AS text",
            "1L AS docs",
            "struct(delivered_at, line_id, category) AS first",
        )
        batch_terms_df = _aggregate_first_occurrences(
            explode_terms(reviews, self._rule)
        )
        self.new_terms.merge(
            version, batch_terms_df.join(self.known_terms.read(), "term", "anti")
        )

    def result(self) -> DataFrame:
        return self.new_terms.read().selectExpr(
            "term",
            "docs",
            "first.line_id AS first_line_id",
            "first.category AS first_category",
        )


class RoutingStream(StreamJob):
    """Appends a suggested category for each incoming review to ``suggestions``.

    Terms are selected once from the stored corpus and saved, so routing is stable across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: TermRule,
        stored: DataFrame,
        k: int = DEFAULT_TOP_K,
    ) -> None:
        super().__init__(spark, output_dir)
        self._rule = rule
        self._selected = select_terms(stored, rule, k).select("category", "term")
        self._selectors = None
        self.selection = self._table("selection")
        self.suggestions = self._table("suggestions")
        self.quarantine = self._table("quarantine")

    def prepare(self) -> None:
        self.selection.merge(0, self._selected)
        self._selectors = build_term_category_lookup(self.selection.read(), self._rule)

    def apply(self, lines: DataFrame, version: int) -> None:
        with cached(
            clear_valid_raw_lines(parse_reviews(with_line_ids(lines), []))
        ) as parsed_df:
            self.quarantine.merge(version, rejected(parsed_df))
            reviews = get_valid_records(parsed_df).selectExpr(
                "file_id", "line_id", "review_text AS text"
            )
            self.suggestions.merge(
                version, suggest_categories(reviews, self._selectors)
            )

    def result(self) -> DataFrame:
        return self.suggestions.read()


def _aggregate_first_occurrences(terms: DataFrame) -> DataFrame:
    return terms.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.min("first").alias("first")
    )
