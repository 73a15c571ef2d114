"""Term lookups that return each document's matches as an array column."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from termsieve.operators.ordering import with_position
from termsieve.operators.terms import TermRule
from termsieve.operators.word_lists import MAX_INLINE_WORDS
from termsieve.runtime import (
    checkpoint,
    evaluate_once,
    fits_broadcast,
    materialize_lookup_table,
    repartition_small_input,
)


class TermTable:
    """A lookup table with one row per ``term``, where ``feature`` is its index in sorted order.

    A table measured to be small is inlined in the query plan to avoid a shuffle. A larger one is
    joined to the exploded terms, which are then regrouped by document. The result is the same.
    """

    def __init__(
        self, table: DataFrame, rule: TermRule, inline_limit: int = MAX_INLINE_WORDS
    ) -> None:
        self._rule = rule
        checkpointed = checkpoint(table.drop("feature"))
        self.size = checkpointed.count()
        self._fields = checkpointed.columns
        self._encoder = self._rows = self._table = None
        if self.size > inline_limit or not fits_broadcast(checkpointed):
            self._table = materialize_lookup_table(
                with_position(checkpointed, ["term"], "feature", start=0)
            )
            return
        rows = sorted(checkpointed.select("term", to_json(struct("*"))).collect())
        # MLlib requires a non-empty vocabulary; the empty string matches nothing.
        terms = [term for term, _ in rows] or [""]
        self._encoder = CountVectorizerModel.from_vocabulary(terms, "words", "counts")
        rows_json = lit(f"[{','.join(row for _, row in rows)}]")
        self._rows = from_json(rows_json, ArrayType(checkpointed.schema))

    def look_up(self, corpus: DataFrame) -> DataFrame:
        """Replace ``text`` with ``entries``, one per term found in the table, sorted by term.

        Each entry holds the ``feature``, its ``occurrences`` in the text, and the table's columns.
        """
        other_cols = corpus.drop("text").columns
        tokenized = repartition_small_input(corpus).select(
            *other_cols, self._rule.candidates(repeats=True).alias("words")
        )
        matches = (
            self._by_join(tokenized, other_cols)
            if self._encoder is None
            else self._in_place(tokenized)
        )
        return matches.select(*other_cols, "entries")

    def _in_place(self, tokenized: DataFrame) -> DataFrame:
        def build_entry(feature: Column, count: Column) -> Column:
            return struct(
                feature.cast("bigint").alias("feature"),
                count.cast("bigint").alias("occurrences"),
                *[self._rows[feature][name].alias(name) for name in self._fields],
            )

        vectorized = evaluate_once(
            self._encoder.transform(tokenized), cells=unwrap_udt("counts")
        )
        return evaluate_once(
            vectorized, entries=zip_with("cells.indices", "cells.values", build_entry)
        )

    def _by_join(self, tokenized: DataFrame, other_cols: list[str]) -> DataFrame:
        doc_cols = ["row_key", *other_cols]
        keyed = checkpoint(
            tokenized.withColumn("row_key", monotonically_increasing_id())
        )
        entry = struct("feature", col("count").alias("occurrences"), *self._fields)
        return (
            keyed.select(*doc_cols, explode_outer("words").alias("word"))
            .join(self._table, col("word") == col("term"), "left")
            .groupBy(*doc_cols, "feature", *self._fields)
            .count()
            .groupBy(*doc_cols)
            .agg(
                sort_array(collect_list(when(isnotnull("term"), entry))).alias(
                    "entries"
                )
            )
        )
