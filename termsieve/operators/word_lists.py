"""Term lookups against a word list, such as stopwords or a dictionary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from termsieve.functions.text import membership_sql
from termsieve.runtime import checkpoint, materialize_lookup_table

MAX_INLINE_WORDS = 20_000
_MAX_INLINE_WORD_BYTES = 4_096


class WordList:
    """A set of words, given as strings or as a DataFrame with a ``term`` column.

    A small list is inlined in the query plan, which costs one hash lookup per term and avoids a
    shuffle; it is then available as ``words``. A larger DataFrame is joined as a lookup table.
    """

    def __init__(
        self,
        source: Iterable[str] | DataFrame = (),
        inline_limit: int = MAX_INLINE_WORDS,
    ) -> None:
        if isinstance(source, str):
            raise TypeError("Pass a collection of words, not one string.")
        is_dataframe = isinstance(source, DataFrame)
        self.words = (
            _collect_if_small(source, inline_limit)
            if is_dataframe
            else frozenset(source)
        )
        if self.words is None:
            self._table = materialize_lookup_table(source.select("term").distinct())

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether ``term`` is in the list."""
        if self.words is not None:
            flagged = df.withColumn(flag_col, expr(membership_sql("term", self.words)))
        else:
            flagged = df.join(
                self._table.withColumn(flag_col, lit(True)), "term", "left"
            )
        return flagged.select(
            *df.columns, coalesce(flag_col, lit(False)).alias(flag_col)
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        """Drop the rows whose ``term`` is in the list."""
        if self.words is not None:
            return df.filter(f"{membership_sql('term', self.words)} IS NOT TRUE")
        return df.join(self._table, "term", "anti").select(*df.columns)

    def blank_listed(self, df: DataFrame, array_col: str) -> DataFrame:
        """Replace the elements of ``array_col`` that are in the list with nulls."""
        return self._blank(df, array_col, keep_listed=False)

    def keep_listed(self, df: DataFrame, array_col: str) -> DataFrame:
        """Filter ``array_col`` to the elements that are in the list."""
        return self._blank(df, array_col, keep_listed=True).withColumn(
            array_col, array_compact(array_col)
        )

    def _blank(self, df: DataFrame, array_col: str, keep_listed: bool) -> DataFrame:
        if self.words is not None:
            keep_expr = (
                f"{'' if keep_listed else 'NOT '}{membership_sql('word', self.words)}"
            )
            mask_sql = f"transform(`{array_col}`, word -> if({keep_expr}, word, NULL))"
            return df.withColumn(array_col, expr(mask_sql))

        other_cols = [name for name in df.columns if name != array_col]
        keyed = checkpoint(df.withColumn("row_key", monotonically_increasing_id()))
        words = keyed.select(
            "row_key", *other_cols, posexplode_outer(array_col).alias("place", "term")
        )
        keep_expr = when(col("listed") == keep_listed, col("term")).alias("word")
        indexed_word = when(col("place").isNotNull(), struct("place", keep_expr))
        return (
            self.flag(words, "listed")
            .groupBy("row_key", *other_cols)
            .agg(sort_array(collect_list(indexed_word))["word"].alias(array_col))
            .select(*df.columns)
        )


def _collect_if_small(df: DataFrame, limit: int) -> frozenset[str] | None:
    """Collect the words, or return None if there are too many or one is too long to inline."""
    inlinable_term = when(octet_length("term") <= _MAX_INLINE_WORD_BYTES, col("term"))
    words = [
        row[0]
        for row in df.filter("term IS NOT NULL").select(inlinable_term).take(limit + 1)
    ]
    return None if len(words) > limit or None in words else frozenset(words)
