"""Encode documents as exact MLlib feature vectors over a dictionary of any size."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    from_json,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from termsieve.operators.term_table import TermTable
from termsieve.operators.terms import TermRule
from termsieve.operators.word_lists import MAX_INLINE_WORDS


class Vectorizer:
    """Encodes text as a binary vector with one feature per dictionary ``term``, in term order."""

    def __init__(
        self,
        dictionary: DataFrame,
        rule: TermRule,
        inline_limit: int = MAX_INLINE_WORDS,
    ) -> None:
        self._dictionary = TermTable(
            dictionary.select("term").distinct(), rule, inline_limit
        )

    def terms(self, corpus: DataFrame) -> DataFrame:
        """Replace ``text`` with its distinct dictionary ``terms`` and their indices, ``places``."""
        columns = {"terms": col("entries.term"), "places": col("entries.feature")}
        return self._dictionary.look_up(corpus).withColumns(columns).drop("entries")

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace ``places`` with a sparse ``features`` vector that is 1 at those indices."""
        # Parsing JSON is the only way to build a sparse vector from plain columns in Spark SQL.
        sparse_struct = struct(
            lit(0).alias("type"),
            lit(max(self._dictionary.size, 1)).alias("size"),
            col("places").alias("indices"),
            array_repeat(lit(1), size("places")).alias("values"),
        )
        schema = StructType().add("vector", VectorUDT())
        vector = from_json(to_json(create_map(lit("vector"), sparse_struct)), schema)[
            "vector"
        ]
        return documents.withColumn("features", vector).drop("places")

    def vectors(self, corpus: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, a binary vector of its dictionary terms."""
        return self.encode(self.terms(corpus)).drop("terms")
