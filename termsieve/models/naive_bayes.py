"""Naive Bayes over the selected terms, stored as tables and scored with joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    least,
    lit,
    log1p,
    rint,
    struct,
    when,
    zeroifnull,
)

from termsieve.operators.counts import count_documents_by_category_term
from termsieve.operators.scoring import compute_label_sizes, with_marginals, score
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.terms import TermRule, extract_dictionary_terms
from termsieve.operators.word_lists import WordList
from termsieve.runtime import broadcast_if_small, checkpoint, join_totals, partition_by
from termsieve.sources.files import join_path
from termsieve.sources.stages import load_stage, materialize

# Compare scores to nine decimal places so that floating-point summation order does not break ties.
_SCORE_RESOLUTION = 1e9


class NaiveBayes:
    """Saved naive Bayes models with add-one smoothing, one per list length ``k``.

    A category with ``C`` of the ``N`` documents scores ``ln(C/N)``, plus ``ln((a+1)/(S+V))`` for
    each dictionary term in a document, where ``V`` is the dictionary size and ``S`` is the
    category's sum of ``a`` over the dictionary.
    """

    def __init__(self, spark: SparkSession, path: str, rule: TermRule) -> None:
        self._rule = rule
        self.dictionary = load_stage(spark, join_path(path, "dictionary"))
        self.term_counts = load_stage(spark, join_path(path, "term_counts"))
        self.categories = load_stage(spark, join_path(path, "categories"))

    @classmethod
    def train(
        cls,
        corpus: DataFrame,
        rule: TermRule,
        path: str,
        list_lengths: Sequence[int] = (DEFAULT_TOP_K,),
    ) -> NaiveBayes:
        """Train on the labelled documents, reusing the same counts for all list lengths."""
        labelled_docs = corpus.filter("category IS NOT NULL")
        category_term_counts = checkpoint(
            count_documents_by_category_term(labelled_docs, rule)
        )
        category_sizes = checkpoint(compute_label_sizes(labelled_docs))
        exploded_k = _explode_list_lengths(list_lengths)

        ranking = top_terms(
            score(with_marginals(category_term_counts, category_sizes)),
            max(list_lengths),
        )
        selected_terms = (
            ranking.withColumn("k", exploded_k).filter("rank <= k").select("k", "term")
        )
        dictionary = materialize(
            selected_terms.distinct(), join_path(path, "dictionary")
        )
        log_counts = category_term_counts.join(dictionary, "term").withColumn(
            "gain", log1p("a")
        )
        term_counts = materialize(log_counts, join_path(path, "term_counts"))

        dictionary_sizes = dictionary.groupBy("k").agg(count("*").alias("width"))
        category_totals = term_counts.groupBy("k", "category").agg(
            F.sum("a").alias("uses")
        )
        categories = (
            join_totals(
                category_sizes.withColumn("k", exploded_k),
                dictionary_sizes,
                ["k"],
                "left",
            )
            .join(category_totals, ["k", "category"], "left")
            .fillna(0, ["width", "uses"])
            .selectExpr(
                "k",
                "category",
                "width",
                "ln(nc / n) AS log_prior",
                "ln(greatest(uses + width, 1)) AS log_total",
            )
        )
        materialize(categories, join_path(path, "categories"))
        return cls(corpus.sparkSession, path, rule)

    def predict(
        self, corpus: DataFrame, list_lengths: Sequence[int] = (DEFAULT_TOP_K,)
    ) -> DataFrame:
        """Return the ``predicted`` category and its ``log_score`` for each document and ``k``.

        Each document is joined only to categories that share a term with it. The best of the other
        categories depends only on the document's term count, so it is looked up by that count.
        """
        key_cols = ["doc_id", "k", *corpus.drop("doc_id", "text").columns]
        dictionary = broadcast_if_small(self.dictionary).withColumn("listed", lit(1))
        doc_terms = (
            partition_by(
                extract_dictionary_terms(corpus, self._rule, WordList(self.dictionary)),
                "doc_id",
            )
            .withColumn("k", _explode_list_lengths(list_lengths))
            .select(*key_cols, explode_outer("terms").alias("term"))
            .join(dictionary, ["k", "term"], "left")
            .withColumn("held", count("listed").over(Window.partitionBy("doc_id", "k")))
        )
        term_counts, categories = (
            broadcast_if_small(table).withColumnRenamed("category", "predicted")
            for table in (self.term_counts, self.categories)
        )
        best_matches = checkpoint(
            doc_terms.join(term_counts, ["k", "term"], "left")
            .groupBy(*key_cols, "held", "predicted")
            .agg(F.sum("gain").alias("gain"))
            .join(categories, ["k", "predicted"], "left")
            .groupBy(*key_cols, "held")
            .agg(F.min(_category_sort_key(col("gain"))).alias("seen"))
        )
        candidates = join_totals(
            best_matches, self._best_unseen(best_matches), ["k", "held"], "left"
        )
        return candidates.withColumn("best", least("seen", "unseen")).select(
            *key_cols, "best.predicted", "best.log_score"
        )

    def accuracy(self, corpus: DataFrame, list_lengths: Sequence[int]) -> DataFrame:
        """Count dictionary terms, labelled documents and correct predictions for each ``k``."""
        predictions = self.predict(corpus.filter("category IS NOT NULL"), list_lengths)
        terms = self.dictionary.selectExpr("k", "1 AS dictionary_size")
        k_values = corpus.sparkSession.range(1).select(
            _explode_list_lengths(list_lengths).alias("k")
        )
        indicators = (
            predictions.selectExpr(
                "k", "1 AS tested", "int(predicted = category) AS correct"
            )
            .unionByName(terms, allowMissingColumns=True)
            .unionByName(k_values, allowMissingColumns=True)
        )
        metric_cols = ("dictionary_size", "tested", "correct")
        return indicators.groupBy("k").agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in metric_cols]
        )

    def _best_unseen(self, documents: DataFrame) -> DataFrame:
        """Find the best category per ``k`` and term count ``held``, if all terms were unseen."""
        doc_lengths = documents.select("k", "held").distinct()
        categories = self.categories.withColumnRenamed("category", "predicted")
        candidates = join_totals(categories, doc_lengths, ["k"])
        return candidates.groupBy("k", "held").agg(
            F.min(_category_sort_key(lit(0.0))).alias("unseen")
        )


def _explode_list_lengths(list_lengths: Sequence[int]) -> Column:
    return explode(lit(list(list_lengths)))


def _category_sort_key(log_count_sum: Column) -> Column:
    """Build a struct that sorts categories by descending score, then by name."""
    log_score = col("log_prior") - col("held") * col("log_total") + log_count_sum
    cost = rint(log_score * -_SCORE_RESOLUTION).alias("cost")
    return when(
        log_count_sum.isNotNull(),
        struct(cost, "predicted", log_score.alias("log_score")),
    )
