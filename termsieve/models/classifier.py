"""Train, tune and evaluate a category classifier on the selected terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, try_divide

from termsieve.models.features import Vectorizer
from termsieve.operators.ordering import with_position
from termsieve.operators.selection import DEFAULT_TOP_K, is_sampled, select_terms
from termsieve.operators.terms import TermRule
from termsieve.runtime import broadcast_if_small, cached
from termsieve.sources.files import join_path
from termsieve.sources.stages import load_stage, materialize

SMOOTHINGS = (0.3, 0.03, 1.0)

_VALIDATION_SHARE = 0.2


class CategoryClassifier:
    """A saved multinomial naive Bayes model with its dictionary and label index.

    Each fit is a single pass over the vectors, which keeps tuning affordable on a large corpus.
    """

    def __init__(self, spark: SparkSession, path: str, rule: TermRule) -> None:
        self._vectorizer = Vectorizer(
            load_stage(spark, join_path(path, "dictionary")), rule
        )
        self._labels = broadcast_if_small(load_stage(spark, join_path(path, "labels")))
        is_trained = not self._labels.isEmpty()
        self.model = (
            NaiveBayesModel.load(join_path(path, "model")) if is_trained else None
        )

    @classmethod
    def train(
        cls,
        corpus: DataFrame,
        rule: TermRule,
        path: str,
        k: int = DEFAULT_TOP_K,
        smoothing_grid: Sequence[float] = SMOOTHINGS,
    ) -> CategoryClassifier:
        """Train on the labelled documents, tuning the smoothing on a 20% validation split.

        Each category's first document stays in the training split, so every fit sees all labels.
        """
        labelled_docs = corpus.filter("category IS NOT NULL")
        terms = select_terms(labelled_docs, rule, k).select("term").distinct()
        dictionary = materialize(terms, join_path(path, "dictionary"))
        categories = labelled_docs.groupBy("category").agg(
            F.min("doc_id").alias("first_doc_id")
        )
        indexed_categories = with_position(categories, ["category"], "label", start=0)
        labels = materialize(indexed_categories, join_path(path, "labels"))
        if not labels.isEmpty():
            is_validation = is_sampled(_VALIDATION_SHARE) & (
                col("doc_id") != col("first_doc_id")
            )
            examples = (
                Vectorizer(dictionary, rule)
                .vectors(labelled_docs)
                .join(broadcast_if_small(labels), "category")
                .select("label", "features", is_validation.alias("held_back"))
            )
            with cached(examples):
                model = NaiveBayes(
                    smoothing=_tune_smoothing(examples, smoothing_grid)
                ).fit(examples)
            model.write().overwrite().save(join_path(path, "model"))
        return cls(corpus.sparkSession, path, rule)

    def predict(self, corpus: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``predicted`` category and its ``confidence``."""
        passthrough_cols = [name for name in corpus.columns if name != "text"]
        if self.model is None:
            return corpus.selectExpr(
                *passthrough_cols, "string(NULL) AS predicted", "0D AS confidence"
            )
        label_lookup = self._labels.selectExpr(
            "double(label) AS prediction", "category AS predicted"
        )
        predictions = self.model.transform(self._vectorizer.vectors(corpus))
        confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
        return predictions.join(label_lookup, "prediction", "left").select(
            *passthrough_cols, "predicted", confidence
        )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count labelled documents (``docs``) by true ``category`` and ``predicted`` category."""
    labelled_docs = predictions.filter("category IS NOT NULL")
    return labelled_docs.groupBy("category", "predicted").agg(count("*").alias("docs"))


def precision_and_recall(confusion_df: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` per category, or null where the denominator is zero."""
    stacked_counts = confusion_df.selectExpr("""stack(2,
                 category, docs, 0L, if(category <=> predicted, docs, 0),
                 predicted, 0L, docs, 0L) AS (category, actual, claimed, correct)""")
    true_positives = F.sum("correct")
    return (
        stacked_counts.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.sum("actual").alias("docs"),
            try_divide(true_positives, F.sum("claimed")).alias("precision"),
            try_divide(true_positives, F.sum("actual")).alias("recall"),
        )
    )


def _tune_smoothing(examples: DataFrame, smoothing_grid: Sequence[float]) -> float:
    def count_validation_errors(smoothing: float) -> int:
        model = NaiveBayes(smoothing=smoothing).fit(examples.filter("NOT held_back"))
        return (
            model.transform(examples.filter("held_back"))
            .filter("prediction <> label")
            .count()
        )

    return min(smoothing_grid, key=count_validation_errors)
