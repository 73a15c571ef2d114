"""Predict star ratings from the most discriminative terms."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit, when

from termsieve.models.features import Vectorizer
from termsieve.operators.selection import DEFAULT_TOP_K, select_terms
from termsieve.operators.terms import TermRule
from termsieve.runtime import checkpoint
from termsieve.sources.files import join_path
from termsieve.sources.stages import load_stage, materialize

STARS = (1, 2, 3, 4, 5)

# Ridge penalty in neutral pseudo-documents per term, so regularization weakens as the corpus grows.
_SHRINKAGE_DOCS = 20


def whole_stars(rating: Column) -> Column:
    """Cast the rating to an integer if it is one of ``STARS``, otherwise return null."""
    return when(rating.isin(*STARS), rating.cast("int"))


class RatingModel:
    """A saved ridge regression model that predicts star ratings from dictionary terms."""

    def __init__(self, spark: SparkSession, path: str, rule: TermRule) -> None:
        self._vectorizer = Vectorizer(
            load_stage(spark, join_path(path, "dictionary")), rule
        )
        self.model = LinearRegressionModel.load(join_path(path, "model"))

    @classmethod
    def train(
        cls, corpus: DataFrame, rule: TermRule, path: str, k: int = DEFAULT_TOP_K
    ) -> RatingModel:
        """Train on documents whose ``category`` is their star rating.

        If there are no rated documents, the model predicts the midpoint of the scale.
        """
        rated_docs = corpus.filter("category IS NOT NULL").select("category", "text")
        terms = select_terms(rated_docs, rule, k).select("term").distinct()
        dictionary = materialize(terms, join_path(path, "dictionary"))
        num_docs = rated_docs.count()
        if not num_docs:
            neutral_rating = lit(sum(STARS) / len(STARS)).alias("category")
            rated_docs = corpus.sparkSession.range(1).select(
                neutral_rating, lit("").alias("text")
            )
        vectors = Vectorizer(dictionary, rule).vectors(rated_docs)
        examples = checkpoint(
            vectors.selectExpr("double(category) AS label", "features")
        )
        penalty = _SHRINKAGE_DOCS / max(num_docs, 1)
        model = LinearRegression(regParam=penalty, standardization=False).fit(examples)
        model.write().overwrite().save(join_path(path, "model"))
        return cls(corpus.sparkSession, path, rule)

    def predict(self, corpus: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``predicted`` rating, clipped to the range of ``STARS``."""
        predictions = self.model.transform(self._vectorizer.vectors(corpus))
        clipped_rating = greatest(least("prediction", lit(max(STARS))), lit(min(STARS)))
        return predictions.withColumn("predicted", clipped_rating).drop(
            "features", "prediction"
        )
