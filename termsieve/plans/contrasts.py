"""Queries that compare term usage across review groups and compute association statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from termsieve.functions.calendar import utc_year
from termsieve.operators import contrasts, phrases, significance
from termsieve.operators.scoring import score, compute_term_marginals
from termsieve.operators.selection import select_terms
from termsieve.operators.stability import compute_leave_one_out_stability
from termsieve.operators.terms import TermRule
from termsieve.plans.inputs import load_reviews_and_rule


def praise_and_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 terms for positive and for negative reviews within each category."""
    rating = col("overall")
    sentiment = when(rating.isin(4, 5), "praise").when(rating.isin(1, 2), "complaint")
    corpus, rule = load_reviews_and_rule(spark, data_dir, side=sentiment)
    labelled_reviews = corpus.filter("category IS NOT NULL AND side IS NOT NULL")
    ranking = contrasts.select_overused_terms(
        labelled_reviews, rule, "side", ["category"], k=25
    )
    return ranking.selectExpr("category", "side", "rank", "term", "a AS docs", "chi2")


def distinctive_terms_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 terms that best distinguish each product from the rest of its category."""
    corpus, rule = load_reviews_and_rule(spark, data_dir, product_id="product_id")
    product_reviews = corpus.filter("category IS NOT NULL AND product_id IS NOT NULL")
    ranking = contrasts.select_overused_terms(
        product_reviews, rule, "product_id", ["category"], k=10, many_labels=True
    )
    return ranking.selectExpr(
        "category", "product_id", "rank", "term", "a AS docs", "chi2"
    )


def distinctive_terms_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms per category and year, with each term's previous-year rank."""
    ranking = contrasts.select_terms_per_period(
        *_load_reviews_with_year(spark, data_dir)
    )
    return ranking.selectExpr(
        "period AS review_year", "category", "rank", "term", "chi2", "previous_rank"
    )


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms per year with the most significant year-over-year increase in usage."""
    ranking = contrasts.emerging_terms(*_load_reviews_with_year(spark, data_dir), k=20)
    return ranking.selectExpr(
        "period AS review_year",
        "rank",
        "term",
        "a AS docs",
        "nt - a AS previous_docs",
        "chi2",
    )


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-year-out rank stability of each selected term."""
    return compute_leave_one_out_stability(*_load_reviews_with_year(spark, data_dir))


def distinctive_terms_one_vote_per_reviewer(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Select terms, counting each reviewer once per category so that none can dominate."""
    corpus, rule = load_reviews_and_rule(spark, data_dir, author="reviewer_id")
    ranking = contrasts.select_terms_by_author_count(corpus, rule)
    return ranking.selectExpr("category", "rank", "term", "a AS reviewers", "chi2")


def underused_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's 25 most underrepresented terms, including those absent from it."""
    ranking = contrasts.select_underused_terms(
        *load_reviews_and_rule(spark, data_dir), k=25
    )
    return ranking.selectExpr(
        "category",
        "rank",
        "term",
        "a AS docs",
        "double(nc) * nt / n AS expected_docs",
        "chi2",
    )


def distinctive_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 bigrams that best distinguish each category."""
    ranking = phrases.select_phrases(*load_reviews_and_rule(spark, data_dir))
    return ranking.selectExpr("category", "rank", "term AS phrase", "a AS docs", "chi2")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 collocations among bigrams that occur at least five times."""
    return phrases.find_collocations(
        *load_reviews_and_rule(spark, data_dir), k=1_000, min_occurrences=5
    )


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-term pairs that are significant at a 1% false discovery rate."""
    scores = score(
        compute_term_marginals(*load_reviews_and_rule(spark, data_dir))
    ).selectExpr("category", "term", "chi2", "excess > 0 AS overused")
    significant = significance.filter_significant_pairs(
        scores, false_discovery_rate=0.01
    )
    return significant.select("category", "term", "chi2", "log10_p", "overused")


def all_category_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one chi-squared score and effect size per term across all categories."""
    return significance.compute_overall_term_scores(
        *load_reviews_and_rule(spark, data_dir)
    )


def association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the direction and strength of each selected term's association with its category."""
    selection = select_terms(*load_reviews_and_rule(spark, data_dir))
    return significance.with_association_measures(selection).select(
        "category", "term", "chi2", "phi", "lift", "odds_ratio", "g_score"
    )


def _load_reviews_with_year(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TermRule]:
    return load_reviews_and_rule(
        spark, data_dir, period=utc_year(col("unix_review_time"))
    )
