"""Term scoring and selection queries for reviews and other labelled text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from termsieve.functions.text import ANY_LETTER
from termsieve.jobs.maintenance import run_rerank, run_save_counts
from termsieve.models.rating import whole_stars
from termsieve.operators import selection
from termsieve.operators.report import build_report, build_ranked_lists
from termsieve.operators.scoring import (
    with_contingency_cells,
    drop_degenerate,
    score,
    compute_term_marginals,
)
from termsieve.plans.inputs import load_reviews_and_rule, stopword_path
from termsieve.runtime import checkpoint, new_scratch_path
from termsieve.sources.files import join_path
from termsieve.sources.stopwords import read_stopwords
from termsieve.sources.tables import load_table, table_path

# Common English function words, used as stopwords for the documents table.
FUNCTION_WORDS = "the and of to in is it for on with as by that this are be".split()


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 contingency table of review counts for each category-term pair."""
    pairs = drop_degenerate(
        compute_term_marginals(*load_reviews_and_rule(spark, data_dir))
    )
    return with_contingency_cells(pairs).select("category", "term", "a", "b", "c", "d")


def chi_squared_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-squared score of each category-term pair observed in the reviews."""
    scores = score(compute_term_marginals(*load_reviews_and_rule(spark, data_dir)))
    return scores.select("category", "term", "chi2")


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 terms per review category by chi-squared score."""
    reviews = load_table(spark, data_dir, "reviews")
    stopwords = read_stopwords(spark, stopword_path(data_dir))
    return selection.distinctive_terms(reviews, "category", "review_text", stopwords)


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the selected terms of all categories into one sorted dictionary."""
    return selection.merged_dictionary(distinctive_terms(spark, data_dir))


def review_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text report lines for the stored reviews, ending with the dictionary line."""
    ranked_lists = checkpoint(build_ranked_lists(distinctive_terms(spark, data_dir)))
    return build_report(ranked_lists).select("line_no", "category", "line")


def rerank_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the counts, then rerank using only them (top 25, extended stopwords, 5+ reviews)."""
    output_dir = new_scratch_path(spark, "rerank")
    stopwords_path = stopword_path(data_dir)
    run_save_counts(spark, table_path(data_dir, "reviews"), stopwords_path, output_dir)
    counts_path = join_path(output_dir, "saved_counts")
    return run_rerank(
        spark,
        counts_path,
        stopwords_path,
        output_dir,
        k=25,
        min_docs=5,
        list_name="extended",
    )


def sampled_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the selected terms and their counts on a deterministic 10% sample of the reviews."""
    corpus, rule = load_reviews_and_rule(spark, data_dir)
    preview = selection.select_terms(corpus.filter(selection.is_sampled(0.1)), rule)
    count_exprs = ["n AS sample_n", "nc AS sample_c", "nt AS sample_t", "a AS sample_a"]
    return preview.selectExpr("category", "rank", "term", "chi2", *count_exprs)


def distinctive_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 terms per star rating, using both the summary and the review text."""
    ranking = selection.distinctive_terms(
        load_table(spark, data_dir, "reviews"),
        whole_stars(col("overall")),
        concat_ws(" ", "summary", "review_text"),
        read_stopwords(spark, stopword_path(data_dir)),
    )
    return ranking.selectExpr("int(category) AS stars", "rank", "term", "chi2")


def distinctive_terms_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 terms per language in the documents table."""
    documents = load_table(spark, data_dir, "documents")
    return selection.distinctive_terms(documents, "lang", "text", FUNCTION_WORDS)


def distinctive_terms_custom_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's top 20 terms of three or more Unicode letters, including ties."""
    documents = load_table(spark, data_dir, "documents")
    return selection.distinctive_terms(
        documents,
        "source",
        "text",
        k=20,
        characters=ANY_LETTER,
        min_length=3,
        keep_ties=True,
    )


def distinctive_terms_by_joined_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 terms per quality label, for documents that join to the labels table."""
    labels = load_table(spark, data_dir, "labels")
    labelled_docs = load_table(spark, data_dir, "documents").join(labels, "doc_id")
    return selection.distinctive_terms(labelled_docs, "quality", "text", FUNCTION_WORDS)
