"""Operators that apply a term selection to documents.

Each function expects ``selection`` as a lookup table (see ``runtime.materialize_lookup_table``),
so that joining it to the corpus does not shuffle the document text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from termsieve.operators.counts import count_documents_by_category
from termsieve.operators.ordering import top_per_group, with_position
from termsieve.operators.term_table import TermTable
from termsieve.operators.terms import TermRule, explode_terms
from termsieve.runtime import (
    checkpoint,
    evaluate_once,
    fits_broadcast,
    materialize_lookup_table,
    repartition_small_input,
)


def build_term_category_lookup(selection: DataFrame, rule: TermRule) -> TermTable:
    """Map each selected term to the categories that selected it, in the ``selectors`` column."""
    selectors = collect_list("category").alias("selectors")
    return TermTable(selection.groupBy("term").agg(selectors), rule)


def dictionary_coverage(
    corpus: DataFrame, selection: DataFrame, rule: TermRule
) -> DataFrame:
    """Count the documents covered by the selected terms, per category.

    ``own_docs`` counts the category's documents that contain one of its terms, and
    ``dictionary_docs`` those that contain any category's term. ``foreign_docs`` counts documents
    outside the category that contain one of its terms.
    """
    selectors = array_distinct(flatten("entries.selectors"))
    match_counts = (
        build_term_category_lookup(selection, rule)
        .look_up(corpus.select("category", "text"))
        .select("category", posexplode(selectors).alias("index", "selector"))
        .groupBy("category", "selector")
        .agg(count("*").alias("docs"), count_if(col("index") == 0).alias("once"))
    )
    contributions = match_counts.selectExpr(
        "*", "if(selector <=> category, docs, 0) AS own"
    ).selectExpr(
        """stack(2,
                 selector, own, 0L, docs - own,
                 category, 0L, once, 0L) AS (category, own_docs, dictionary_docs, foreign_docs)"""
    )
    category_sizes = count_documents_by_category(corpus).withColumnRenamed("nc", "docs")
    count_columns = ("docs", "own_docs", "dictionary_docs", "foreign_docs")
    return (
        category_sizes.unionByName(contributions, allowMissingColumns=True)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_columns])
    )


def select_example_documents(
    corpus: DataFrame, selection: DataFrame, rule: TermRule, merit: str, k: int
) -> DataFrame:
    """Return the top ``k`` documents by ``merit`` for each selected (category, term) pair."""
    keys = ["category", "term"]
    matching_docs = explode_terms(corpus, rule).join(selection.select(*keys), keys)
    return top_per_group(matching_docs, keys, [desc(merit), "doc_id"], k, name="place")


def build_indexed_dictionary(selection: DataFrame) -> DataFrame:
    """Return each selected ``term`` with its zero-based ``feature`` index and its ``idf``."""
    terms = selection.groupBy("term").agg(log(F.max("n") / F.max("nt")).alias("idf"))
    return with_position(terms, ["term"], "feature", start=0).select(
        "feature", "term", "idf"
    )


def build_tfidf_vectors(
    corpus: DataFrame, dictionary: DataFrame, rule: TermRule
) -> DataFrame:
    """Build each document's L2-normalized TF-IDF vector, as one row per non-zero ``feature``.

    Term counts and the norm are computed within the document's row, before it is exploded.
    """

    def tfidf(entry: Column) -> Column:
        return entry["occurrences"] * entry["idf"]

    matched = TermTable(dictionary, rule).look_up(corpus.select("doc_id", "text"))
    squared_norm = aggregate(
        "entries", lit(0.0), lambda acc, x: acc + tfidf(x) * tfidf(x)
    )
    exploded = evaluate_once(matched, length=sqrt(squared_norm)).withColumn(
        "entry", explode("entries")
    )
    weight = (tfidf(col("entry")) / col("length")).alias("weight")
    return exploded.select(
        "doc_id", "entry.feature", "entry.term", "entry.occurrences", weight
    )


def suggest_categories(corpus: DataFrame, category_lookup: TermTable) -> DataFrame:
    """Suggest the category with the most matching terms for each document, counted in ``hits``.

    ``category_lookup`` comes from :func:`build_term_category_lookup`. Ties are broken by ascending
    category name, and a document without a selected term gets no suggestion.
    """

    def build_sort_key(category: Column) -> Column:
        other_votes = size(array_remove("votes", category))
        return struct(other_votes.alias("others"), category.alias("suggested"))

    with_votes = evaluate_once(
        category_lookup.look_up(corpus), votes=flatten("entries.selectors")
    )
    sort_keys = transform(array_distinct("votes"), build_sort_key)
    ranked = evaluate_once(with_votes, best=array_min(sort_keys))
    hits = zeroifnull(size("votes") - col("best.others")).cast("bigint")
    return ranked.select(
        *corpus.drop("text").columns, "best.suggested", hits.alias("hits")
    )


def select_covering_terms(
    corpus: DataFrame, selection: DataFrame, rule: TermRule, k: int
) -> DataFrame:
    """Select up to ``k`` of each category's terms by greedy maximum coverage of its documents.

    The text is scanned once, and documents with the same selected terms are grouped and counted.
    Each iteration is then one aggregation over those groups, for all categories at once. The
    chosen terms are a subset of ``selection``, so they can be broadcast whenever it can.
    """
    category_terms = selection.groupBy("category").agg(
        collect_list("term").alias("selected")
    )
    matched_terms = sort_array(array_intersect("words", "selected"))
    term_set_counts = checkpoint(
        repartition_small_input(corpus)
        .select("category", rule.candidates().alias("words"))
        .join(materialize_lookup_table(category_terms), "category")
        .groupBy("category", matched_terms.alias("terms"))
        .agg(count("*").alias("docs"))
    )
    uncovered = term_set_counts.selectExpr(
        "*", "array_repeat('', 0) AS picked", "0L AS covered_docs"
    )
    can_broadcast = fits_broadcast(selection)
    steps = []
    for _ in range(k):
        steps.append(checkpoint(_select_best_next_term(uncovered)))
        coverage = steps[-1].select("category", "picked", "covered_docs")
        joined = term_set_counts.join(
            broadcast(coverage) if can_broadcast else coverage, "category"
        )
        uncovered = joined.filter("NOT arrays_overlap(terms, picked)")
    return reduce(DataFrame.unionByName, steps).selectExpr(
        "category", "bigint(size(picked)) AS pick", "term", "new_docs", "covered_docs"
    )


def _select_best_next_term(uncovered: DataFrame) -> DataFrame:
    marginal_gains = (
        uncovered.withColumn("term", explode("terms"))
        .groupBy("category", "picked", "covered_docs", "term")
        .agg(F.sum("docs").alias("new_docs"))
    )
    return top_per_group(
        marginal_gains, ["category"], [desc("new_docs"), "term"], 1
    ).select(
        "category",
        "term",
        "new_docs",
        array_append("picked", col("term")).alias("picked"),
        (col("covered_docs") + col("new_docs")).alias("covered_docs"),
    )
