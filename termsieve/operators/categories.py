"""Category similarity and correspondence analysis based on term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    expr,
    sqrt,
    zeroifnull,
)

from termsieve.operators.counts import count_documents_by_category_term
from termsieve.operators.eigen import MAX_LOCAL_FEATURES, compute_leading_eigenvectors
from termsieve.operators.gram import compute_gram_matrix
from termsieve.operators.ordering import with_position
from termsieve.operators.scoring import (
    compute_label_sizes,
    with_marginals,
    score,
    with_term_totals,
)
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.terms import TermRule
from termsieve.runtime import checkpoint, materialize_lookup_table

_MIN_SINGULAR_VALUE = 1e-6


def compute_category_similarity(
    corpus: DataFrame, rule: TermRule, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute term-count ``cosine`` similarity and the number of shared terms per category pair."""
    pair_counts = checkpoint(count_documents_by_category_term(corpus, rule))
    selection = top_terms(
        score(with_marginals(pair_counts, compute_label_sizes(corpus))), k
    )
    selected_terms = selection.groupBy("category").agg(
        collect_list("term").alias("selected")
    )
    norms = (
        pair_counts.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(sqrt(F.sum(F.pow("a", 2))).alias("length"))
    )
    categories = _index_categories(norms.join(selected_terms, "category", "left"))
    unit_vectors = pair_counts.join(categories, "category").withColumn(
        "weight", expr("a / length")
    )

    left, right = (
        categories.selectExpr(
            f"feature AS {index_col}", f"struct(category, selected) AS {struct_col}"
        )
        for index_col, struct_col in (("i", "one"), ("j", "two"))
    )
    category_pairs = (
        right.filter("j > 0")
        .withColumn("i", expr("explode(sequence(0, j - 1))"))
        .join(left, "i")
    )
    shared_selected = array_size(array_intersect("one.selected", "two.selected"))
    return category_pairs.join(
        compute_gram_matrix(unit_vectors, ["term"]), ["i", "j"], "left"
    ).select(
        col("one.category").alias("category_a"),
        col("two.category").alias("category_b"),
        zeroifnull("product").alias("cosine"),
        zeroifnull("shared").alias("shared_terms"),
        zeroifnull(shared_selected).cast("bigint").alias("shared_selected"),
    )


def compute_correspondence_coordinates(
    corpus: DataFrame,
    rule: TermRule,
    axes: int = 2,
    local_categories: int = MAX_LOCAL_FEATURES,
) -> DataFrame:
    """Compute each category's ``coordinate`` on the leading axes of a correspondence analysis.

    The category-by-term table is reduced to a category-by-category Gram matrix, whose size is
    independent of corpus and vocabulary size. Its eigenvalues are the ``inertia`` of the axes,
    except for the trivial one, whose eigenvector consists of the square roots of the masses.
    """
    pair_counts = checkpoint(
        count_documents_by_category_term(corpus.filter("category IS NOT NULL"), rule)
    )
    categories = _index_categories(
        pair_counts.groupBy("category").agg(F.sum("a").alias("total"))
    )
    counts_with_totals = with_term_totals(pair_counts).join(categories, "category")
    gram_matrix = compute_gram_matrix(
        counts_with_totals.withColumn("weight", expr("a / sqrt(double(total) * nt)")),
        ["term"],
    )

    masses = categories.withColumn(
        "mass", col("total") / categories.agg(F.sum("total")).scalar()
    )
    trivial_vector = masses.selectExpr("feature", "sqrt(mass) AS known")
    eigenvectors = compute_leading_eigenvectors(
        gram_matrix, trivial_vector, axes, local_categories
    )
    nonzero_axes = eigenvectors.filter(col("eigenvalue") >= _MIN_SINGULAR_VALUE**2)
    return nonzero_axes.join(masses, "feature").selectExpr(
        "category",
        "axis",
        "mass",
        "eigenvalue AS inertia",
        "loading * sqrt(eigenvalue / mass) AS coordinate",
    )


def _index_categories(categories: DataFrame) -> DataFrame:
    return materialize_lookup_table(
        with_position(categories, ["category"], "feature", start=0)
    )
