"""Two-word phrases (bigrams): adjacent terms with no filtered-out token between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    substring_index,
)

from termsieve.functions.text import distinct_terms, bigrams
from termsieve.operators.ordering import top_overall
from termsieve.operators.scoring import (
    compute_label_sizes,
    with_marginals,
    score,
    with_corpus_total,
)
from termsieve.operators.selection import DEFAULT_TOP_K, top_terms
from termsieve.operators.terms import TermRule, term_slots
from termsieve.runtime import checkpoint, join_totals, materialize_lookup_table


def explode_phrases(
    corpus: DataFrame, rule: TermRule, repeats: bool = False
) -> DataFrame:
    """Explode phrases into ``term`` rows, deduplicated per document unless ``repeats`` is set."""
    phrases = bigrams("slots")
    exploded = explode(phrases if repeats else distinct_terms(phrases))
    phrase_rows = term_slots(corpus, rule).withColumn("term", exploded)
    return phrase_rows.filter("term IS NOT NULL").drop("slots")


def select_phrases(
    corpus: DataFrame, rule: TermRule, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select the ``k`` phrases that best distinguish each category.

    Most phrases are rare, so partial aggregation barely reduces the shuffle. Shuffled rows
    therefore carry a numeric category ID, and the name is joined back only to the selected rows.
    """
    categories = corpus.select("category").distinct()
    category_ids = materialize_lookup_table(
        categories.withColumn("category_id", monotonically_increasing_id())
    )
    encoded = corpus.select("category", "text").join(category_ids, "category", "left")
    phrases = explode_phrases(encoded.drop("category"), rule)
    pairs = phrases.groupBy("category_id", "term").agg(count("*").alias("a"))
    scores = score(
        with_marginals(
            pairs, compute_label_sizes(encoded, "category_id"), "category_id"
        )
    )
    return category_ids.join(top_terms(scores, k, ["category_id"]), "category_id").drop(
        "category_id"
    )


def find_collocations(
    corpus: DataFrame, rule: TermRule, k: int, min_occurrences: int
) -> DataFrame:
    """Return the top ``k`` phrases by chi-squared among those more frequent than chance.

    Here the contingency table counts phrase occurrences: those that start with the first term
    against those that end with the second.
    """
    phrase_counts = (
        explode_phrases(corpus.select("text"), rule, repeats=True)
        .groupBy("term")
        .count()
    )
    phrases = checkpoint(
        phrase_counts.select(
            substring_index("term", " ", 1).alias("first_term"),
            substring_index("term", " ", -1).alias("second_term"),
            col("count").alias("a"),
        )
    )
    frequent = phrases.filter(col("a") >= min_occurrences)
    for key, marginal in (("first_term", "nc"), ("second_term", "nt")):
        frequent = join_totals(
            frequent, phrases.groupBy(key).agg(F.sum("a").alias(marginal)), [key]
        )
    scores = score(with_corpus_total(frequent, phrases.agg(F.sum("a").alias("n"))))
    top_phrases = top_overall(
        scores.filter("excess > 0"), [desc("chi2"), "first_term", "second_term"], k
    )
    return top_phrases.selectExpr(
        "rank", "first_term", "second_term", "a AS occurrences", "chi2"
    )
