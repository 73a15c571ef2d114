"""Bounded-size sketches that can be merged across batches, and estimates derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from termsieve.operators.counts import explode_words
from termsieve.operators.terms import TermRule, explode_terms

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14

# By Markov's inequality, a count-min estimate exceeds the true count by more than
# 1e-5 of the total with a probability below (1e5 / 2**20)**3, or 0.09 percent.
_COUNT_MIN_DEPTH = 3
_COUNT_MIN_WIDTH = 2**20

# A frequent-items sketch has a maximum error of 3.5 / slots of the total and a 3/4 load factor.
_SKETCH_CAPACITY_FACTOR = 8
_MERGE_GROUPS = 256

_QUANTILE_ACCURACY = 10_000


def build_vocabulary_sketches(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct terms in each category."""
    terms = explode_terms(corpus, rule, repeats=True, mark_documents=True)
    return terms.groupBy("category").agg(
        hll_sketch_agg("term", _HLL_PRECISION_BITS).alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Merge sketches across batches to estimate per-category and corpus vocabulary sizes."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("vocabulary")
    category_sizes = sketches.groupBy("category").agg(
        lit("category").alias("scope"), estimate
    )
    corpus_size = sketches.agg(lit("corpus").alias("scope"), estimate)
    sizes = category_sizes.unionByName(corpus_size, allowMissingColumns=True)
    return sizes.select("scope", "category", "vocabulary")


def find_frequent_words(lines: DataFrame, one_in: int) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / one_in``, with a count ``estimate``.

    There are no false negatives, no word below half the threshold is reported, and the error is
    under half the threshold. Each task keeps a frequent-items sketch instead of per-word counts.
    Sketches are merged in two stages, so no single task receives one from every other task.
    """
    max_items_tracked = _SKETCH_CAPACITY_FACTOR * one_in
    partial_sketches = (
        explode_words(lines)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Without a grouping key, Spark fails on the empty sketch of a task that received no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("words").alias("words"),
    )
    top_words = merged.selectExpr(
        "words",
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, estimate)",
    )
    return top_words.filter(col("estimate") * one_in >= col("words")).drop("words")


def build_count_min_sketch(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Build a count-min sketch of document frequencies, with columns ``counter`` and ``docs``.

    The result has at most about three million rows. The union of two sketches is a sketch of the
    combined corpora.
    """
    counter_hits = explode_terms(corpus, rule).select(
        explode(_get_counter_indices("term")).alias("counter")
    )
    return counter_hits.groupBy("counter").agg(count("*").alias("docs"))


def estimate_frequencies(terms: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return an upper-bound ``estimate`` of each distinct term's document frequency."""
    counters = sketch.groupBy("counter").agg(F.sum("docs").alias("docs"))
    lookup_keys = (
        terms.select("term")
        .distinct()
        .withColumn("counter", explode(_get_counter_indices("term")))
    )
    term_counters = lookup_keys.join(counters, "counter", "left")
    return term_counters.groupBy("term").agg(
        F.min(zeroifnull("docs")).alias("estimate")
    )


def estimate_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each category's score at each ``percentile``, within 0.01 percent rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = scores.groupBy("category").agg(
        count("*").alias("scored_terms"),
        percentile_approx("chi2", quantiles, _QUANTILE_ACCURACY).alias("threshold"),
    )
    zipped = arrays_zip(lit(list(percentiles)).alias("percentile"), "threshold")
    exploded = summary.select("category", "scored_terms", inline(zipped))
    return exploded.select("category", "percentile", "scored_terms", "threshold")


def _get_counter_indices(term_col: str) -> Column:
    """Return the term's flattened counter index for each row of the sketch."""
    width = _COUNT_MIN_WIDTH
    hashes = (xxhash64(lit(row), term_col) for row in range(_COUNT_MIN_DEPTH))
    return array(
        *[row * width + pmod(value, lit(width)) for row, value in enumerate(hashes)]
    )
