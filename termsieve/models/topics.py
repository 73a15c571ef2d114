"""Probabilistic latent semantic analysis (PLSA) with a background model (Zhai et al., 2004)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, expr, get, lit

from termsieve.operators.counts import count_documents_by_category_term
from termsieve.operators.ordering import top_per_group
from termsieve.operators.shards import Shard, in_shards, total, transform_vectors
from termsieve.operators.terms import TermRule, term_sequences
from termsieve.runtime import checkpoint

_SMOOTHING = 0.01
_STEPS_PER_DOCUMENT = 6

# Small enough for a block's working arrays to fit in the CPU cache.
_CELLS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class Topics:
    """The top terms per topic and the topic mixture per category.

    ``terms`` has columns topic, rank, term and weight. ``mixes`` has topic, category and weight.
    """

    terms: DataFrame
    mixes: DataFrame


def learn_topics(
    corpus: DataFrame,
    rule: TermRule,
    topics: int = 20,
    leading_terms: int = 10,
    passes: int = 20,
    background: float = 0.8,
    seed: int = 0,
) -> Topics:
    """Fit a topic model on all terms in the corpus and compute each category's topic mixture.

    A fraction ``background`` of each document's distinct terms is drawn from the corpus-wide
    distribution, which keeps common words out of the topics. The rest comes from the document's
    own topic mixture. Each of the ``passes`` expectation-maximisation iterations scans all
    documents, and the model stays distributed across the cluster. Categories do not affect the fit.

    A term's weight is its probability within the topic. A category's mixture allocates its term
    counts to topics in the model's proportions for each term, and is normalized to sum to 1.
    """
    category_term_counts = checkpoint(count_documents_by_category_term(corpus, rule))
    doc_frequencies = category_term_counts.groupBy("term").agg(F.sum("a").alias("nt"))
    # Each term's vector holds its expected count per topic, followed by its total count.
    random_count_exprs = [
        f"nt * exp(1.5 * xxhash64(term, {seed}, {topic}) / {2.0**63})"
        for topic in range(topics)
    ]
    initial_counts = expr(f"array({', '.join(random_count_exprs)}, nt)::array<float>")
    sequences = term_sequences(corpus.select("text"), rule)
    # Keep the shard count low, since every pass sends each shard the vectors for its terms.
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    distinct_terms = sequences.select(array_distinct("terms").alias("terms")).coalesce(
        parallelism
    )
    with in_shards(distinct_terms, topics + 1, _CELLS_PER_BLOCK) as sharded_docs:
        slots = sharded_docs.slots().join(doc_frequencies, "term")
        vectors = sharded_docs.hold(slots.withColumn("vector", initial_counts))
        for _ in range(passes):
            e_step = partial(
                _expected_topic_counts,
                totals=_topic_totals(vectors, topics),
                background=background,
            )
            # Adding the smoothing rounds away the many near-zero values, improving compression.
            smoothed = transform_vectors(lambda counts: counts + _SMOOTHING, vectors)
            vectors = sharded_docs.sweep(e_step, smoothed, finish=np.float32)
        expected_counts = sharded_docs.table("vector array<float>", vectors)

    smoothed_count = col("uses") + _SMOOTHING
    explode_topics_sql = f"posexplode(slice(vector, 1, {topics})) AS (topic, uses)"
    weight = smoothed_count / get(lit(_topic_totals(vectors, topics)), "topic")
    topic_terms = expected_counts.selectExpr(
        "*", f"vector[{topics}] AS nt", explode_topics_sql
    ).withColumn("weight", weight)
    top_terms = top_per_group(
        topic_terms, ["topic"], [desc("weight"), "term"], leading_terms
    )
    mixtures = (
        category_term_counts.join(topic_terms, "term")
        .groupBy("topic", "category")
        .agg(F.sum(col("a") * smoothed_count / col("nt")).alias("uses"))
        .selectExpr(
            "topic",
            "category",
            "uses / sum(uses) OVER (PARTITION BY category) AS weight",
        )
    )
    return Topics(top_terms.select("topic", "rank", "term", "weight"), mixtures)


def _topic_totals(vectors: DataFrame, topics: int) -> np.ndarray:
    sums = total(
        lambda counts: (counts.astype(np.float64) + _SMOOTHING).sum(axis=0), vectors
    )
    return np.zeros(topics + 1) + sums


def _expected_topic_counts(
    shard: Shard, smoothed: np.ndarray, totals: np.ndarray, background: float
) -> np.ndarray:
    """Fit each document's topic mixture, then accumulate expected counts per term and topic."""
    term_probs = (smoothed / totals).astype(np.float32, order="C")
    expected_counts = np.zeros((len(totals), shard.size))
    for term_indices, doc_lengths in shard.blocks():
        probs = term_probs.take(term_indices, axis=0).T.copy()
        doc_starts = doc_lengths.cumsum() - doc_lengths
        topic_probs = probs[:-1]
        background_weights = probs[-1] * (background / (1 - background))
        doc_topic_counts = np.ones((len(topic_probs), len(doc_lengths)), np.float32)
        for _ in range(_STEPS_PER_DOCUMENT):
            posteriors = np.repeat(
                doc_topic_counts / doc_topic_counts.sum(axis=0) + 1e-9,
                doc_lengths,
                axis=1,
            )
            posteriors *= topic_probs
            posteriors /= posteriors.sum(axis=0) + background_weights
            doc_topic_counts = np.add.reduceat(posteriors, doc_starts, axis=1)
        for counts, increments in zip(
            expected_counts, (*posteriors.astype(np.float64), 1.0)
        ):
            np.add.at(counts, term_indices, increments)
    return expected_counts.T.astype(np.float32, order="C")
