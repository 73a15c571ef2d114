"""Word vectors from co-occurrence counts, and nearest-neighbour search.

Each term is represented by its positive pointwise mutual information (PPMI) with its context words
(Levy, Goldberg and Dagan, 2015). The PPMI matrix is reduced by a random projection and a few power
iterations (Halko, Martinsson and Tropp, 2011). All terms and contexts are used, without collecting
the full vocabulary on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    xxhash64,
)

from termsieve.operators.ordering import top_per_group
from termsieve.operators.shards import (
    Shard,
    as_matrix,
    as_vectors,
    in_shards,
    choose_shard_count,
    max_terms_per_shard,
    total,
)
from termsieve.operators.terms import TermRule, term_sequences
from termsieve.runtime import BROADCAST_LIMIT_BYTES, cached, checkpoint

_CONTEXT_SMOOTHING = 0.75
_SIMILARITIES_PER_BATCH = 8_000_000

# PMI is biased towards rare events. Shrinkage halves the weight for a term with this many
# co-occurrences, and also for a pair seen only once (after Pantel and Lin, 2002).
_SHRINKAGE_SUPPORT = 20


def learn_word_vectors(
    corpus: DataFrame,
    rule: TermRule,
    dimensions: int = 48,
    window: int = 2,
    passes: int = 4,
) -> DataFrame:
    """Learn a unit ``vector`` for each ``term`` that co-occurs with another within ``window``."""
    random_init_sql = ", ".join(
        f"float(xxhash64(term, {dim}) / {2.0**63})" for dim in range(dimensions)
    )
    axes, scales = np.eye(dimensions), np.ones(dimensions)
    with ExitStack() as stack:
        with cached(_count_cooccurrences(corpus, rule, window)) as counts:
            pairs = stack.enter_context(
                in_shards(_partition_into_tiles(counts, dimensions), dimensions)
            )
        supports = pairs.sweep(_term_supports)
        mass = total(
            lambda local_supports: (local_supports**_CONTEXT_SMOOTHING).sum(), supports
        )
        vectors = pairs.hold(
            pairs.slots().withColumn("vector", expr(f"array({random_init_sql})"))
        )
        for _ in range(passes):
            sum_contexts = partial(_sum_context_vectors, basis=axes * scales, mass=mass)
            vectors = pairs.sweep(sum_contexts, vectors, supports, finish=np.float32)
            axes, scales = _principal_axes(vectors, dimensions)
        term_vectors = pairs.table("vector array<float>", vectors)

    @arrow_udf("array<float>")
    def project_to_unit_vectors(column: pa.Array) -> pa.Array:
        points = as_matrix(column) @ (axes * np.sqrt(scales))
        return as_vectors(
            points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-99)
        )

    return term_vectors.withColumn("vector", project_to_unit_vectors("vector"))


def nearest_terms(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the exact ``k`` nearest other terms for each query ``term``, as ``neighbour``.

    Both inputs must be materialized tables of unit vectors. Queries are split into blocks by
    estimated size and broadcast one block at a time. Each task multiplies the block by its local
    candidates and emits only the top matches per query.
    """
    query_bytes = queries.agg(F.sum(octet_length("term") + 8 * size("vector"))).first()[
        0
    ]
    num_blocks = math.ceil((query_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("term"), lit(num_blocks))
    results = [
        _search_block(queries.filter(block_id == i), candidates, k)
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, results)


def expand_selection(
    selection: DataFrame, vectors: DataFrame, k: int, neighbours: int = 10
) -> DataFrame:
    """Suggest the ``k`` unselected terms most similar to each category's overused terms.

    Each overused term casts a similarity-weighted vote for its nearest ``neighbours``. ``affinity``
    is the sum of a candidate's votes, and ``closest_to`` is the most similar voting term.
    """
    term_vectors = checkpoint(vectors)
    seed_terms = selection.filter("excess > 0").select("category", "term")
    nearest = nearest_terms(
        term_vectors.join(seed_terms, "term", "semi"), term_vectors, neighbours
    )
    votes = nearest.join(seed_terms, "term").selectExpr(
        "category",
        "neighbour AS term",
        "struct(similarity, term AS closest_to) AS vote",
    )
    suggestions = (
        votes.join(selection, ["category", "term"], "anti")
        .groupBy("category", "term")
        .agg(F.sum("vote.similarity").alias("affinity"), F.max("vote").alias("best"))
    )
    return top_per_group(
        suggestions, ["category"], [desc("affinity"), "term"], k
    ).select(
        "category", "rank", "term", "affinity", "best.closest_to", "best.similarity"
    )


def _count_cooccurrences(corpus: DataFrame, rule: TermRule, window: int) -> DataFrame:
    return (
        term_sequences(corpus.select("text"), rule)
        .withColumn("distance", explode(sequence(lit(1), lit(window))))
        .selectExpr(
            "inline(arrays_zip(terms, slice(terms, distance + 1, size(terms)))) AS (x, y)"
        )
        .filter("x <> y")
        .groupBy(least("x", "y").alias("one"), greatest("x", "y").alias("two"))
        .count()
    )


def _partition_into_tiles(counts: DataFrame, dimensions: int) -> DataFrame:
    """Hash terms into buckets and assign one partition to each unordered pair of buckets.

    A term's vector is then sent to at most one shard per bucket, regardless of its neighbour count.
    """
    endpoints = counts.select(explode(array("one", "two")).alias("term"))
    num_endpoints, num_terms = endpoints.agg(
        count("*"), approx_count_distinct("term")
    ).first()
    buckets_for_pairs = math.isqrt(
        2 * choose_shard_count(counts.sparkSession, num_endpoints // 2)
    )
    num_buckets = max(
        buckets_for_pairs, math.ceil(2 * num_terms / max_terms_per_shard(dimensions))
    )
    bucket_ids = [pmod(xxhash64(column), lit(num_buckets)) for column in ("one", "two")]
    high = greatest(*bucket_ids)
    low = least(*bucket_ids)
    tile_id = (high * (high + 1) / 2 + low).cast("int")
    tiled = counts.repartitionById(num_buckets * (num_buckets + 1) // 2, tile_id)
    return tiled.select(array("one", "two").alias("terms"), "count")


def _term_supports(shard: Shard) -> np.ndarray:
    """Return each term's total co-occurrence count in the shard."""
    sums = np.zeros(shard.size)
    for term_indices, _, counts in shard.blocks():
        np.add.at(sums, term_indices, counts.repeat(2).astype(np.float64))
    return sums


def _weighted_contexts(
    shard: Shard, supports: np.ndarray, mass: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield term indices, context indices and PPMI weights for both directions of each pair."""
    context_probs = supports**_CONTEXT_SMOOTHING / mass
    for term_indices, _, counts in shard.blocks():
        left = term_indices[::2]
        right = term_indices[1::2]
        min_support = np.minimum(supports[left], supports[right])
        shrinkage = (
            counts / (counts + 1) * min_support / (min_support + _SHRINKAGE_SUPPORT)
        )
        for terms, contexts in ((left, right), (right, left)):
            weights = np.float32(
                shrinkage * np.log(counts / supports[terms] / context_probs[contexts])
            )
            positive = weights > 0
            yield terms[positive], contexts[positive], weights[positive]


def _sum_context_vectors(
    shard: Shard,
    vectors: np.ndarray,
    supports: np.ndarray,
    basis: np.ndarray,
    mass: float,
) -> np.ndarray:
    """Return the weighted sum of each term's context vectors, projected onto ``basis``."""
    ppmi_blocks = list(_weighted_contexts(shard, supports, mass))
    sums = np.zeros(vectors.T.shape)
    for dim_values, dim_sums in zip(map(np.float64, vectors.T), sums):
        for terms, contexts, weights in ppmi_blocks:
            np.add.at(dim_sums, terms, dim_values.take(contexts) * weights)
    return np.concatenate(
        [np.float32(chunk @ basis) for chunk in np.array_split(sums.T, len(basis))]
    )


def _principal_axes(
    vectors: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes of the vectors and the whitening scale for each axis.

    Only ``dimensions`` by ``dimensions`` Gram matrices are collected to the driver.
    """

    def compute_partial_gram(local_vectors: np.ndarray) -> np.ndarray:
        points = local_vectors.astype(np.float64)
        return points.T @ points

    gram_matrix = np.zeros((dimensions, dimensions)) + total(
        compute_partial_gram, vectors
    )
    eigenvalues, axes = np.linalg.eigh(gram_matrix)
    return axes, np.maximum(eigenvalues, 1e-9 * eigenvalues.max() or 1) ** -0.5


def _search_block(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        queries.select("term", "vector").toArrow()
    )

    def find_top_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, vectors = (
            column.combine_chunks() for column in broadcast_queries.value.columns
        )
        for unsorted_batch in batches:
            batch = unsorted_batch.sort_by("term")
            candidate_vectors = as_matrix(batch["vector"])
            step = max(_SIMILARITIES_PER_BATCH // len(candidate_vectors), 1)
            for start in range(0, len(terms), step):
                # Rounding error varies with matrix position; downcast so that equal vectors tie.
                dot_products = (
                    as_matrix(vectors.slice(start, step)).astype(np.float64)
                    @ candidate_vectors.T
                )
                similarity = dot_products.astype(candidate_vectors.dtype)
                query_idx, candidate_idx = _top_k_per_row(similarity, k + 1)
                yield pa.record_batch(
                    {
                        "term": terms.take(query_idx + start),
                        "neighbour": batch["term"].take(candidate_idx),
                        "similarity": similarity[query_idx, candidate_idx].astype(
                            np.float64
                        ),
                    }
                )

    schema = "term string, neighbour string, similarity double"
    matches = candidates.select("term", "vector").mapInArrow(find_top_matches, schema)
    order = [desc("similarity"), "neighbour"]
    try:
        return checkpoint(
            top_per_group(matches.filter("term <> neighbour"), ["term"], order, k)
        )
    finally:
        broadcast_queries.destroy()


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` largest values, breaking ties by lowest column."""
    k = min(k, values.shape[1])
    threshold = np.partition(values, -k, axis=1)[:, [-k]]
    above = values > threshold
    tied = values == threshold
    remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (tied & (tied.cumsum(axis=1) <= remaining)))
