"""Keyword scores from the term adjacency graph (TextRank; Mihalcea and Tarau, 2004)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    least,
    split,
)

from termsieve.functions.text import array_tail
from termsieve.operators.ordering import with_running_totals
from termsieve.operators.shards import (
    Shard,
    in_shards,
    choose_shard_count,
    total,
    transform_vectors,
)
from termsieve.operators.terms import TermRule, term_sequences
from termsieve.runtime import cached, materialize_lookup_table

DAMPING = 0.85
TOLERANCE = 1e-9

_NEIGHBOURS_PER_ROW = 10_000
_STEPS_PER_TEST = 4


def build_adjacency_edges(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Build per-category edges whose ``weight`` is how often ``one`` and ``two`` are adjacent."""
    sequences = term_sequences(corpus.filter("category IS NOT NULL"), rule)
    bigrams = arrays_zip("terms", array_tail("terms").alias("next"))
    return (
        sequences.select("category", inline(bigrams))
        .filter("terms <> next")
        .groupBy(
            "category",
            least("terms", "next").alias("one"),
            greatest("terms", "next").alias("two"),
        )
        .agg(count("*").alias("weight"))
    )


def centrality(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute each node's ``strength`` and weighted PageRank, which averages 1 per category.

    All categories are iterated together over fixed edge partitions, so each iteration shuffles only
    node values. Large categories, including their high-degree terms, are split across tasks.
    Iteration stops once all changes are within the relative ``tolerance``.
    """

    def count_unconverged(rates: np.ndarray, previous: np.ndarray) -> int:
        return np.count_nonzero(np.abs(rates - previous) > tolerance * rates)

    with ExitStack() as stack:
        with cached(links.select("category", "one", "two", "weight")) as cached_edges:
            edge_counts = cached_edges.groupBy("category").agg(count("*").alias("size"))
            spans = materialize_lookup_table(
                with_running_totals(edge_counts, ["category"], end=col("size"))
            )
            partitioned_edges = _partition_edges_by_category(cached_edges, spans)
            graph = stack.enter_context(
                in_shards(partitioned_edges, 1, cells_per_block=2 * _NEIGHBOURS_PER_ROW)
            )
        strengths = graph.sweep(
            lambda shard: _compute_inflows(shard, np.ones(shard.size))
        )
        # A term's rate is centrality / strength: its PageRank contribution per unit of edge weight.
        previous = rates = transform_vectors(np.reciprocal, strengths)
        for step_sizes in batched(_generate_relaxation_factors(), _STEPS_PER_TEST):
            for step_size in step_sizes:
                apply_step = partial(_apply_relaxation_step, step_size=step_size)
                next_rates = graph.sweep(
                    _compute_inflows,
                    rates,
                    finish=apply_step,
                    beside=[strengths, previous],
                )
                previous, rates = rates, next_rates
            if not total(count_unconverged, rates, previous):
                break
        nodes = graph.table("strength double, rate double", strengths, rates)

    strength_type = links.agg(F.sum("weight")).schema[0].dataType
    span_end, term = (split("term", " ", 2)[part] for part in (0, 1))
    return nodes.join(spans, span_end.cast("bigint") == col("end")).select(
        "category",
        term.alias("term"),
        col("strength").cast(strength_type),
        (col("rate") * col("strength")).alias("centrality"),
    )


def _generate_relaxation_factors() -> Iterator[float]:
    """Yield Chebyshev over-relaxation factors, which cut the iteration count to under a third.

    They apply because the iteration matrix of an undirected graph has real eigenvalues whose
    magnitude is bounded by the damping factor.
    """
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - DAMPING**2 * factor / 4)
        yield factor


def _partition_edges_by_category(links: DataFrame, spans: DataFrame) -> DataFrame:
    """Range-partition edges by category into partitions of roughly equal size.

    Edges never cross categories, so each term appears in few partitions. Terms are prefixed with
    the ``end`` offset of their category's span to make them unique across categories.
    """
    num_edges = spans.agg(F.max("end")).first()[0] or 1
    num_shards = choose_shard_count(links.sparkSession, num_edges)
    position_sql = "end - 1 - pmod(xxhash64(one, two), size)"
    partition_id = expr(
        f"int(({position_sql}) div {math.ceil(num_edges / num_shards)})"
    )
    partitioned_edges = (
        links.join(spans, "category")
        .drop("category")
        .repartitionById(num_shards, partition_id)
    )
    node_keys = [concat_ws(" ", "end", column) for column in ("one", "two")]
    return partitioned_edges.select(
        array(*node_keys).alias("terms"), col("weight").cast("double")
    )


def _compute_inflows(shard: Shard, rates: np.ndarray) -> np.ndarray:
    """Return the weighted sum of neighbour rates for each term."""
    sums = np.zeros(shard.size)
    for term_indices, _, weights in shard.blocks():
        left = term_indices[::2]
        right = term_indices[1::2]
        np.add.at(sums, left, weights * rates.take(right))
        np.add.at(sums, right, weights * rates.take(left))
    return sums


def _apply_relaxation_step(
    inflows: np.ndarray, strengths: np.ndarray, previous: np.ndarray, step_size: float
) -> np.ndarray:
    jacobi_update = (1 - DAMPING + DAMPING * inflows) / strengths
    return previous + step_size * (jacobi_update - previous)
