"""Test centrality for categories that span multiple shards."""

import numpy as np

from termsieve.operators import shards
from termsieve.operators.centrality import centrality
from tests.support import assert_rows_equal, shuffling_at_most

LINKS_SCHEMA = "category string, one string, two string, weight bigint"


def test_sharded_centrality_matches_exact_solution_within_shuffle_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "_MOST_LINKS_PER_SHARD", 6000)
    rng = np.random.default_rng(4)
    edges = []
    expected = []
    for category, n_terms in [("", 100), *((f"kind {n}", 100) for n in range(9))]:
        upper = np.triu(rng.choice(3, (n_terms, n_terms), p=[0.7, 0.15, 0.15]), 1)
        edges += [
            (category, f"t {i}", f"t {j}", int(upper[i, j]))
            for i, j in np.argwhere(upper)
        ]
        weights = upper + upper.T
        weighted_degree = weights.sum(axis=0)
        pagerank = np.linalg.solve(
            np.eye(n_terms) - 0.85 * weights / weighted_degree, np.full(n_terms, 0.15)
        )
        expected += [
            (category, f"t {i}", int(weighted_degree[i]), pagerank[i])
            for i in range(n_terms)
        ]
    with shuffling_at_most(spark, 2_200_000):
        actual = centrality(spark.createDataFrame(edges, LINKS_SCHEMA)).collect()
    assert_rows_equal(actual, expected, rel=1e-7)


def test_empty_graph_returns_no_rows(spark):
    assert centrality(spark.createDataFrame([], LINKS_SCHEMA)).isEmpty()
