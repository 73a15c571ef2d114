"""Test KD-tree vector search against brute-force scoring of every row."""

from __future__ import annotations

import math
import random
from operator import mul

import numpy as np
import pytest

from termsieve.llm import queries
from termsieve.llm.kd_tree import NO_ID, NO_SCORE, QueryBatch, build_tree, search_tree
from termsieve.llm.vector_search import top_inner_products
from tests.llm import corpora
from tests.support import in_order, collect_sorted_rows

SCHEMA = "vec_id bigint, v array<bigint>"


def brute_force_knn(vectors, query_vectors, k):
    results = []
    for query_id, query in {
        (vec_id, tuple(vector)) for vec_id, vector in query_vectors
    }:
        scores = sorted(
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return in_order(results)


def search(spark, vectors, query_vectors, k, **search_options):
    input_dfs = [
        corpora.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        for rows in (vectors, query_vectors)
    ]
    return collect_sorted_rows(
        top_inner_products(*input_dfs, k, vector_col="v", **search_options)
    )


@pytest.mark.parametrize("width, largest", [(2, 3), (12, 200), (3, 10**9)])
def test_sharded_search_handles_ties_and_heavily_duplicated_vector(
    spark, width, largest
):
    rng = random.Random(width)
    points = [
        [rng.randint(-largest, largest) for _ in range(width)] for _ in range(400)
    ]
    vectors = list(zip(rng.sample(range(-500, 500), 600), points + points[:1] * 200))
    actual = search(
        spark, vectors, vectors[::9], 7, shard_rows=110, block_rows=20, leaf_size=4
    )
    assert actual == brute_force_knn(vectors, vectors[::9], 7)


def test_handles_duplicate_rows_mixed_dimensions_and_empty_shards(spark):
    vectors = [
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, [-1, 5, 7]),
        (1, [0, 4]),
        *[(5, [1, 1])] * 30,
    ]
    assert search(spark, vectors, vectors, 4, shard_rows=2) == brute_force_knn(
        vectors, vectors, 4
    )


def test_skips_invalid_rows_and_returns_all_matches_when_fewer_than_k(spark, folder_of):
    valid_rows = [(0, [0.5, -0.01]), (20, [-0.26, 1.0]), (3, [0.0, 0.0])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 0.0],
        [1e30, 0.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *((40 + 20 * i, v) for i, v in enumerate(invalid_vectors)),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    data_dir = folder_of(embeddings=embeddings_df)
    vectors = [(0, [32, -1]), (20, [-17, 64]), (3, [0, 0])]
    assert collect_sorted_rows(
        queries.nearest_embeddings(spark, data_dir)
    ) == brute_force_knn(vectors, vectors[:2], 20)


def test_empty_inputs_return_no_rows(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []


def test_bounding_boxes_prune_most_rows_and_propagated_lower_bound_prunes_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-999, 999, (8000, 3))
    query_vectors = rng.integers(-999, 999, (20, 3))
    tree = build_tree(np.arange(8000), vectors, 16)
    query_ids = np.arange(20)
    query_batch = QueryBatch(
        query_ids, query_ids, query_vectors, np.full(20, NO_SCORE), np.full(20, NO_ID)
    )
    scores, _, n_scored = search_tree(tree, query_batch, 5, skip_own=False)
    assert (scores == -np.sort(-query_vectors @ vectors.T)[:, :5]).all()
    assert n_scored < 0.1 * 20 * 8000
    assert (
        search_tree(tree, query_batch._replace(floor_scores=scores[:, -1]), 5, False)[2]
        < n_scored / 2
    )
