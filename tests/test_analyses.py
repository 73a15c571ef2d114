"""Test analyses that have no SQL equivalent against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from termsieve.operators import centrality, gram
from termsieve.operators.categories import compute_correspondence_coordinates
from termsieve.operators.components import connected_components
from termsieve.operators.stability import compute_leave_one_out_stability
from termsieve.plans import contrasts, dictionary
from termsieve.plans.inputs import load_reviews_and_rule
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows


def test_significant_terms(spark, data_dir):
    scores = sorted(
        brute_force.scores(brute_force.reviews(data_dir)), key=lambda s: -s.chi2
    )
    p_values = [math.erfc(math.sqrt(score.chi2 / 2)) for score in scores]
    n_significant = max(
        i for i, p in enumerate(p_values, 1) if p <= 0.01 * i / len(scores)
    )
    expected = [
        (s.category, s.term, float(s.chi2), math.log10(p), s.a * s.n > s.nc * s.nt)
        for s, p in zip(scores[:n_significant], p_values)
    ]
    assert_rows_equal(contrasts.significant_terms(spark, data_dir).collect(), expected)


def test_covering_terms(spark, data_dir):
    documents = brute_force.reviews(data_dir)
    expected = []
    for category, selected in brute_force.selection(documents).items():
        uncovered = category_docs = [
            doc for doc in documents if doc.category == category
        ]
        for step in range(1, 11):
            neg_gain, term = min(
                (-sum(s.term in doc.terms for doc in uncovered), s.term)
                for s in selected
            )
            uncovered = [doc for doc in uncovered if term not in doc.terms]
            if neg_gain:
                expected.append(
                    (
                        category,
                        step,
                        term,
                        -neg_gain,
                        len(category_docs) - len(uncovered),
                    )
                )
    assert_rows_equal(dictionary.covering_terms(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("k", [1, 4])
def test_stability_does_not_prune_terms_selected_in_any_fold(spark, small_dir, k):
    documents = brute_force.reviews(small_dir)

    def compute_ranks(docs):
        rankings = brute_force.selection(docs, k).values()
        return {
            score[:2]: rank
            for ranked in rankings
            for rank, score in enumerate(ranked, 1)
        }

    ranks_by_fold = [
        compute_ranks([doc for doc in documents if doc.doc_id % 3 != fold])
        for fold in range(3)
    ]
    expected = []
    for pair, rank in compute_ranks(documents).items():
        pair_ranks = [
            fold_ranks[pair] for fold_ranks in ranks_by_fold if pair in fold_ranks
        ]
        expected.append(
            (*pair, rank, 3, len(pair_ranks), max(pair_ranks, default=None))
        )
    inputs = load_reviews_and_rule(spark, small_dir, period=col("review_id") % 3)
    assert_rows_equal(compute_leave_one_out_stability(*inputs, k).collect(), expected)


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
        )
    return components


def test_term_groups(spark, data_dir):
    terms = brute_force.dictionary(brute_force.reviews(data_dir))
    terms_by_doc = [
        sorted(terms & set(doc.terms)) for doc in brute_force.reviews(data_dir)
    ]
    term_counts = Counter(term for doc_terms in terms_by_doc for term in doc_terms)
    pair_counts = Counter(
        pair for doc_terms in terms_by_doc for pair in combinations(doc_terms, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 3 and 11 * n >= term_counts[a] + term_counts[b]
    ]
    expected = [
        (term, min(group), len(group))
        for term, group in find_connected_components(terms, edges).items()
    ]
    assert edges
    assert_rows_equal(dictionary.term_groups(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("edges_per_task", [0, 30, 1_000])
def test_connected_components_of_long_path_and_star_graphs(spark, edges_per_task):
    nodes = random.Random(1).sample(range(1_000), 150)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], leaf) for leaf in nodes[101:148]),
        nodes[148:],
    ]
    edges_df = spark.createDataFrame(edges, "i bigint, j bigint")
    actual = defaultdict(set)
    for node, component in connected_components(edges_df, edges_per_task).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        find_connected_components(nodes, edges).values()
    )
    assert all(component in members for component, members in actual.items())


def compute_expected_centralities(data_dir: str) -> list[tuple]:
    edges_by_category = defaultdict(list)
    for _, category, terms in brute_force.reviews(data_dir):
        if category is not None:
            edges_by_category[category] += [
                pair for pair in pairwise(terms) if pair[0] != pair[1]
            ]
    expected = []
    for category, edges in edges_by_category.items():
        term_index = {
            term: i for i, term in enumerate({term for pair in edges for term in pair})
        }
        weights = np.zeros((len(term_index), len(term_index)), int)
        for src, dst in edges:
            weights[
                [term_index[src], term_index[dst]], [term_index[dst], term_index[src]]
            ] += 1
        weighted_degree = weights.sum(axis=0)
        coefficients = np.eye(len(term_index)) - 0.85 * weights / weighted_degree
        pagerank = np.linalg.solve(coefficients, np.full(len(term_index), 0.15))
        expected += [
            (category, t, int(weighted_degree[i]), float(pagerank[i]))
            for t, i in term_index.items()
        ]
    return expected


def test_term_centrality(spark, data_dir):
    actual = dictionary.term_centrality(spark, data_dir).collect()
    assert_rows_equal(actual, compute_expected_centralities(data_dir), rel=1e-7)


def test_centrality_is_unchanged_when_adjacency_lists_are_split(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(centrality, "_NEIGHBOURS_PER_ROW", 4)
    edges_df = centrality.build_adjacency_edges(*load_reviews_and_rule(spark, odd_dir))
    assert_rows_equal(
        centrality.centrality(edges_df).collect(),
        compute_expected_centralities(odd_dir),
        rel=1e-7,
    )


def assert_is_correspondence_map(actual: list[tuple], data_dir: str) -> None:
    documents = [
        doc for doc in brute_force.reviews(data_dir) if doc.category is not None
    ]
    counts = Counter(
        (doc.category, term) for doc in documents for term in set(doc.terms)
    )
    categories, terms = (sorted(set(labels)) for labels in zip(*counts))
    proportions = (
        np.array([[counts[c, t] for t in terms] for c in categories]) / counts.total()
    )
    row_masses = proportions.sum(axis=1)
    expected_proportions = np.outer(row_masses, proportions.sum(axis=0))
    left_vectors, singular_values, _ = np.linalg.svd(
        (proportions - expected_proportions) / np.sqrt(expected_proportions), False
    )

    for axis in (0, 1):
        names, _, masses, inertias, coordinates = zip(*actual[axis::2])
        expected = left_vectors[:, axis] * singular_values[axis] / np.sqrt(row_masses)
        assert list(names) == categories and masses == pytest.approx(row_masses)
        assert inertias == pytest.approx([singular_values[axis] ** 2] * len(categories))
        sign = np.sign(expected @ coordinates)
        assert coordinates == pytest.approx(sign * expected, abs=1e-7)


def test_category_map(spark, data_dir):
    assert_is_correspondence_map(
        collect_sorted_rows(dictionary.category_map(spark, data_dir)), data_dir
    )


def test_join_based_category_map_matches_local_result(spark, odd_dir):
    result_df = compute_correspondence_coordinates(
        *load_reviews_and_rule(spark, odd_dir), local_categories=2
    )
    assert_is_correspondence_map(collect_sorted_rows(result_df), odd_dir)
    assert_rows_equal(
        result_df.collect(), dictionary.category_map(spark, odd_dir).collect(), rel=1e-6
    )


@pytest.mark.parametrize("local_categories", [0, 10])
def test_identical_term_distributions_produce_no_axes(
    make_corpus, rule, local_categories
):
    corpus = make_corpus([("x", "aa bb"), ("y", "aa bb"), ("y", "bb aa")])
    assert compute_correspondence_coordinates(
        corpus, rule, local_categories=local_categories
    ).isEmpty()


@pytest.mark.parametrize(
    ("width", "filled"), [(6, 4), (300, 3)], ids=["crowded", "sparse"]
)
def test_gram_matrix_matches_matrix_product_when_buffer_fills(
    spark, monkeypatch, width, filled
):
    monkeypatch.setattr(gram, "_BUFFERED_CELLS", 16)
    rng = np.random.default_rng(width)
    matrix = np.zeros((200, width))
    for row in matrix:
        row[rng.choice(width, filled)] = rng.choice([-1.0, 1.0, 2.5], filled)
    entries = [(int(r), int(c), float(matrix[r, c])) for r, c in zip(*matrix.nonzero())]
    gram_df = gram.compute_gram_matrix(
        spark.createDataFrame(entries, ["row", "feature", "weight"]), ["row"]
    )
    nonzero_mask = (matrix != 0).astype(int)
    pair_counts = np.triu(nonzero_mask.T @ nonzero_mask)
    products = matrix.T @ matrix
    assert collect_sorted_rows(gram_df) == [
        (i, j, pair_counts[i, j], products[i, j])
        for i, j in zip(*pair_counts.nonzero())
    ]
