"""Test the error bounds of approximate queries against exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from termsieve.operators import sketches
from termsieve.plans import estimates, selection
from termsieve.plans.inputs_sql import FEED, terms_ctes
from tests import brute_force
from tests.examples import SIX_DOCUMENTS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_vocabulary_size(spark, data_dir):
    exact = defaultdict(set, {("corpus", None): set()})
    for _, category, terms in brute_force.reviews(data_dir):
        exact["category", category].update(terms)
        exact["corpus", None].update(terms)
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            estimates.approx_vocabulary_size(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for key, terms in exact.items():
        assert abs(estimated[key] - len(terms)) <= (
            max(0.05 * len(terms), 2) if terms else 0
        )


def assert_frequent_words(estimated: dict[str, int], exact: Counter) -> None:
    total = exact.total()
    assert {
        word for word, count in exact.items() if count >= total / 1_000
    } <= estimated.keys()
    for word, estimate in estimated.items():
        assert abs(estimate - exact[word]) <= total / 2_000 <= exact[word]


def test_frequent_words(spark, data_dir):
    lines = brute_force.table(data_dir, "text_lines")
    exact = Counter(word for row in lines for word in brute_force.words(row["line"]))
    assert_frequent_words(
        dict(estimates.approx_frequent_words(spark, data_dir).collect()), exact
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    # "common" makes up exactly 0.1% of the words, and "rare" just under 0.05%.
    word_expr = """CASE WHEN id % 1000 = 0 THEN 'common' WHEN id % 2000 = 1 AND id > 1 THEN 'rare'
                   ELSE translate(string(id), '0123456789', 'abcdefghij') END AS line"""
    lines_df = spark.range(600_000, numPartitions=6).selectExpr(word_expr)
    estimated = dict(sketches.find_frequent_words(lines_df, 1_000).collect())
    assert estimated.keys() == {"common"} and abs(estimated["common"] - 600) <= 300


def test_document_frequency(spark, data_dir):
    exact = Counter(
        term for doc in brute_force.reviews(data_dir) for term in set(doc.terms)
    )
    _, query_terms = run_sql(
        f"{terms_ctes(FEED)} SELECT DISTINCT term FROM terms", data_dir
    )
    estimated = dict(estimates.approx_document_frequency(spark, data_dir).collect())
    assert estimated.keys() == {term for (term,) in query_terms}
    errors = [estimate - exact[term] for term, estimate in estimated.items()]
    assert all(error >= 0 for error in errors)
    assert (
        sum(error > math.ceil(exact.total() / 100_000) for error in errors)
        <= len(errors) / 100
    )


def test_sketches_are_mergeable_across_batches(spark, make_corpus, rule):
    batches = make_corpus(SIX_DOCUMENTS[::2]), make_corpus(SIX_DOCUMENTS[1::2])
    left_df, right_df = (
        sketches.build_vocabulary_sketches(batch, rule) for batch in batches
    )
    sizes = collect_sorted_rows(
        sketches.estimate_vocabulary_sizes(left_df.union(right_df)),
        "category",
        "vocabulary",
    )
    assert sizes == [(None, 8), ("books", 4), ("tools", 4), ("toys", 3)]
    left_df, right_df = (
        sketches.build_count_min_sketch(batch, rule) for batch in batches
    )
    query_terms_df = spark.createDataFrame([("great",), ("unseen",)], "term string")
    estimated_df = sketches.estimate_frequencies(
        query_terms_df, left_df.union(right_df)
    )
    assert collect_sorted_rows(estimated_df) == [("great", 3), ("unseen", 0)]


def test_score_quantiles(spark, data_dir):
    exact = defaultdict(list)
    for score in brute_force.scores(brute_force.reviews(data_dir)):
        exact[score.category].append(float(score.chi2))
    quantiles = collect_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (c, p) for c in sorted(exact) for p in (50, 90, 99)
    ]
    for category, percentile, count, threshold in quantiles:
        scores = exact[category]
        assert count == len(scores) and threshold in scores
        assert (
            100 * sum(score < threshold for score in scores)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(score <= threshold for score in scores)
            >= (percentile - 0.5) * count
        )


def test_ten_percent_sample_is_deterministic_and_representative(spark, data_dir):
    exact = {
        score[:2]: score for score in brute_force.scores(brute_force.reviews(data_dir))
    }
    first_run, second_run = (
        collect_sorted_rows(selection.sampled_distinctive_terms(spark, data_dir))
        for _ in range(2)
    )
    assert first_run == second_run and bool(first_run) == bool(exact)
    for category, _, term, chi2, n, nc, nt, a in first_run:
        assert chi2 == float(brute_force.chi_squared(a, nc, nt, n))
        for sample_count, full_count in zip((a, nc, nt, n), exact[category, term][3:]):
            assert abs(sample_count - full_count / 10) <= 6 + 6 * math.sqrt(
                full_count / 10
            )


def test_sample_has_high_recall_for_top_pairs(spark, large_dir):
    rankings = brute_force.selection(brute_force.reviews(large_dir), k=10).values()
    top_pairs = {score[:2] for ranked in rankings for score in ranked if score.a >= 200}
    sampled_pairs = collect_sorted_rows(
        selection.sampled_distinctive_terms(spark, large_dir), "category", "term"
    )
    assert top_pairs and len(top_pairs.intersection(sampled_pairs)) >= 0.8 * len(
        top_pairs
    )
