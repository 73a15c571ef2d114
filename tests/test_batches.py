"""Test that term selection over many small groups uses bounded batches and stays exact."""

import random
import re
from collections import defaultdict

import pytest

from termsieve.operators import batches
from termsieve.operators.contrasts import (
    select_terms_by_author_count,
    select_overused_terms,
)
from tests import brute_force
from tests.support import collect_sorted_rows
from tests.test_execution import get_final_plan

SCHEMA = "doc_id bigint, category string, product string, author string, text string"


def generate_reviews() -> list[tuple]:
    """Generate synthetic reviews with one heavily skewed group, many nulls and duplicate IDs."""
    rng = random.Random(0)
    words = ["the", *(first + second for first in "abcdefg" for second in "abcdefg")]
    names = [None, "", *map(str, range(40))]

    def generate_text() -> str | None:
        return rng.choices([None, "", " ".join(rng.choices(words, k=6))], [1, 1, 10])[0]

    skewed_rows = [
        (i, "books", "bestseller", "prolific", generate_text()) for i in range(1_200)
    ]
    small_group_rows = [
        (
            i // 2,
            rng.choice(["books", "tools", None]),
            *rng.choices(names, k=2),
            generate_text(),
        )
        for i in range(2_000)
    ]
    return (
        skewed_rows
        + small_group_rows
        + small_group_rows[:100]
        + [(7, "toys", "only", None, "aa bb")] * 2
    )


REVIEWS = generate_reviews()


@pytest.fixture(scope="module")
def reviews(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("batches") / "reviews")
    spark.createDataFrame(REVIEWS, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def small_batches(reviews, settings, monkeypatch) -> int:
    """Configure test-sized batches and too few shuffle partitions, and return the batch count."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(batches, "_BATCH_FILE_BYTES", 4_096)
    return batches.batch_count(reviews)


def test_batch_count_scales_with_input_file_size(spark, reviews, small_batches):
    assert small_batches > 10
    assert batches.batch_count(reviews.union(reviews)) >= 2 * small_batches - 1
    assert batches.batch_count(spark.createDataFrame(REVIEWS, SCHEMA)) == 2


def test_skewed_group_is_excluded_from_batches(reviews):
    captured_dfs = []

    def count_by_group(df):
        captured_dfs.append(df)
        return df.groupBy("group_hash", "category", "product").count()

    counts_df = batches.aggregate_in_batches(
        reviews, ["category", "product"], count_by_group
    )
    batched_df, skewed_df = captured_dfs
    assert batched_df.filter("product = 'bestseller'").isEmpty()
    assert set(collect_sorted_rows(skewed_df, "product")) == {("bestseller",)}
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        reviews.groupBy("category", "product").count()
    )


def test_each_task_holds_at_most_one_batch_of_product_terms(
    reviews, rule, small_batches
):
    non_null_df = reviews.filter("category IS NOT NULL AND product IS NOT NULL")
    plan = get_final_plan(
        select_overused_terms(
            non_null_df, rule, "product", ["category"], 3, many_labels=True
        )
    )
    assert re.search(rf"hashpartitioning\(group_hash#\w+, {small_batches}\)", plan)
    ranking_shuffle = re.search(
        r"hashpartitioning\(product#.*xxhash64\(term#.*, (\d+)\)", plan
    )
    assert int(ranking_shuffle[1]) >= small_batches / 3
    assert not re.search(r"SortMergeJoin.* \[(product|term)#", plan)
    # The text is tokenized once for the batches and once for the skewed product.
    assert plan.count("regexp_extract_all") == 2


def test_product_rankings_are_exact_with_nulls_duplicates_and_skew(reviews, rule):
    expected = []
    for category in ("books", "tools", "toys"):
        documents = [
            brute_force.Document(doc_id, product, brute_force.terms(text, ["the"]))
            for doc_id, review_category, product, _, text in REVIEWS
            if review_category == category
        ]
        for product, ranked in brute_force.selection(documents).items():
            top_scores = [
                score for score in ranked if score.a * score.n > score.nc * score.nt
            ][:3]
            expected += [
                (category, product, rank, score.term, score.a, float(score.chi2))
                for rank, score in enumerate(top_scores, 1)
            ]
    for corpus, expected_rows in (
        (reviews, expected),
        (reviews.filter("doc_id < 0"), []),
    ):
        result_df = select_overused_terms(
            corpus, rule, "product", ["category"], 3, many_labels=True
        )
        assert collect_sorted_rows(
            result_df, "category", "product", "rank", "term", "a", "chi2"
        ) == sorted(expected_rows)


def test_non_skewed_authors_are_aggregated_within_their_batch(
    reviews, rule, small_batches
):
    plan = get_final_plan(
        select_terms_by_author_count(reviews.filter("NOT author <=> 'prolific'"), rule)
    )
    half_size_batch_count = batches.batch_count(reviews, scale=0.5)
    assert half_size_batch_count > small_batches
    assert re.search(
        rf"hashpartitioning\(group_hash#\w+, {half_size_batch_count}\)", plan
    )
    assert not re.search(r"hashpartitioning\(.*author#.*term#", plan)
    assert plan.count("regexp_extract_all") == 1


def test_author_counts_are_exact_with_nulls_duplicates_and_skew(reviews, rule):
    terms_by_author = defaultdict(list)
    for doc_id, category, _, author, text in REVIEWS:
        terms_by_author[
            category, doc_id if author is None else author
        ] += brute_force.terms(text, ["the"])
    documents = [
        brute_force.Document(0, key[0], terms) for key, terms in terms_by_author.items()
    ]
    expected = [
        (category, rank, score.term, score.a, float(score.chi2))
        for category, ranked in brute_force.selection(documents).items()
        for rank, score in enumerate(ranked, 1)
    ]
    for corpus, expected_rows in (
        (reviews, expected),
        (reviews.filter("doc_id < 0"), []),
    ):
        result_df = select_terms_by_author_count(corpus, rule)
        assert collect_sorted_rows(
            result_df, "category", "rank", "term", "a", "chi2"
        ) == sorted(expected_rows)
