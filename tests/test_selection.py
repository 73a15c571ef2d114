"""Tests for term selection, using a corpus small enough to score by hand."""

import pytest
from pyspark.sql.functions import col, desc

from termsieve import TermRule, WordList, corpus_counts, distinctive_terms, word_count
from termsieve.operators import terms
from termsieve.operators.contrasts import select_underused_terms
from termsieve.operators.ordering import top_per_group, with_running_totals
from termsieve.operators.report import (
    build_report,
    compare_rankings,
    build_ranked_lists,
)
from termsieve.operators.saved_counts import rank_counts
from termsieve.operators.scoring import with_contingency_cells, compute_term_marginals
from tests import brute_force
from tests.examples import EXPECTED_RANKING, EXPECTED_REPORT, SIX_DOCUMENTS
from tests.support import collect_sorted_rows


def compute_ranking(corpus, **kwargs):
    return distinctive_terms(corpus, "category", "text", ["the"], **kwargs)


def render_report(ranking) -> str:
    lines = collect_sorted_rows(
        build_report(build_ranked_lists(ranking)), "line_no", "line"
    )
    return "".join(f"{line}\n" for _, line in lines)


def test_example_corpus_produces_expected_ranking_and_report(make_corpus):
    ranking = compute_ranking(make_corpus())
    assert collect_sorted_rows(ranking) == EXPECTED_RANKING
    assert render_report(ranking) == EXPECTED_REPORT


@pytest.mark.parametrize("text", ["42", None])
def test_document_without_terms_is_counted(make_corpus, text):
    ranking = compute_ranking(make_corpus([*SIX_DOCUMENTS, ("toys", text)]))
    assert collect_sorted_rows(ranking.filter("term = 'item'"), "category") == [
        ("books",),
        ("tools",),
        ("toys",),
    ]


def test_document_with_null_category_is_counted_but_not_scored(make_corpus, rule):
    cells = with_contingency_cells(
        compute_term_marginals(make_corpus([*SIX_DOCUMENTS, (None, "plot")]), rule)
    )
    assert collect_sorted_rows(cells.filter("term = 'plot'"), "category", *"abcd") == [
        ("books", 2, 1, 0, 4)
    ]


@pytest.mark.parametrize("documents", [SIX_DOCUMENTS[:2], []])
def test_report_is_one_empty_line_with_fewer_than_two_categories(
    make_corpus, documents
):
    assert render_report(compute_ranking(make_corpus(documents))) == "\n"


def test_doubling_corpus_doubles_scores_regardless_of_partitioning(make_corpus):
    ranking = compute_ranking(make_corpus(SIX_DOCUMENTS * 2).repartition(5))
    assert collect_sorted_rows(ranking) == [
        (*fields, 2 * chi2) for *fields, chi2 in EXPECTED_RANKING
    ]


def test_ties_at_cutoff_are_broken_by_term_unless_keep_ties_is_set(make_corpus):
    corpus = make_corpus([("x", "cc bb aa"), ("y", "")])
    assert collect_sorted_rows(compute_ranking(corpus, k=2), "rank", "term") == [
        (1, "aa"),
        (2, "bb"),
    ]
    assert (
        collect_sorted_rows(compute_ranking(corpus, k=2, keep_ties=True), "rank")
        == [(1,)] * 3
    )


def test_ranking_from_corpus_counts_matches_ranking_from_text(make_corpus):
    ranking = rank_counts(
        corpus_counts(make_corpus(), TermRule()), stopwords=WordList(["the"])
    )
    assert (
        collect_sorted_rows(ranking, "category", "rank", "term", "chi2")
        == EXPECTED_RANKING
    )


def test_word_count_is_case_sensitive_and_counts_empty_tokens(spark):
    lines = spark.createDataFrame([("Hi, hi!",), ("",), ("hi a",)], "line string")
    assert collect_sorted_rows(word_count(lines)) == [
        ("", 2),
        ("Hi", 1),
        ("a", 1),
        ("hi", 2),
    ]


def test_compare_rankings_applies_tolerance_and_allows_swapped_ties(spark):
    schema = "category string, rank bigint, term string, chi2 double"
    modified_rows = [
        ("books", 1, "plot", 6.0 + 1e-6),
        ("books", 2, "great", 3.0 + 1e-12),
        *EXPECTED_RANKING[3:6],
        ("toys", 1, "caf", 2.4),
        ("toys", 2, "a<br>b", 2.4),
    ]
    rankings = spark.createDataFrame(EXPECTED_RANKING, schema), spark.createDataFrame(
        modified_rows, schema
    )
    assert collect_sorted_rows(compare_rankings(*rankings), "rank", "problem") == [
        (1, "score"),
        (3, "missing"),
    ]
    mismatches = compare_rankings(*rankings, check_terms=True, rtol=1e-6)
    assert collect_sorted_rows(mismatches, "problem") == [
        ("missing",),
        ("term",),
        ("term",),
    ]


@pytest.mark.parametrize("k", [1, 3])
def test_underused_terms_match_brute_force_when_frequent_terms_are_present(
    make_corpus, rule, k
):
    words = [first + second for first in "abcde" for second in "abcde"]
    texts = [("all", " ".join(words[:end])) for end in range(1, 26)]
    texts += [("most", " ".join(words[:12] + words[13:18])), ("none", "")]
    documents = [
        brute_force.Document(0, category, text.split()) for category, text in texts
    ]
    expected = []
    for category in ("all", "most", "none"):
        category_docs = [doc for doc in documents if doc.category == category]
        candidates = []
        for word in words:
            a, nt = (
                sum(word in doc.terms for doc in group)
                for group in (category_docs, documents)
            )
            if a * len(documents) < len(category_docs) * nt:
                candidates.append(
                    (
                        -brute_force.chi_squared(
                            a, len(category_docs), nt, len(documents)
                        ),
                        word,
                    )
                )
        expected += [(category, word) for _, word in sorted(candidates)[:k]]
    actual = select_underused_terms(make_corpus(texts), rule, k)
    assert collect_sorted_rows(actual, "category", "term") == sorted(expected)


@pytest.mark.parametrize(
    "operator",
    [terms.explode_terms, terms.term_slots, terms.term_sequences, terms.clean_text],
)
def test_inlined_and_joined_stopwords_produce_same_terms(spark, make_corpus, operator):
    stopwords_df = spark.createDataFrame(
        [("the",), ("item",), ("item",), (None,)], "term string"
    )
    inlined = WordList(stopwords_df)
    joined = WordList(stopwords_df, inline_limit=1)
    assert inlined.words == {"the", "item"} and joined.words is None
    corpus = make_corpus([*SIX_DOCUMENTS * 2, (None, None), (None, "the")]).drop(
        "doc_id"
    )
    inlined_rows, joined_rows = (
        operator(corpus, TermRule(words)).collect() for words in (inlined, joined)
    )
    assert sorted(map(repr, inlined_rows)) == sorted(map(repr, joined_rows))


def test_invalid_arguments_are_rejected(make_corpus):
    with pytest.raises(TypeError):
        WordList("the")
    with pytest.raises(ValueError):
        TermRule(min_length=0)
    with pytest.raises(ValueError):
        compute_ranking(make_corpus(), k=0)


def test_top_per_group_loses_no_rows_for_large_k(spark):
    numbers = spark.range(6_000).withColumn("group", col("id") % 2)
    top_df = top_per_group(numbers, ["group"], [desc("id")], 1_500)
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (n, (5_999 - n) // 2 + 1) for n in range(3_000, 6_000)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = with_running_totals(
        spark.range(1_000).repartition(7), ["id"], total=col("id")
    )
    assert collect_sorted_rows(totals) == [(n, n * (n + 1) // 2) for n in range(1_000)]
