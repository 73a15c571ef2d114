"""Tests for phrase selection results and shuffle behaviour."""

import re
from itertools import pairwise

import pytest

from termsieve import runtime
from termsieve.operators.phrases import select_phrases
from tests import brute_force
from tests.examples import SIX_DOCUMENTS
from tests.support import collect_sorted_rows
from tests.test_execution import get_final_plan

DOCUMENTS = [
    *SIX_DOCUMENTS,
    (None, "great item, great item"),
    (None, None),
    ("", "plot twist"),
    ("Books", "plot a twist the great item"),
    ("silent", None),
    ("toys", ""),
]


def extract_phrases(text: str | None) -> list[str]:
    terms_per_word = [
        brute_force.terms(word, ["the"]) for word in brute_force.words(text)
    ]
    return [
        " ".join(left + right)
        for left, right in pairwise(terms_per_word)
        if left and right
    ]


def test_phrases_are_partially_aggregated_and_shuffled_by_category_id(
    make_corpus, rule
):
    plan = get_final_plan(select_phrases(make_corpus(DOCUMENTS), rule))
    assert re.search(
        r"keys=\[category_id#\w+, term#\d+\], functions=\[partial_count", plan
    )
    assert not re.search(r"HashAggregate.*category#.*term#", plan)


@pytest.mark.parametrize("broadcast", [True, False])
def test_phrases_match_brute_force_with_nulls_and_duplicates(
    make_corpus, rule, settings, monkeypatch, broadcast
):
    if not broadcast:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 10)
    documents = [
        brute_force.Document(0, label, extract_phrases(text))
        for label, text in DOCUMENTS
    ]
    expected = [
        (category, rank, score.term, score.a, float(score.chi2))
        for category, ranked_scores in brute_force.selection(documents * 2, k=3).items()
        for rank, score in enumerate(ranked_scores, 1)
    ]
    corpus = make_corpus(DOCUMENTS)
    phrases = select_phrases(corpus.union(corpus), rule, k=3)
    assert collect_sorted_rows(
        phrases, "category", "rank", "term", "a", "chi2"
    ) == sorted(expected)
    assert ("Broadcast" in get_final_plan(phrases)) == broadcast


@pytest.mark.parametrize("documents", [[], [(None, "plot twist"), (None, "drill bit")]])
def test_selects_no_phrases_without_categories(make_corpus, rule, documents):
    assert select_phrases(make_corpus(documents), rule).isEmpty()
