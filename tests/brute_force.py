"""Pure Python reference implementations, using exact arithmetic, for verifying the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from typing import NamedTuple

import pyarrow.parquet as pq


class Document(NamedTuple):
    doc_id: int
    category: str | None
    terms: list[str]


class Score(NamedTuple):
    category: str
    term: str
    chi2: Fraction
    a: int
    nc: int
    nt: int
    n: int


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall("[A-Za-z<>^|]+", text or "")


def terms(text: str | None, stopwords: Iterable[str]) -> list[str]:
    return [
        word
        for word in map(str.lower, words(text))
        if word[1:] and word not in stopwords
    ]


def stopwords(data_dir: str) -> set[str]:
    lines = table(data_dir, "stopword_lines")
    return {row["line"].strip() for row in lines if row["list_name"] == "default"}


@cache
def reviews(data_dir: str) -> list[Document]:
    stopword_set = stopwords(data_dir)
    return [
        Document(
            row["review_id"], row["category"], terms(row["review_text"], stopword_set)
        )
        for row in table(data_dir, "reviews")
    ]


def chi_squared(a: int, nc: int, nt: int, n: int) -> Fraction:
    return Fraction(n * (a * n - nc * nt) ** 2, nc * nt * (n - nc) * (n - nt))


def scores(documents: list[Document]) -> list[Score]:
    n = len(documents)
    category_sizes = Counter(document.category for document in documents)
    pairs = [
        (document.category, term)
        for document in documents
        for term in set(document.terms)
    ]
    doc_freqs = Counter(term for _, term in pairs)
    counts = [
        (c, t, (a, category_sizes[c], doc_freqs[t], n))
        for (c, t), a in Counter(pairs).items()
    ]
    return [
        Score(category, term, chi_squared(*margins), *margins)
        for category, term, margins in counts
        if category is not None and n not in margins[1:3]
    ]


def selection(documents: list[Document], k: int = 75) -> dict[str, list[Score]]:
    scores_by_category = defaultdict(list)
    for score in sorted(scores(documents), key=lambda score: (-score.chi2, score.term)):
        scores_by_category[score.category].append(score)
    return {category: ranked[:k] for category, ranked in scores_by_category.items()}


def dictionary(documents: list[Document]) -> set[str]:
    return {score.term for ranked in selection(documents).values() for score in ranked}
