"""Tests for text metrics against a Python reference, and for per-host frequent line removal."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.llm import queries
from termsieve.llm.line_frequency import LineLimits, filter_frequent_lines
from termsieve.llm.text_measures import MEASURES, profile_texts
from tests.llm import corpora
from tests.support import in_order, collect_sorted_rows


def brute_force(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é\n", "#", "\r", "\n"])), min_size=1
    )
)
def test_metrics_match_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    rows = profile_texts(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in MEASURES) for row in rows] == [
        *map(brute_force, texts)
    ]


def test_removes_frequent_lines_per_host(spark):
    rng = random.Random(11)
    bodies = [corpora.generate_text(rng, 20) for _ in range(15)]
    footers = [
        f"Page {n}  of THE site" if n % 2 else f"page {n}0 of the site\r"
        for n in range(15)
    ]
    texts = [f"{footer}\n{body}\n" for body, footer in zip(bodies, footers)]
    hosts = ["a"] * 6 + [None] * 5 + ["b"] * 4
    result_df = filter_frequent_lines(corpora.documents(spark, texts, sources=hosts))
    expected = [(f"{body}\n", 1, 5, True) for body in bodies[:11]]
    expected += [(text, 0, 0, True) for text in texts[11:]]
    rows = collect_sorted_rows(
        result_df, "doc_id", "clean_text", "n_lines_removed", "n_words_removed", "kept"
    )
    assert [row[1:] for row in rows] == expected


def test_rejects_mostly_boilerplate_documents_and_counts_duplicates_once(spark):
    rng = random.Random(12)
    boilerplate = corpora.generate_text(rng, 12)
    duplicate = corpora.generate_text(rng, 30)
    texts = [
        f"{corpora.generate_text(rng, n)}\n{boilerplate}" for n in (40, 30, 12, 11, 0)
    ] + [duplicate] * 20
    docs = corpora.documents(spark, texts)
    kept_flags = [
        kept
        for _, kept in collect_sorted_rows(
            filter_frequent_lines(docs), "doc_id", "kept"
        )
    ]
    assert kept_flags == [True, True, True, False, False] + [True] * 20
    assert (
        filter_frequent_lines(docs, LineLimits(max_share=0.9))
        .filter("NOT kept")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    long_text = corpora.generate_text(random.Random(13), 200_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text}\n{long_text}",
        "a b c d e f g h i j",
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts, [None] * len(texts)), "kept"
    )
    result_df = filter_frequent_lines(docs)
    expected = []
    for metrics in map(brute_force, texts):
        failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        expected.append((*metrics, failed, not failed))
    assert collect_sorted_rows(result_df, *MEASURES, "base_failed", "kept") == in_order(
        expected
    )
    corpora.assert_conflicting_columns_preserved(result_df)


def test_empty_table(spark):
    assert filter_frequent_lines(corpora.documents(spark, [])).collect() == []


def test_verdicts_query_does_not_shuffle_text_column(
    spark, small_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    queries.line_frequency_verdicts(spark, small_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
