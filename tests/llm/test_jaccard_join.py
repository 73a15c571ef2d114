"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from termsieve.llm import chosen_path, queries
from termsieve.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    link_documents,
)
from tests.llm import corpora
from tests.support import in_order, collect_sorted_rows


def brute_force_jaccard_join(ids, texts, size=5, percent=80):
    shingles = []
    for text in texts:
        words = (text or "").lower().encode().split()
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles.append({tuple(words[start : start + size]) for start in starts})
    degrees = [0] * len(shingles)
    clusters = [{row} for row in range(len(shingles))]
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    return in_order(
        (
            doc_id,
            min((ids[m] for m in members if ids[m] is not None), default=None),
            len(members),
            n,
        )
        for doc_id, members, n in zip(ids, clusters, degrees)
    )


def apply_random_edits(rng, base_words, num_edits):
    words = list(base_words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_sample_dataset(spark, medium_dir):
    rows = corpora.stored(medium_dir, "documents")
    expected = brute_force_jaccard_join(
        [row["doc_id"] for row in rows], [row["text"] for row in rows]
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, medium_dir))
        == expected
    )


def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, tiny_batches, monkeypatch
):
    rng = random.Random(1)
    cluster_base, chain, passage = (corpora.words(rng, n) for n in (150, 400, 30))
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(passage + corpora.words(rng, 40)) for _ in range(150)]
    texts += [text + " one more" for text in texts[-20:]]
    split_calls = []
    original_split = chosen_path._split
    monkeypatch.setattr(
        chosen_path,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    result_df = link_documents(
        corpora.documents(spark, texts), JaccardJoinConfig(leaf_size=16)
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_join(
        range(len(texts)), texts
    )
    assert len(split_calls) > 2


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(2), []
    for num_extra in [10, 11] * 300:
        words = [
            f"{word}{len(texts)}x{i}" for i, word in enumerate(corpora.words(rng, 55))
        ]
        texts += [" ".join(words[:44]), " ".join(words[: 44 + num_extra])]
    rows = collect_sorted_rows(
        link_documents(corpora.documents(spark, texts)), "doc_id", "n_links"
    )
    assert [n_links for _, n_links in rows] == [1, 1, 0, 0] * 300


def test_required_runs_increase_with_depth_and_target_recall():
    low_recall = chosen_path.Recall(0.8, 0.9)
    high_recall = chosen_path.Recall(0.8, 0.9999)
    assert (
        low_recall.runs_needed(3)
        < high_recall.runs_needed(3)
        < high_recall.runs_needed(9)
    )
    high_recall.record(high_recall.runs_needed(3), depth=9)
    assert high_recall.runs_needed(9) > 0
    high_recall.record(high_recall.runs_needed(9), depth=9)
    assert high_recall.runs_needed(9) == 0


def test_custom_shingle_size_and_threshold(spark):
    rng = random.Random(3)
    bases = [corpora.words(rng, 30) for _ in range(8)]
    texts = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 8)) for _ in range(80)
    ]
    result_df = link_documents(
        corpora.documents(spark, texts), JaccardJoinConfig(2, 0.4)
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_join(
        range(80), texts, size=2, percent=40
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    long_words = corpora.words(rng, 300_000)
    short_text = corpora.generate_text(rng, 20)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb",
        "a b c",
        short_text,
        short_text,
        short_text,
        "x",
        "x",
        "y",
    ]
    texts += [
        " ".join(long_words),
        apply_random_edits(rng, long_words, 500),
        " ".join(long_words[:200_000]),
    ]
    ids = [0, 0, 1, 2, 3, 4, 5, 6, 6, None, None, None, 6, 9, 8, 7]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts, ids), "class_id"
    )
    assert collect_sorted_rows(link_documents(docs)) == brute_force_jaccard_join(
        ids, texts
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 0, 1, 2, 3, 5, 6, 6, 7, 8)
    ]
    corpora.assert_conflicting_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert link_documents(corpora.documents(spark, [])).collect() == []


@pytest.mark.parametrize("wrong", [{"threshold": 0}, {"recall": 1}, {"leaf_size": 1}])
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        JaccardJoinConfig(**wrong)
