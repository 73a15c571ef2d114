"""Test prefix-doubling deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.llm import queries
from termsieve.llm.minimizers import label_windows
from termsieve.llm.suffix_dedup import remove_repeats
from tests.llm import corpora
from tests.support import in_order, collect_sorted_rows


def brute_force_deduplicate(texts, size):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter()
    for content in encoded_texts:
        window_counts.update(
            hash(content[i : i + size]) for i in range(len(content) - size + 1)
        )
    for content in encoded_texts:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - size + 1):
            if window_counts[hash(content[i : i + size])] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, removed in zip(content, duplicate_mask) if not removed
        )


def repeated_words(texts, size):
    """For each text, yield the word spans covered by windows that occur more than once."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    hashes_by_text = [
        [hash(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    window_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    for hashes in hashes_by_text:
        duplicate_mask = bytearray(len(hashes) + size)
        for i, window_hash in enumerate(hashes):
            if window_counts[window_hash] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        yield [match.span() for match in re.finditer(b"\1+", duplicate_mask)]


def assert_matches_brute_force(spark, texts, size, **partition_options):
    result_df = remove_repeats(
        corpora.documents(spark, texts), size, **partition_options
    )
    actual = [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes))
        for row in sorted(result_df.collect())
    ]
    assert actual == list(brute_force_deduplicate(texts, size))


def compute_expected_digests(ids, texts):
    expected = []
    counts = [
        sum(end - start for start, end in spans) for spans in repeated_words(texts, 51)
    ]
    for doc_id, text, (spans, remaining), n_words in zip(
        ids, texts, brute_force_deduplicate(texts, 400), counts
    ):
        size = len((text or "").encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, size, size - len(remaining), len(spans), digest, n_words)
        )
    return in_order(expected)


def test_stored_documents_match_brute_force(spark, medium_dir):
    documents = corpora.stored(medium_dir, "documents")
    expected = compute_expected_digests(
        [row["doc_id"] for row in documents], [row["text"] for row in documents]
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    "size, seed_bytes, region_starts, bucket_positions",
    [(13, 1, 9, 10**6), (16, 4, 1000, 60), (11, 50, 1, 5)],
)
def test_random_binary_strings_match_brute_force(
    spark, tiny_batches, size, seed_bytes, region_starts, bucket_positions
):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]
    partition_options = {
        "region_starts": region_starts,
        "bucket_positions": bucket_positions,
    }
    assert_matches_brute_force(
        spark, texts, size, seed_bytes=seed_bytes, **partition_options
    )


def test_handles_boundaries_overlaps_and_high_frequency_passage(spark):
    rng = random.Random(5)

    def generate_random_string(length):
        return "".join(rng.choices("abcdefghij", k=length))

    short, exact, repeated, left, right, common = map(
        generate_random_string, (399, 400, 450, 250, 250, 700)
    )
    texts = [
        f"X{short}X",
        f"Y{short}Y",
        f"X{exact}X",
        f"Y{exact}",
        f"{repeated}-{repeated}",
    ]
    texts += [
        left,
        right,
        left + right,
        "q" * 400,
        "r" * 401,
        "st" * 200 + "s",
        "uv" * 201,
    ]
    texts += [f"é{common}é", f"©{common}è", exact + repeated]
    texts += [
        generate_random_string(rng.randint(0, 80))
        + common
        + generate_random_string(rng.randint(0, 80))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, 400, bucket_positions=1000)


def test_handles_periodic_substrings_of_varying_period_and_length(spark):
    rng = random.Random(7)
    patterns = [
        "a",
        "ab",
        "aab",
        "abc",
        "abacabd",
        "the of ",
        "aaaaaaaaaaab",
        "abcdefghijklmnopqrst",
    ]
    texts = [
        "".join(
            (pattern * 200)[rng.randint(0, 5) : rng.randint(5, 150)]
            for pattern in sample
        )
        for sample in (rng.choices(patterns, k=4) for _ in range(60))
    ]
    texts += ["".join(f"{n}xyzxyzxyzxyz" * 3 for n in range(9))]
    assert_matches_brute_force(
        spark, texts, 61, seed_bytes=9, region_starts=100, bucket_positions=150
    )


def test_handles_edge_case_rows(spark, folder_of):
    rng = random.Random(6)
    long_text = corpora.generate_text(rng, 150_000)
    duplicate = corpora.generate_text(rng, 100)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        duplicate,
        duplicate,
        long_text,
        long_text[300_000:400_000],
        "z" * 70_000,
    ]
    ids = [*[None, 1] * len(corpora.EDGE_CASE_TEXTS), 2, 2, 3, 3, 4]
    data_dir = folder_of(documents=corpora.documents(spark, texts, ids))
    assert collect_sorted_rows(
        queries.repeated_passages(spark, data_dir)
    ) == compute_expected_digests(ids, texts)


def test_reports_passages_over_fifty_words_regardless_of_byte_length(spark, folder_of):
    rng = random.Random(8)
    long_enough, too_short = (
        " ".join(rng.choices("abcdefghij", k=n)) for n in (51, 50)
    )
    texts = [
        f"one {long_enough} two",
        long_enough.replace(" ", "\n "),
        f"X {too_short} X",
        f"Y {too_short} Y",
    ]
    texts += [f"{long_enough}s", corpora.generate_text(rng, 300)]
    result_df = queries.repeated_passages(
        spark, folder_of(documents=corpora.documents(spark, texts))
    )
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_removed", "n_repeated_words")
        == expected
    )


@pytest.mark.parametrize(
    "size, region_starts, bucket_positions", [(11, 9, 10**6), (12, 1000, 5)]
)
def test_two_word_vocabulary_matches_brute_force(
    spark, tiny_batches, size, region_starts, bucket_positions
):
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices(["a", "bé"], k=rng.randint(0, 90))) for _ in range(30)
    ]
    texts += ["c d e " * 40, texts[0], None]
    partition_options = {
        "region_starts": region_starts,
        "bucket_positions": bucket_positions,
    }
    result_df = remove_repeats(
        corpora.documents(spark, texts), min_words=size, **partition_options
    )
    actual = [
        [tuple(span) for span in row.repeated_words]
        for row in sorted(result_df.collect())
    ]
    assert actual == list(repeated_words(texts, size))


def test_clean_text_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    documents_df = corpora.documents(spark, ["aé0123456789éb", "c©0123456789èd", None])
    result_df = remove_repeats(
        corpora.with_conflicting_columns(documents_df, "removed"), 10
    )
    assert collect_sorted_rows(result_df, "doc_id", "clean_text") == [
        (0, "ab"),
        (1, "cd"),
        (2, ""),
    ]
    corpora.assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpora.documents(spark, [])).collect() == []


def test_empty_input_with_min_words_returns_no_rows(spark):
    assert remove_repeats(corpora.documents(spark, []), min_words=3).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=30), max_size=5),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_equal_windows_share_a_label_but_never_a_run(texts, window_size, gram_size):
    label_by_window = {}
    runs_by_text = label_windows(
        pa.array(texts, pa.string()), window_size, min(gram_size, window_size)
    ).to_pylist()
    for row_index, (text, runs) in enumerate(zip(texts, runs_by_text)):
        starts = []
        for label, run_start, count, repeats in zip(*runs.values()):
            starts += range(run_start, run_start + count * repeats)
            windows = [
                text[i : i + window_size]
                for i in range(run_start, run_start + count * repeats)
            ]
            assert len(set(windows)) == count and windows == windows[:count] * repeats
            assert all(
                label_by_window.setdefault(window, label) == label for window in windows
            )
        assert starts == list(range(len(text) - window_size + 1))
