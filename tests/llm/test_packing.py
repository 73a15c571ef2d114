"""Tests that sequence packing preserves all token IDs and fills sequences without gaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termsieve.llm import queries
from termsieve.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    merge_partial_windows,
    pack_documents,
)
from termsieve.llm.token_cache import ID_TYPE, tokenizer_file
from termsieve.llm.tokenizing import TextEncoder
from tests.llm import corpora


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))


def encode_document(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def piece(length, doc_id=0):
    return Piece(doc_id, 0, length, np.arange(length, dtype=ID_TYPE).tobytes())


def get_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return lengths


def test_packs_sample_dataset_losslessly_with_high_utilization(
    spark, medium_dir, tokenizer
):
    rows = corpora.stored(medium_dir, "documents")
    ids = {
        row["doc_id"]: np.array(encode_document(tokenizer, row["text"]), ID_TYPE)
        for row in rows
    }
    pieces = sorted(queries.packed_pieces(spark, medium_dir).collect())
    packed_counts = Counter()
    for row in pieces:
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) <= 1024
    assert lengths.total() > 0.995 * 1024 * len(lengths)


def test_handles_edge_case_rows_when_partitions_exceed_merge_fan_in(spark, tokenizer):
    rng = random.Random(9)
    texts = corpora.EDGE_CASE_TEXTS * 2 + [
        corpora.generate_text(rng, n) for n in (*range(1, 60), 30_000)
    ]
    doc_ids = [rng.choice([None, 1, 2]) for _ in texts]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts, doc_ids), "ids", "start"
    )
    tokenizer_path = tokenizer_file(queries.TOKENIZER)
    pieces = pack_documents(
        docs.repartition(20), tokenizer_path, capacity=48, open_windows=2
    ).collect()
    actual = Counter(
        (row.doc_id, row.doc_tokens, position, token)
        for row in pieces
        for position, token in enumerate(
            np.frombuffer(row.ids, ID_TYPE).tolist(), row.start
        )
    )
    encoded = [encode_document(tokenizer, text) for text in texts]
    assert actual == Counter(
        (doc_id, len(ids), *item)
        for doc_id, ids in zip(doc_ids, encoded)
        for item in enumerate(ids)
    )
    assert max(get_sequence_lengths(pieces).values()) <= 48


@pytest.mark.parametrize(
    "texts, size", [(["a b", "c"], 16), (["a b", None], 4), ([], None)]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, texts, size
):
    docs = corpora.documents(spark, texts).coalesce(1)
    pieces = pack_documents(docs, tokenizer_file(queries.TOKENIZER), capacity=16)
    rows = assemble_sequences(pieces, capacity=16, pad_id=9).collect()
    ids = [token for text in texts for token in encode_document(tokenizer, text)]
    expected = [([0, 3], (ids + [9] * 16)[:size])] if texts else []
    assert [
        (row.offsets, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows
    ] == expected


def test_packer_fills_best_fit_window_and_emits_fullest():
    packer = BestFitPacker(capacity=10, limit=2)

    def place(length):
        return [
            [p.length for p in window.pieces] for window in packer.place(piece(length))
        ]

    assert [*map(place, (5, 7, 2, 6, 24))] == [
        [],
        [],
        [],
        [[7, 2]],
        [[10], [10], [6, 4]],
    ]
    assert [window.free for window in packer.open] == [5]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 19), max_size=30))
def test_merging_partial_windows_minimizes_window_count(lengths):
    windows = []
    for doc_id, length in enumerate(lengths):
        packer = BestFitPacker(capacity=20, limit=1, first_id=doc_id)
        windows += [*packer.place(piece(length, doc_id)), *packer.open]
    merged = merge_partial_windows(windows, 20)
    assert len(merged) == -(-sum(lengths) // 20)
    assert all(sum(p.length for p in window.pieces) <= 20 for window in merged)
    pieces = sorted(p for window in merged for p in window.pieces)
    assert b"".join(p.ids for p in pieces) == b"".join(piece(n).ids for n in lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [" ", " ", " ", "\n", "\t", "\u00a0", "\u2003"]
    fragments += ["a", "the", "é", "漢", "'s", "'", "7", "."]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += corpora.EDGE_CASE_TEXTS[1:]
    ids, offsets = TextEncoder(tokenizer.to_str().encode()).ids(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]
