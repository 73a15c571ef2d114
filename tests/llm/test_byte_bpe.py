"""Tests for the segment-tree BPE encoder: parity with tiktoken and round-trip decoding."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.llm import queries
from termsieve.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    parse_ranks,
    split_texts,
)
from termsieve.llm.merge_tree import PairMerger
from termsieve.llm.token_cache import ID_TYPE, TokenCache, tokenizer_file
from tests.llm import corpora
from tests.support import collect_sorted_rows


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(name):
    return parse_ranks(Path(tokenizer_file(name)).read_bytes())


def test_matches_tiktoken_on_sample_dataset(spark, medium_dir):
    encode = make_tiktoken_encoding(load_ranks(queries.RANKS)).encode_ordinary
    expected = []
    for row in corpora.stored(medium_dir, "documents"):
        ids = encode(row["text"])
        texts = " ".join(map(str, ids)), row["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, medium_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("name", [queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_edge_case_and_long_texts(spark, name):
    rng = random.Random(7)
    ranks_path = tokenizer_file(name)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        "a" * 100_001,
        " " * 3000 + "x",
        corpora.generate_text(rng, 100_000),
    ]
    texts += ["".join(corpora.words(rng, 20_000))]
    texts += ["".join(f"a{chr(code)}1 {chr(code)}" for code in range(0x800))]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts), "token_ids", "decoded"
    )
    result_df = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    encode = make_tiktoken_encoding(load_ranks(name)).encode_ordinary
    for row in result_df.collect():
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()
    corpora.assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    matched = make_tiktoken_encoding(
        {bytes([byte]): byte for byte in range(256)}, kind
    ).encode_ordinary(text)
    (pieces,) = split_texts(pa.array([text]), regex.compile(kind))
    assert set("".join(pieces)) == set(bytes(matched).decode())


def test_token_ids_match_tiktoken_for_recent_unicode_characters(spark):
    code_points = [*range(0x800, 0xD800, 7), *range(0x10000, 0x40000, 37)]
    texts = [
        "plain",
        "".join(f"a{chr(code)}'s {chr(code)}1." for code in code_points),
        "漢字's",
    ]
    result_df = encode_texts(
        corpora.documents(spark, texts), tokenizer_file(queries.RANKS)
    )
    encode = make_tiktoken_encoding(load_ranks(queries.RANKS)).encode_ordinary
    assert [row.token_ids for row in result_df.orderBy("doc_id").collect()] == [
        *map(encode, texts)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=33), min_size=1, max_size=8),
    st.sampled_from([1, 20]),
)
def test_single_and_batched_merges_match_tiktoken_for_any_ranks(tokens, pieces, copies):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    actual = PairMerger(ranks).encode(pa.array(pieces * copies)).to_pylist()
    expected = [*map(make_tiktoken_encoding(ranks).encode_ordinary, pieces)] * copies
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected


def test_full_cache_does_not_change_token_ids():
    ranks = load_ranks(queries.RANKS)
    cache = TokenCache(PairMerger(ranks).encode, capacity=10)
    rng = random.Random(8)
    for _ in range(3):
        pieces = [f" {word}" for word in corpora.words(rng, 200)]
        ids, _ = cache.ids(pa.array(pieces), np.array([0, 200]))
        assert ids.tolist() == make_tiktoken_encoding(ranks).encode_ordinary(
            "".join(pieces)
        )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [-1], [64, 10**6], [66]]
    df = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    rows = decode_ids(df, tokenizer_file(queries.RANKS)).orderBy("n").collect()
    assert [row.decoded for row in rows] == [b"ab", b"", None, None, None, None, b"c"]


def test_handles_empty_table_and_rejects_incomplete_vocabulary(spark, folder_of):
    data_dir = folder_of(documents=corpora.documents(spark, []))
    assert queries.token_round_trip(spark, data_dir).collect() == []
    with pytest.raises(ValueError, match="256"):
        parse_ranks(b"YQ== 0\n")
