"""Byte-level BPE encoding and decoding using a token ranks file."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from termsieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    segment_sums,
    unpack,
)
from termsieve.llm.execution import prepare_for_udf, text_or_empty, with_struct_fields
from termsieve.llm.merge_tree import PairMerger
from termsieve.llm.token_cache import TokenCache, broadcast_file

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 1 << 17

# Every code point below U+0378 has long been assigned, and U+FFFF never will be.
_MAYBE_UNASSIGNED = r"[^\x{0}-\x{377}]"
_NONCHARACTER_CODE_POINT = 0xFFFF


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines containing a base64-encoded token and its rank, which is also its token id."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
    return ranks


def split_texts(texts: pa.Array, splitter: regex.Pattern) -> Iterator[list[str]]:
    """Pre-tokenize each text, recognising only the letters and digits in Arrow's Unicode tables.

    The ``regex`` package adopts new characters long before tokenizers do. These are masked as
    unassigned during splitting, so token ids do not depend on the ``regex`` version.
    """
    candidate_texts = texts.filter(pc.match_substring_regex(texts, _MAYBE_UNASSIGNED))
    chars = pa.array(set().union(*candidate_texts.to_pylist()), pa.string())
    unknown_chars = "".join(
        chars.filter(pc.invert(pc.utf8_is_printable(chars))).to_pylist()
    )
    mask = dict.fromkeys(
        map(ord, regex.findall(r"[\p{L}\p{M}\p{N}]", unknown_chars)),
        _NONCHARACTER_CODE_POINT,
    )
    for text in texts.to_pylist():
        if mask and (masked := text.translate(mask)) != text:
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text)


def encode_texts(
    documents: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each text, without special tokens.

    ``pattern`` must have no capturing groups and never match the empty string. Each match is
    encoded independently, merging the lowest-ranked adjacent pair first and the leftmost on ties.
    Null or empty text yields an empty list. All rows are preserved, including duplicates, and an
    existing ``token_ids`` column is overwritten. Texts and words are never truncated, and empty
    input yields empty output. No shuffle is required.
    """
    vocabulary = broadcast_file(documents.sparkSession, ranks_file)

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = regex.compile(pattern)
        cache = TokenCache(
            PairMerger(parse_ranks(vocabulary.value)).encode, _MAX_CACHED_PIECES
        )
        for texts in batches:
            piece_arrays = [
                pa.array(pieces, pa.string()) for pieces in split_texts(texts, splitter)
            ]
            ids, offsets = cache.ids(
                pa.concat_arrays(piece_arrays),
                lengths_to_offsets([*map(len, piece_arrays)]),
            )
            yield to_list_array(ids.view(np.int32), offsets)

    ids = encode_batches(text_or_empty(text_col))
    return with_struct_fields(
        prepare_for_udf(documents), struct(ids.alias("token_ids"))
    )


def decode_ids(
    encoded_df: DataFrame, ranks_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; partial texts may not be valid UTF-8.

    An empty list yields empty bytes. A null list, or one containing a null or unknown id, yields
    null. All rows are preserved, and an existing ``decoded`` column is overwritten.
    """
    vocabulary = broadcast_file(encoded_df.sparkSession, ranks_file)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = {
            rank: token for token, rank in parse_ranks(vocabulary.value).items()
        }
        unknown_id = max(id_to_token) + 1
        lookup = pa.array(
            [id_to_token.get(token_id) for token_id in range(unknown_id + 1)],
            pa.binary(),
        )
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            tokens = lookup.take(
                np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
            )
            token_bytes, token_offsets = unpack(tokens.fill_null(b""))
            is_known = (
                segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets)
                == 0
            )
            is_valid = pc.and_(id_lists.is_valid(), is_known)
            yield pc.if_else(is_valid, pack(token_bytes, token_offsets[offsets]), None)

    return with_struct_fields(
        prepare_for_udf(encoded_df), struct(decode_batches(ids_col).alias("decoded"))
    )
