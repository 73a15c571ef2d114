"""Build a document's content and metadata views for co-training, each a set of 32-bit features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2
from pyspark.sql.types import NumericType

from termsieve.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_offsets,
    splitmix64_mix,
    segment_sums,
)
from termsieve.llm.words import Words, hash_strings, split_words

VIEWS = ("content", "metadata")

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"

# Each word ratio produces one feature for every threshold that it meets or exceeds.
_RATIO_BIN_EDGES = np.array(
    [0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)


def metadata_features(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash column values and their pairwise crosses into features, binning numbers by log2."""
    named_values = []
    for name, field in zip(columns, documents.select(*columns).schema):
        value = col(name)
        if isinstance(field.dataType, NumericType):
            value = floor(log2(F.abs(value.cast("double")) + 1))
        named_values.append((lit(name), value))
    crosses = [first + second for first, second in combinations(named_values, 2)]
    return array(*[F.hash(*inputs) for inputs in named_values + crosses]).cast(
        "array<int>"
    )


def build_views(texts: pa.Array, metadata: pa.Array) -> dict[str, pa.Array]:
    """Return one binary column per view for a batch of texts and their metadata features."""
    offsets = lengths_to_offsets(metadata.value_lengths().to_numpy())
    return dict(
        zip(
            VIEWS,
            (_content_features(texts), pack(metadata.flatten().to_numpy(), offsets)),
        )
    )


def _content_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct word hashes and binned word-shape ratios.

    Words are stripped of surrounding punctuation and lowercased before hashing.
    """
    words = split_words(texts)
    trimmed_vocab = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    vocab_hashes = hash_strings(pc.utf8_lower(trimmed_vocab))
    meets_threshold = (
        _word_shape_ratios(words, trimmed_vocab)[:, :, None] >= _RATIO_BIN_EDGES
    )
    text_idx, shape_features = np.nonzero(meets_threshold.reshape(len(texts), -1))
    word_features = (vocab_hashes >> 32).astype(np.int64)[words.codes]
    features, counts = _distinct_per_text(
        np.append(words.texts, text_idx),
        np.append(word_features, shape_features),
        len(texts),
    )
    return pack(features, lengths_to_offsets(counts))


def _word_shape_ratios(words: Words, trimmed_vocab: pa.Array) -> np.ndarray:
    """Return language-agnostic word-shape and repetition ratios for each text."""
    lengths = pc.utf8_length(trimmed_vocab)
    matches_regex = pc.match_substring_regex
    shape_masks = (
        pc.utf8_is_upper(trimmed_vocab),
        pc.utf8_is_title(trimmed_vocab),
        pc.invert(pc.utf8_is_alpha(trimmed_vocab)),
        pc.greater(lengths, 3),
        pc.greater(lengths, 8),
        pc.greater(lengths, 20),
        matches_regex(words.vocabulary, "[0-9]"),
        matches_regex(words.vocabulary, "[#*$%&|<>{}=_~^@]"),
        matches_regex(words.vocabulary, "[.?,]$"),
        matches_regex(words.vocabulary, r"[!…]$|\.\.$"),
    )
    codes = words.codes.astype(np.uint64)
    text_idx = words.texts
    has_previous = np.arange(len(codes)) > words.offsets[text_idx]
    previous_codes = np.where(
        has_previous, np.roll(codes, 1), np.uint64(len(trimmed_vocab))
    )
    totals = [
        *map(words.total, shape_masks),
        segment_sums(codes == previous_codes, words.offsets),
    ]
    vocab_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
    for ngram_ids in (
        codes,
        (splitmix64_mix(vocab_hashes[previous_codes]) + vocab_hashes[codes]) >> 32,
    ):
        totals.append(
            words.counts
            - _distinct_per_text(
                text_idx, ngram_ids.astype(np.int64), len(words.counts)
            )[1]
        )
    return np.stack(totals, axis=1) / np.maximum(words.counts, 1)[:, None]


def _distinct_per_text(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit values within each text and return them with the per-text counts."""
    keys = np.sort(text_idx << 32 | values)
    keys = keys[run_offsets(keys)[:-1]]
    return keys.astype(np.int32), np.diff(
        np.searchsorted(keys, np.arange(n_texts + 1) << 32)
    )
