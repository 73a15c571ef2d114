"""Tokenize batches of texts into dictionary-encoded words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termsieve.llm.arrays import lengths_to_offsets, owners, segment_sums


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
