"""Tokenize text with a ``tokenizers`` definition file, caching words to avoid re-encoding."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from termsieve.llm.arrays import lengths_to_offsets, pack, unpack
from termsieve.llm.token_cache import ID_TYPE, TokenCache

_TEXTS_PER_BATCH = 16
_WORDS_PER_TEXT = 128


class TextEncoder:
    """Produces the same ids as running the tokenizer on whole texts, adding no special tokens."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._splits_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in t.content or t.lstrip or t.rstrip for t in added_tokens.values()
            )
        )
        if self._splits_at_spaces:
            # Disable the library's cache: behind TokenCache it would only see new words.
            model._resize_cache(0)
            self._cache = TokenCache(self._encode_pieces)
            self._token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
            for token, idx in tokenizer.get_vocab().items():
                self._token_bytes[idx] = len(
                    token.encode() if idx in added_tokens else token
                )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must not be null."""
        if self._splits_at_spaces:
            return self._cache.ids(*_split_before_spaces(texts))
        return unpack(self._encode(texts), ID_TYPE)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating those that start with a space and a letter for speed."""
        is_word = pc.match_substring_regex(pieces, r"^ \pL").to_numpy(
            zero_copy_only=False
        )
        data, offsets = unpack(pieces.filter(is_word))
        concatenated = pack(data, np.append(offsets[:-1:_WORDS_PER_TEXT], len(data)))
        ids = unpack(self._encode(concatenated.view(pa.string())), ID_TYPE)[0]
        words = pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        encoded = pa.concat_arrays([words, self._encode(pieces.filter(~is_word))])
        return encoded.take(
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts[start : start + _TEXTS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            parts.append(pack(flat_ids, lengths_to_offsets([*map(len, ids)])))
        return pa.concat_arrays(parts)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is adjacent to a visible ASCII character.

    A byte-level tokenizer always splits at these positions.
    """
    data, offsets = unpack(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
