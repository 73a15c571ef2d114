"""Word, symbol and repetition counts for a batch of texts, with per-line profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    record,
    factorize_rows,
    splitmix64_mix,
    segment_sums,
)
from termsieve.llm.words import Words, hash_strings, split_words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in MEASURES)
    + ", line_no array<int>, line_hash array<bigint>, line_words array<int>"
)


def profile_texts(texts: pa.Array) -> pa.Array:
    """Compute exact ``MEASURES`` per text, and each non-blank line's index, hash and word count."""
    split = pc.split_pattern(texts, "\n")
    lines = split.values
    line_offsets = split.offsets.to_numpy()
    line_words = split_words(lines)
    words = line_words._replace(offsets=line_words.offsets[line_offsets])

    nonblank = np.flatnonzero(line_words.counts)
    text_idx = owners(np.diff(line_offsets))[nonblank]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    line_codes = lines.dictionary_encode().indices.to_numpy()[nonblank]
    n_distinct = np.bincount(
        np.unique(text_idx << 32 | line_codes) >> 32, minlength=len(texts)
    )

    offsets = lengths_to_offsets(n_lines)
    return record(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        n_dup_lines=n_lines - n_distinct,
        n_repeat_words=_count_repeated_words(words),
        line_no=to_list_array(
            (nonblank - line_offsets[text_idx]).astype(np.int32), offsets
        ),
        line_hash=to_list_array(
            _hash_normalised_lines(line_words)[nonblank].view(np.int64), offsets
        ),
        line_words=to_list_array(line_words.counts[nonblank].astype(np.int32), offsets),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    columns = [words.codes[starts + pos] for pos in range(REPEAT_WINDOW)]
    ngram_ids = factorize_rows(
        np.stack([owners(n_windows).astype(np.int32), *columns], axis=1)
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.codes), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(covered, words.offsets)


def _hash_normalised_lines(lines: Words) -> np.ndarray:
    """Hash each line's word sequence after lowercasing and replacing digit runs with ``0``."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(lines.vocabulary), "[0-9]+", "0"
    )
    positions = concat_ranges(0, lines.counts).view(np.uint64)
    return segment_sums(
        splitmix64_mix(hash_strings(normalised)[lines.codes] + positions), lines.offsets
    )
