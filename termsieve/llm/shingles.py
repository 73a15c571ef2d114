"""Word shingle sets, MinHash embeddings, and pairwise comparisons within a bounded tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack_rows,
    batch_slices,
    concat_ranges,
    record,
    run_offsets,
    splitmix64_mix,
    segment_sums,
)
from termsieve.llm.words import hash_strings, split_words

COORDINATES = 128
TOKEN_BYTES = 4
EMBEDDING_SCHEMA = "node bigint, n_shingles bigint, tokens binary, sketch binary"

SKETCH_BITS = 4
_SHINGLES_PER_BATCH = 1 << 16
_CELLS_AT_ONCE = 1 << 22


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, and the per-text offsets.

    A shingle is ``size`` consecutive lowercased words. A shorter text yields a single shingle if
    it has at least one word.
    """
    words = split_words(texts)
    counts = np.maximum(words.counts - size + 1, np.sign(words.counts))
    starts = lengths_to_offsets(words.counts + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    padded[concat_ranges(starts[:-1], words.counts)] = vocab_hashes[words.codes]
    factors = splitmix64_mix(np.arange(1, size + 1, dtype=np.uint64)) | 1
    combined = sum(
        padded[pos : pos - size] * factor for pos, factor in enumerate(factors)
    )
    hashes = splitmix64_mix(combined[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = run_offsets(owners(counts), hashes)[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def minhash_embed(texts: pa.Array, size: int) -> pa.Array:
    """Compute the hash (``node``), size, ``tokens`` and ``sketch`` of each text's shingle set.

    ``tokens`` is a MinHash signature of ``COORDINATES`` values. Two sets match on each value with
    probability equal to their Jaccard similarity. ``sketch`` keeps ``SKETCH_BITS`` bits per token.
    """
    hashes, offsets = shingle_sets(texts, size)
    counts = np.diff(offsets)
    factors = (
        splitmix64_mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | 1
    ).astype(np.uint32)
    tokens = np.zeros((len(texts), COORDINATES), np.uint32)
    nonempty = np.flatnonzero(counts)
    for batch_slice in batch_slices(counts[nonempty], _SHINGLES_PER_BATCH):
        rows = nonempty[batch_slice]
        values = hashes[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(np.uint32)
        starts = offsets[rows] - offsets[rows[0]]
        tokens[rows] = np.stack(
            [np.minimum.reduceat(values * f, starts) for f in factors], axis=1
        )
    token_hashes = splitmix64_mix(tokens.astype(np.uint64)).astype(np.uint8)
    bit_planes = [
        np.packbits(token_hashes >> bit & 1, axis=1) for bit in range(SKETCH_BITS)
    ]
    return record(
        node=segment_sums(hashes, offsets).view(np.int64),
        n_shingles=counts,
        tokens=pack_rows(tokens),
        sketch=pack_rows(np.hstack(bit_planes)),
    )


def count_sketch_matches(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count matching coordinates per sketch pair, an upper bound on matching MinHash tokens."""
    packed = sketches.view(np.uint64).reshape(-1, SKETCH_BITS, COORDINATES // 64)
    diff_bits = packed.take(left, axis=0) ^ packed.take(right, axis=0)
    n_matches = np.full(len(left), COORDINATES, np.int16)
    for bit_planes in diff_bits.T:
        n_matches -= np.bitwise_count(np.bitwise_or.reduce(list(bit_planes)))
    return n_matches


def intersection_sizes(
    hashes: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the exact intersection size of each shingle set in ``left`` with each in ``right``."""
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_offsets(hashes[order]))
    rows = owners(np.diff(offsets))[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = owners(doc_freqs[doc_freqs > 1])
    n_sets = len(offsets) - 1
    sizes = np.zeros((n_sets, n_sets), np.int64)[left, right]
    block_offsets = run_offsets(columns // (_CELLS_AT_ONCE // n_sets))
    for start, end in zip(block_offsets, block_offsets[1:]):
        incidence = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    if left == right:
        np.fill_diagonal(sizes, np.diff(offsets)[left])
    return sizes
