"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Leaf ``i`` stores ``rank * width + i`` for the pair whose left token starts at byte ``i``. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves: the merged token, the right token it absorbed, and the
previous active token. A piece of ``n`` bytes therefore takes ``O(n log n)`` steps.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.arrays import (
    lengths_to_offsets,
    pack,
    batch_slices,
    concat_ranges,
    unpack,
)
from termsieve.llm.token_cache import ID_TYPE

# Vectorized NumPy merging is slower than plain Python for small batches.
_MIN_VECTORIZED_BATCH = 16
_LEAVES_PER_BATCH = 1 << 16


class PairMerger:
    """BPE encoder for pieces. ``ranks`` must map every token and every single byte to its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._none = max(ranks.values()) + 1
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._token_ids = np.fromiter(ranks.values(), ID_TYPE)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] * (self._none + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._pair_ranks = np.array([*pair_ranks.values(), self._none])

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode non-empty pieces as packed binary token ids. In-vocabulary pieces skip merging."""
        pieces = pieces.cast(pa.binary())
        lengths = pc.binary_length(pieces).to_numpy()
        vocab_index = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        widths = np.where(
            vocab_index < 0, 2 ** np.ceil(np.log2(lengths)).astype(np.int64), 0
        )
        order = [np.flatnonzero(vocab_index >= 0)]
        parts = [
            pack(self._token_ids[vocab_index[order[0]]], np.arange(len(order[0]) + 1))
        ]
        for width in np.unique(widths[vocab_index < 0]).tolist():
            order.append(rows := np.flatnonzero(widths == width))
            for row_slice in batch_slices(widths[rows], _LEAVES_PER_BATCH):
                batch = pieces.take(rows[row_slice])
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    parts.append(self._merge_in_step(batch, width))
                else:
                    parts.append(
                        pa.array(
                            [self._merge(piece, width) for piece in batch.to_pylist()]
                        )
                    )
        return pa.concat_arrays(parts).take(np.argsort(np.concatenate(order)))

    def _merge(self, piece: bytes, width: int) -> bytes:
        """Apply BPE merges to one piece using a segment tree with ``width`` leaves."""
        size, sentinel = len(piece), self._none * width
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [sentinel] * (2 * width)

        def update_leaf(start: int, is_active: bool = True) -> None:
            node, key = width + start, sentinel
            if is_active and next_pos[start] < size:
                pair = piece[start : next_pos[next_pos[start]]]
                key = min(self._ranks.get(pair, self._none) * width + start, sentinel)
            while node and tree[node] != key:
                tree[node] = key
                node, key = node // 2, min(key, tree[node ^ 1])

        for start in range(size - 1):
            update_leaf(start)
        while tree[1] < sentinel:
            start = tree[1] % width
            right = next_pos[start]
            next_pos[start], prev_pos[next_pos[right]] = next_pos[right], start
            update_leaf(right, is_active=False)
            update_leaf(start)
            if start:
                update_leaf(prev_pos[start])
        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return np.array(ids, ID_TYPE).tobytes()

    def _merge_in_step(self, pieces: pa.Array, width: int) -> pa.Array:
        """Apply vectorized BPE merges to a batch, using one tree of ``width`` leaves per piece.

        All arrays have ``2 * width`` slots per piece. Tokens occupy the leaf slots, so the empty
        slots before and after each piece act as sentinels for its doubly linked list.
        """
        data, offsets = unpack(pieces)
        bases = np.arange(len(pieces)) * 2 * width
        slots = np.arange(len(pieces) * 2 * width + 2)
        leaves = concat_ranges(bases + width, np.diff(offsets))
        tokens = np.full(len(slots), self._none)
        tree = np.full(len(slots), self._none * width)
        tokens[leaves] = self._byte_ids[data]
        next_pos, prev_pos = slots + 1, slots - 1

        def compute_keys(positions: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                tokens[positions] * (self._none + 1) + tokens[next_pos[positions]]
            )
            return self._pair_ranks[pair_indices] * width + (positions & (width - 1))

        tree[leaves] = compute_keys(leaves)
        trees = tree[:-2].reshape(len(pieces), 2 * width)
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(bases := bases[tree[bases + 1] < self._none * width]):
            rank, start = np.divmod(tree[bases + 1], width)
            left = bases + width + start
            right = next_pos[left]
            tokens[left], tokens[right] = rank, self._none
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (right, left, np.where(start > 0, prev_pos[left], left)):
                key = tree[changed] = compute_keys(changed)
                node = changed - bases
                for _ in range(width.bit_length() - 1):
                    key = np.minimum(key, tree[(bases + node) ^ 1])
                    node >>= 1
                    tree[bases + node] = key

        is_active = tokens[:-2].reshape(len(pieces), -1) < self._none
        return pack(
            tokens[:-2][is_active.ravel()].astype(ID_TYPE),
            lengths_to_offsets(is_active.sum(axis=1)),
        )
