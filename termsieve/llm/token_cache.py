"""Tokenizer file helpers and a bounded per-task cache of token ids for text pieces."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from termsieve.llm.arrays import unpack
from termsieve.runtime import BROADCAST_LIMIT_BYTES
from termsieve.sources.files import join_path

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 64
_CACHE_ENTRY_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.binary()})


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return join_path(directory, name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file from any Spark-supported file system to the executors."""
    files = spark.read.format("binaryFile").load(path)
    file = (
        files.filter(files["length"] <= BROADCAST_LIMIT_BYTES).select("content").first()
    )
    if file is None:
        raise ValueError(
            f"{path} is empty or larger than {BROADCAST_LIMIT_BYTES} bytes."
        )
    return spark.sparkContext.broadcast(bytes(file["content"]))


class TokenCache:
    """A bounded cache that calls ``encode`` (strings to packed token ids) only on misses."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = _MAX_CACHED_PIECES
    ):
        self._encode, self._capacity = encode, capacity
        self._known = pa.record_batch([[], []], _CACHE_ENTRY_SCHEMA)

    def ids(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order, and ``offsets`` converted from piece to token offsets."""
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary
        matches = pc.index_in(self._known["piece"], distinct)
        hits = matches.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(distinct)) == 0)
        new_ids = self._encode(distinct.take(misses))
        lookup = pa.concat_arrays(
            [self._known["ids"].filter(matches.is_valid()), new_ids]
        )
        self._remember(
            pa.record_batch([distinct.take(misses), new_ids], self._known.schema)
        )
        positions = np.argsort(np.append(hits, misses))[encoded.indices.to_numpy()]
        ids, piece_offsets = unpack(lookup.take(positions), ID_TYPE)
        return ids, piece_offsets[offsets]

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache short pieces up to capacity. Frequent ones appear early, so nothing is evicted."""
        if free_slots := self._capacity - len(self._known):
            is_short = pc.less_equal(
                pc.binary_length(entries["piece"]), _MAX_CACHED_PIECE_LENGTH
            )
            self._known = pa.concat_batches(
                [self._known, entries.filter(is_short)[:free_slots]]
            )
