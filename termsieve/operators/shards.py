"""Iterative computation over a sharded sparse matrix with one column and one vector per term.

Rows stay in place, in large shards of bounded size. Vectors are hash-partitioned by term across
owner partitions (``homes``). Each pass sends every shard the vectors for its terms once, and the
owners sum the shards' partial results, so no single machine holds the full vocabulary.

Routing between shards and owners is precomputed. A pass therefore shuffles just one compressed
matrix between each shard and each owner, with no term strings or per-term rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termsieve.runtime import cached, checkpoint

_BYTES_PER_SHARD = 96 << 20
_NUMBERS_PER_SHARD = 20_000_000
_TERMS_PER_SHARD = 2_000_000
_FEWEST_LINKS_PER_SHARD = 500_000
_MOST_LINKS_PER_SHARD = 8_000_000
_CELLS_AT_ONCE = 500_000
_CELLS_PER_BLOCK = 250_000

# Message schema: ``to`` is the destination shard or owner, which reads messages in ``tag`` order.
_PARCEL = "to int, tag int, content binary"
_PARCEL_WITH_TERMS = f"{_PARCEL}, terms array<string>"
_TERM_LIST = -1

ArrayFunction = Callable[..., np.ndarray]


class Shard(NamedTuple):
    """Compressed row blocks whose ``size`` distinct terms are encoded as zero-based indices."""

    size: int
    packed: pa.ChunkedArray

    def blocks(self) -> Iterator[list[np.ndarray]]:
        """Iterate over blocks, each as per-cell term indices, row lengths and the other columns."""
        return map(_unpack, self.packed)


@dataclass(frozen=True)
class ShardedMatrix:
    """A matrix from :func:`in_shards`. Vectors are DataFrames with one packed array per owner."""

    blocks: DataFrame
    routes: DataFrame
    terms: DataFrame
    count: int

    def slots(self) -> DataFrame:
        """Return each ``term`` with its owner (``home``) and index within that owner (``slot``)."""
        return self.terms.selectExpr("to AS home", "posexplode(terms) AS (slot, term)")

    def hold(self, slots: DataFrame) -> DataFrame:
        """Pack vectors for :meth:`sweep` from all :meth:`slots` rows plus a ``vector`` column."""

        def pack_vectors(key: tuple, rows: pa.Table) -> pa.Table:
            matrix = as_matrix(rows.sort_by("slot")["vector"].combine_chunks())
            return _build_messages([(key[0].as_py(), 0, _pack(matrix))])

        partitioned = slots.select("home", "slot", "vector").repartitionById(
            self.count, "home"
        )
        return checkpoint(
            partitioned.groupBy("home").applyInArrow(pack_vectors, _PARCEL)
        )

    def sweep(
        self,
        shard_func: ArrayFunction,
        *vectors: DataFrame,
        finish: ArrayFunction = np.asarray,
        beside: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Run one pass. ``shard_func(shard, *vectors)`` must return one row per term in the shard.

        These rows are summed per term in double precision, and ``finish(sums, *beside)`` produces
        the new vectors. The vectors in ``beside`` are not sent to the shards.
        """
        num_owners, num_inputs = self.count, len(vectors)

        def scatter_vectors(
            key: tuple, routes: pa.Table, messages: pa.Table
        ) -> pa.Table:
            arrays = [array for _, (array,) in _unpack_messages(messages)]
            return _build_messages(
                (shard_id, key[0].as_py(), _pack(*(array[slots] for array in arrays)))
                for shard_id, (slots,) in _unpack_messages(routes)
            )

        def process_shard(key: tuple, blocks: pa.Table, messages: pa.Table) -> pa.Table:
            packed = blocks.sort_by("tag")["content"]
            (hashes,) = _unpack(packed[0])
            owner_indices = _group_indices_by_owner(hashes, num_owners)
            inputs = [None] * num_inputs
            for owner_id, arrays in _unpack_messages(messages):
                for i, array in enumerate(arrays):
                    if inputs[i] is None:
                        inputs[i] = np.empty(
                            (len(hashes), *array.shape[1:]), array.dtype, "F"
                        )
                    inputs[i][owner_indices[owner_id]] = array
            results = shard_func(Shard(len(hashes), packed[1:]), *inputs)
            return _build_messages(
                (to, key[0].as_py(), _pack(results[indices]))
                for to, indices in owner_indices.items()
            )

        def aggregate_results(
            key: tuple, routes: pa.Table, messages: pa.Table
        ) -> pa.Table:
            shard_slots = {
                shard_id: slots for shard_id, (slots,) in _unpack_messages(routes)
            }
            num_terms = max(slots.max() for slots in shard_slots.values()) + 1
            sums = None
            side_inputs = []
            for tag, (array,) in _unpack_messages(messages):
                if tag in shard_slots:
                    sums = (
                        np.zeros((num_terms, *array.shape[1:]))
                        if sums is None
                        else sums
                    )
                    sums[shard_slots[tag]] += array
                else:
                    side_inputs.append(array)
            return _build_messages(
                [(key[0].as_py(), 0, _pack(finish(sums, *side_inputs)))]
            )

        if vectors:
            shard_inputs = self._meet(
                self.routes, _tag_vectors(vectors), scatter_vectors
            )
            results = self._meet(self.blocks, [shard_inputs], process_shard)
        else:
            grouped_blocks = self.blocks.groupBy("to")
            results = grouped_blocks.applyInArrow(
                lambda key, rows: process_shard(key, rows, rows[:0]), _PARCEL
            )
        return checkpoint(
            self._meet(
                self.routes,
                [results, *_tag_vectors(beside, num_owners)],
                aggregate_results,
            )
        )

    def table(self, schema: str, *vectors: DataFrame) -> DataFrame:
        """Return one row per ``term``, with ``vectors`` as the columns declared in ``schema``."""
        column_names = ["term", *(column.split()[0] for column in schema.split(","))]

        def unpack_vectors(terms: pa.Table, messages: pa.Table) -> pa.Table:
            columns = [
                array if array.ndim == 1 else as_vectors(array)
                for _, (array,) in _unpack_messages(messages)
            ]
            return pa.table([terms["terms"][0].values, *columns], column_names)

        terms = self.terms.repartitionById(self.count, "to")
        return self._meet(
            terms, _tag_vectors(vectors), unpack_vectors, f"term string, {schema}"
        )

    def _meet(
        self,
        partitioned: DataFrame,
        parcels: list[DataFrame],
        func: Callable,
        schema: str = _PARCEL,
    ) -> DataFrame:
        grouped_messages = _group_by_destination(
            reduce(DataFrame.union, parcels), self.count
        )
        return (
            partitioned.groupBy("to")
            .cogroup(grouped_messages)
            .applyInArrow(func, schema)
        )


@contextmanager
def in_shards(
    rows: DataFrame, width: int, cells_per_block: int = _CELLS_PER_BLOCK
) -> Iterator[ShardedMatrix]:
    """Shard and cache rows with a non-empty ``terms`` array, sized for ``width`` values per term.

    All other columns must be numeric. Each partition becomes one shard, or several if its rows or
    their vectors are too large. The fewer terms the partitions share, the less a pass shuffles.
    """
    split_partition = partial(
        _split_into_shards,
        cells=cells_per_block,
        most_terms=max_terms_per_shard(width),
        most_bytes=_BYTES_PER_SHARD,
    )
    sharded = checkpoint(
        rows.mapInArrow(split_partition, f"{_PARCEL_WITH_TERMS}, task int")
    )
    shard_id = col("to") * sharded.rdd.getNumPartitions() + col("task")
    sharded = sharded.withColumn("to", shard_id).drop("task")
    count = (sharded.agg(F.max("to")).first()[0] or 0) + 1
    slot_requests = sharded.where(col("tag") == _TERM_LIST).mapInArrow(
        partial(_build_slot_requests, homes=count), _PARCEL_WITH_TERMS
    )
    assignments = checkpoint(
        _group_by_destination(slot_requests, count).applyInArrow(
            _assign_slots, _PARCEL_WITH_TERMS
        )
    )
    terms, routes = (assignments.where(f"tag {op} {_TERM_LIST}") for op in ("=", "<>"))
    with _cache_partitioned(sharded, count) as blocks, _cache_partitioned(
        routes, count
    ) as cached_routes:
        yield ShardedMatrix(blocks, cached_routes, terms, count)


def max_terms_per_shard(width: int) -> int:
    """Return the term count that triggers a new shard, given ``width`` values per term."""
    return min(_NUMBERS_PER_SHARD // width, _TERMS_PER_SHARD)


def choose_shard_count(spark: SparkSession, links: int) -> int:
    """Return the shard count for ``links`` term pairs: one per core, within shard size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(links / _FEWEST_LINKS_PER_SHARD),
    )
    return max(math.ceil(links / _MOST_LINKS_PER_SHARD), parallelism, 1)


def transform_vectors(func: ArrayFunction, *vectors: DataFrame) -> DataFrame:
    """Apply ``func`` to each owner's vectors and return the resulting vectors."""

    def transform_owner(messages: pa.Table) -> pa.Table:
        transformed = func(*(array for _, (array,) in _unpack_messages(messages)))
        return _build_messages(
            [(messages["to"][0].as_py(), 0, _pack(np.asarray(transformed)))]
        )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from transform_owner(pa.table(batch.slice(row, 1))).to_batches()

    if len(vectors) == 1:
        return vectors[0].mapInArrow(transform_batches, _PARCEL)
    return (
        reduce(DataFrame.union, _tag_vectors(vectors))
        .groupBy("to")
        .applyInArrow(transform_owner, _PARCEL)
    )


def total(summary: ArrayFunction, *vectors: DataFrame) -> np.ndarray | int:
    """Sum a small ``summary`` of each owner's vectors, returning 0 if there are no terms."""
    return sum(
        _unpack(content)[0]
        for content in transform_vectors(summary, *vectors).toArrow()["content"]
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of single-precision vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


@contextmanager
def _cache_partitioned(parcels: DataFrame, count: int) -> Iterator[DataFrame]:
    partitioned = (
        parcels.drop("terms").repartitionById(count, "to").sortWithinPartitions("to")
    )
    with cached(partitioned):
        # Materialize the cache so Spark knows its partitioning; otherwise each pass reshuffles it.
        partitioned.count()
        yield partitioned


def _group_by_destination(parcels: DataFrame, count: int) -> GroupedData:
    return parcels.repartitionById(count, "to").groupBy("to")


def _tag_vectors(vectors: Sequence[DataFrame], first: int = 0) -> list[DataFrame]:
    return [df.withColumn("tag", lit(tag)) for tag, df in enumerate(vectors, first)]


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], cells: int, most_terms: int, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into shards numbered from 0, yielding each one's blocks, then its terms."""
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    chunks, shard_id = _coalesce_batches(batches), 0
    while True:
        vocabulary = pa.array([], pa.string())
        shard_bytes = 0
        tag = 0
        for rows in chunks:
            row_terms = rows["terms"].combine_chunks()
            encoded = pa.concat_arrays(
                [vocabulary, row_terms.flatten().cast(vocabulary.type)]
            ).dictionary_encode()
            term_indices = encoded.indices.to_numpy()[len(vocabulary) :]
            vocabulary = encoded.dictionary
            lengths = row_terms.value_lengths().to_numpy()
            columns = [
                lengths,
                *(column.to_numpy() for column in rows.drop_columns("terms").columns),
            ]
            offsets = np.append(0, lengths.cumsum())
            _, block_starts = np.unique(offsets[:-1] // cells, return_index=True)
            for start, end in pairwise([*block_starts, len(rows)]):
                block_indices = term_indices[offsets[start] : offsets[end]]
                content = _pack(
                    block_indices, *(column[start:end] for column in columns)
                )
                yield _build_message_with_terms(shard_id, tag, content).append_column(
                    "task", partition_id
                )
                shard_bytes = shard_bytes + len(content)
                tag = tag + 1
            if shard_bytes >= most_bytes or len(vocabulary) >= most_terms:
                break
        if not tag:
            return
        hashes = pd.util.hash_array(
            vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
        content = _pack(hashes.astype(np.uint32))
        yield _build_message_with_terms(
            shard_id, _TERM_LIST, content, vocabulary
        ).append_column("task", partition_id)
        shard_id += 1


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Drop rows without terms and buffer the rest so a shard's vocabulary is rebuilt less often."""
    buffer, cells = [], 0
    for batch in batches:
        lengths = batch["terms"].value_lengths().fill_null(0).to_numpy()
        buffer.append(batch.filter(lengths > 0))
        cells += lengths.sum()
        if cells >= _CELLS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, cells = [], 0
    if cells:
        yield pa.Table.from_batches(buffer)


def _build_slot_requests(
    batches: Iterator[pa.RecordBatch], homes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, content, terms in zip(
            batch["to"], batch["content"], batch["terms"]
        ):
            for owner_id, indices in _group_indices_by_owner(
                *_unpack(content), homes
            ).items():
                yield _build_message_with_terms(
                    owner_id, shard_id.as_py(), b"", terms.values.take(indices)
                )


def _assign_slots(key: tuple, wanted: pa.Table) -> pa.Table:
    """Build an owner's vocabulary and, for each shard, the slots of that shard's terms in it."""
    owner_id, wanted = key[0].as_py(), wanted.sort_by("tag")
    term_lists = wanted["terms"].combine_chunks()
    encoded = term_lists.flatten().dictionary_encode()
    shard_slots = np.split(
        encoded.indices.to_numpy(), term_lists.value_lengths().to_numpy().cumsum()
    )
    routes = [
        _build_message_with_terms(owner_id, tag.as_py(), _pack(slots))
        for tag, slots in zip(wanted["tag"], shard_slots)
    ]
    return pa.Table.from_batches(
        [
            _build_message_with_terms(owner_id, _TERM_LIST, b"", encoded.dictionary),
            *routes,
        ]
    )


def _group_indices_by_owner(hashes: np.ndarray, homes: int) -> dict[int, np.ndarray]:
    owner_ids = (hashes % homes).astype(np.min_scalar_type(homes))
    groups = np.split(
        np.argsort(owner_ids, kind="stable"), np.bincount(owner_ids).cumsum()
    )
    return {
        owner_id: indices for owner_id, indices in enumerate(groups) if len(indices)
    }


def _build_messages(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    schema = pa.schema({"to": pa.int32(), "tag": pa.int32(), "content": pa.binary()})
    return pa.table([list(column) for column in zip(*rows)], schema=schema)


def _build_message_with_terms(
    to: int, tag: int, content: bytes, terms: Sequence[str] = ()
) -> pa.RecordBatch:
    terms_column = pa.ListArray.from_arrays(
        [0, len(terms)], pa.array(terms, pa.string())
    )
    return (
        _build_messages([(to, tag, content)])
        .append_column("terms", terms_column)
        .to_batches()[0]
    )


def _unpack_messages(parcels: pa.Table) -> Iterator[tuple[int, list[np.ndarray]]]:
    tags = parcels["tag"].to_numpy()
    return (
        (int(tags[row]), _unpack(parcels["content"][row])) for row in np.argsort(tags)
    )


def _pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays losslessly, byte-shuffling first so that similar bytes are adjacent."""
    packed = []
    for array in arrays:
        byte_planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.ravel()
        packed.append(
            (array.dtype, array.shape, pa.compress(byte_planes, "zstd", asbytes=True))
        )
    return pickle.dumps(packed)


def _unpack(content: pa.BinaryScalar) -> list[np.ndarray]:
    arrays = []
    for dtype, shape, compressed in pickle.loads(content.as_buffer()):
        size = math.prod(shape)
        byte_planes = np.frombuffer(
            pa.decompress(compressed, size * dtype.itemsize, "zstd"), np.uint8
        )
        arrays.append(
            np.stack(byte_planes.reshape(dtype.itemsize, size), 1)
            .view(dtype)
            .reshape(shape)
        )
    return arrays
