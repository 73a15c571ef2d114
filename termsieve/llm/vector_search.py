"""Exact top-k inner product search over sharded vectors, with one KD-tree per shard."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from termsieve.llm.arrays import owners, concat_ranges
from termsieve.llm.execution import prepare_for_udf, checkpoint_and_release_shuffles
from termsieve.llm.kd_tree import (
    NO_ID,
    NO_SCORE,
    QueryBatch,
    KDTree,
    build_tree,
    search_tree,
)
from termsieve.operators.ordering import top_per_group
from termsieve.runtime import evaluate_once, partition_by

SHARD_ROWS = 65_536
BLOCK_ROWS = 2_048
LEAF_SIZE = 256

_HIT_COLUMNS = ("query_id", "query_key", "vec_id", "score")
_SEARCH_RESULT_SCHEMA = "block bigint, queries binary, " + ", ".join(
    f"{name} array<bigint>" for name in _HIT_COLUMNS
)

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if not a valid bigint."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, breaking ties by smaller id.

    Both inputs need an integer id and an integer vector (see :func:`quantize`); other columns are
    ignored. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. ``skip_own``
    excludes vectors with the same id as the query.

    Vectors are hash-partitioned into shards of up to roughly ``shard_rows`` rows, each indexed by
    a KD-tree, and queries into blocks of roughly ``block_rows``. Each block searches one shard
    first, then uses its k-th best results as lower bounds to prune tree nodes in the other shards.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm would
    overflow 64 bits. Shorter vectors are zero-padded. Duplicate vector rows count as separate hits.
    Duplicate query rows are deduplicated, while distinct queries that share an id are ranked
    separately. The result is empty if either input is empty.
    """
    if min(k, shard_rows, block_rows) < 1 or leaf_size < 2:
        raise ValueError("All sizes must be at least 1, and the leaf size at least 2.")

    def build_shard_tree(table: pa.Table) -> Sequence[np.ndarray]:
        return build_tree(
            table["id"].to_numpy(), _to_matrix(table["vector"]), leaf_size
        )

    def build_query_batch(table: pa.Table) -> Sequence[np.ndarray]:
        lower_bounds = np.full(len(table), NO_SCORE), np.full(len(table), NO_ID)
        ids = table["id"].to_numpy()
        keys = table["key"].to_numpy()
        return QueryBatch(ids, keys, _to_matrix(table["vector"]), *lower_bounds)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield _search_shard(row["block"], row["tree"], row["queries"], k, skip_own)

    def search_assigned_shards(blocks: DataFrame) -> DataFrame:
        assignments = partition_by(blocks.select("block", "queries", "shard"), "shard")
        return assignments.join(trees.hint("merge"), "shard", "left").mapInArrow(
            search_partition, _SEARCH_RESULT_SCHEMA
        )

    num_rows = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(num_rows / shard_rows),
        min(math.ceil(num_rows / leaf_size), parallelism),
        1,
    )
    # Keep at most k copies of a duplicate row, since no more can appear in a top-k result.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    vector_rows = _deduplicate_vectors(vectors, id_col, vector_col).withColumn(
        "count", copies
    )
    trees = checkpoint_and_release_shuffles(
        _serialize_groups(vector_rows, num_shards, build_shard_tree).toDF(
            "shard", "tree"
        )
    )

    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    blocks = _serialize_groups(
        _deduplicate_vectors(queries, id_col, vector_col), num_blocks, build_query_batch
    )
    initial_shard = col("block") % num_shards
    initial_results = checkpoint_and_release_shuffles(
        search_assigned_shards(
            blocks.toDF("block", "queries").withColumn("shard", initial_shard)
        )
    )
    replicated_blocks = initial_results.withColumn(
        "shard", explode(expr(f"sequence(0L, {num_shards - 1}L)"))
    )
    remaining_results = search_assigned_shards(
        replicated_blocks.filter(col("shard") != initial_shard)
    )

    hits = initial_results.union(remaining_results).select(
        inline(arrays_zip(*_HIT_COLUMNS))
    )
    ranked = top_per_group(
        hits, ["query_id", "query_key"], [desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _deduplicate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return distinct valid (``id``, ``vector``) rows with their ``count`` and hash ``key``."""
    vectors = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("given")
    )
    vectors = evaluate_once(
        prepare_for_udf(vectors), vector=col("given").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return (
        valid_vectors.groupBy("id", "vector")
        .count()
        .withColumn("key", xxhash64("id", "vector"))
    )


def _serialize_groups(
    df: DataFrame,
    num_groups: int,
    build_arrays: Callable[[pa.Table], Sequence[np.ndarray]],
) -> DataFrame:
    """Hash-partition rows into groups and return each group's number and serialized arrays."""

    def serialize_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "number": table["number"][:1],
                "stored": [_serialize_arrays(build_arrays(table))],
            }
        )

    partitioned_df = partition_by(
        df.withColumn("number", pmod("key", lit(num_groups))), "number"
    )
    return partitioned_df.groupBy("number").applyInArrow(
        serialize_group, "number bigint, stored binary"
    )


def _search_shard(
    block_id: int, tree_bytes: bytes | None, query_bytes: bytes, k: int, skip_own: bool
) -> pa.RecordBatch:
    """Search one shard for a block of queries.

    Returns one row with the hits and the queries, whose lower bounds are set to their k-th results.
    """
    queries = QueryBatch(*_deserialize_arrays(query_bytes))
    scores = ids = np.full((len(queries.ids), k), NO_SCORE)
    if tree_bytes is not None:
        scores, ids, _ = search_tree(
            KDTree(*_deserialize_arrays(tree_bytes)), queries, k, skip_own
        )
        query_bytes = _serialize_arrays(
            queries._replace(floor_scores=scores[:, -1], floor_ids=ids[:, -1])
        )
    query_idx, rank_idx = np.nonzero(scores > NO_SCORE)
    hits = (
        queries.ids[query_idx],
        queries.keys[query_idx],
        ids[query_idx, rank_idx],
        scores[query_idx, rank_idx],
    )
    columns = {
        name: [values.astype(np.int64)] for name, values in zip(_HIT_COLUMNS, hits)
    }
    return pa.record_batch({"block": [block_id], "queries": [query_bytes], **columns})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[owners(lengths), concat_ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix


def _serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize integer arrays, downcasting each to the smallest signed dtype that fits."""
    dtypes = [
        np.min_scalar_type(min(int(x.min()), -1 - int(x.max()), -1)) for x in arrays
    ]
    buffer = io.BytesIO()
    np.savez(buffer, *[array.astype(dtype) for array, dtype in zip(arrays, dtypes)])
    return buffer.getvalue()


def _deserialize_arrays(data: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(data)).values())
