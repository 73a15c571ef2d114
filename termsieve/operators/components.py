"""Connected components of an undirected graph with integer nodes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from termsieve.runtime import checkpoint

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``i``-``j`` with a representative node, as ``component``.

    Uses iterative graph contraction: each node merges into the neighbour with the lowest hash,
    which removes a constant fraction of the nodes regardless of graph diameter (Bögeholz, Brand
    and Todor, 2020). Once at most ``edges_per_task`` edges remain, a single task runs union-find.
    """
    edges = checkpoint(edges.select("i", "j"))
    labels = None
    for iteration in count():
        is_last = edges.count() <= edges_per_task
        if is_last:
            representatives = edges.coalesce(1).mapInArrow(
                _run_local_union_find, "node bigint, component bigint"
            )
        else:
            representatives = checkpoint(_find_min_neighbours(edges, seed=iteration))
        labels = (
            representatives
            if labels is None
            else checkpoint(_relabel(labels, "component", representatives))
        )
        if is_last:
            return labels
        contracted = _relabel(
            _relabel(edges, "i", representatives), "j", representatives
        ).filter("i <> j")
        edges = checkpoint(
            contracted.selectExpr("least(i, j) AS i", "greatest(i, j) AS j").distinct()
        )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, i, i, i, j, j, i, j, j) AS (node, choice)")
    min_neighbour = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(min_neighbour.alias("component"))


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    mapping = representatives.select(
        col("node").alias(column), col("component").alias("leader")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)


def _run_local_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find, merging each edge's higher root into the lower until all roots match."""
    edge_arrays = [
        np.stack([batch["i"].to_numpy(), batch["j"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch([nodes, nodes[parent]], names=["node", "component"])
