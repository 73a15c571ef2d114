"""Compute exact links from Chosen Path leaf buckets without materializing a row per pair.

Sketches within each leaf are compared by brute force, in tiles. The first pass assigns sets with
a candidate match to blocks, so that most candidates are co-located. The second pass finds the
block pairs that contain candidates. The full shingle sets are then verified in one tile per block
pair. Each pair of sets belongs to exactly one such tile, however many leaves contain it, so its
link is counted once, within that tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    xxhash64,
)

from termsieve.llm.arrays import (
    to_list_array,
    numbers,
    lengths_to_offsets,
    owners,
    pack,
    batch_slices,
    concat_ranges,
    run_offsets,
    segment_sums,
    unpack,
)
from termsieve.llm.execution import map_groups, checkpoint_and_release_shuffles
from termsieve.llm.shingles import (
    count_sketch_matches,
    intersection_sizes,
    shingle_sets,
)
from termsieve.runtime import join_totals

_INITIAL_PROBES = 8
_PAIRS_PER_BATCH = 1 << 14
_SHINGLES_PER_BLOCK = 1 << 18


def find_exact_links(
    leaves: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    min_sketch_matches: int,
    tile_size: int,
) -> DataFrame:
    """Return the number of linked documents (``links``) and a ``peer`` per ``node`` and tile.

    The node-to-peer edges have the same connected components as the full link graph.
    """
    leaves = checkpoint_and_release_shuffles(
        leaves.join(sets.select("node", "sketch"), "node")
    )
    blocks = checkpoint_and_release_shuffles(
        _assign_blocks(leaves, sets, min_sketch_matches, tile_size)
    )
    leaves_with_blocks = leaves.join(blocks.select("node", "block"), "node")
    block_pairs = _candidate_block_pairs(
        leaves_with_blocks, min_sketch_matches, tile_size
    )

    @arrow_udf("binary")
    def compute_shingles(column: pa.Array) -> pa.Array:
        return pack(*shingle_sets(column, shingle_words))

    full_sets = (
        texts.join(blocks, "key")
        .dropDuplicates(["node"])
        .select("node", "copies", compute_shingles("text").alias("shingles"))
    )
    pair_key = xxhash64(least("block", "other"), greatest("block", "other"))
    tiles = block_pairs.join(full_sets, "node").withColumn("tile", pair_key)
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)

    def verify_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(*numbers(batch, "tile"))
        yield pa.concat_batches(
            [
                _verify_tile(batch[start:end], threshold_ratio)
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    schema = "node bigint, links bigint, peer bigint"
    return checkpoint_and_release_shuffles(
        map_groups(tiles, "tile", ["block", "node"], verify_tiles, schema)
    )


def _assign_tiles(leaves: DataFrame, slice_by: str, tile_size: int) -> DataFrame:
    """Hash-partition each leaf into slices and replicate each row to every tile of its slice."""
    n_slices = ceil(col("size") / tile_size)
    own_slice = pmod(xxhash64(slice_by), n_slices)
    other_slice = col("facing")
    tile = xxhash64(
        "path", least(own_slice, other_slice), greatest(own_slice, other_slice)
    )
    replicated = leaves.withColumn("facing", explode(sequence(lit(0), n_slices - 1)))
    return replicated.withColumns(
        {"tile": tile, "side": sign(own_slice - other_slice), "slices": n_slices}
    )


def _estimate_candidates(
    batch: pa.RecordBatch, group_by: str, min_sketch_matches: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, start offsets of the compared groups, and estimated candidate counts.

    Each row is compared with the opposite side of its tile, or with the whole tile if it has only
    one side. A group with no candidates is scanned in full and omitted. For near duplicates, the
    first few probes are enough, so the cost of a large cluster is roughly linear in its size.
    """
    tile, side, group_key = numbers(batch, "tile", "side", group_by)
    sketches = unpack(batch["sketch"])[0]
    group_offsets = run_offsets(tile, side, group_key)
    tile_offsets = run_offsets(tile[group_offsets[:-1]])
    tile_index = owners(np.diff(run_offsets(tile)))
    n_groups = np.diff(tile_offsets)[tile_index]

    def count_candidates(
        rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(len(rows), np.int64)
        for chunk in batch_slices(sizes, _PAIRS_PER_BATCH):
            left = np.repeat(rows[chunk], sizes[chunk])
            right = concat_ranges(starts[chunk], sizes[chunk])
            is_candidate = (
                count_sketch_matches(sketches, left, right) >= min_sketch_matches
            ) & (left != right)
            counts[chunk] = segment_sums(is_candidate, lengths_to_offsets(sizes[chunk]))
        return counts

    for row_slice in batch_slices(n_groups, _PAIRS_PER_BATCH):
        row = row_slice.start + owners(n_groups[row_slice])
        group = concat_ranges(tile_offsets[tile_index[row_slice]], n_groups[row_slice])
        is_opposite = side[row] == -side[group_offsets[group]]
        row, start, size = (
            row[is_opposite],
            group_offsets[group[is_opposite]],
            np.diff(group_offsets)[group[is_opposite]],
        )
        n_probes = np.minimum(size, _INITIAL_PROBES)
        n_candidates = count_candidates(row, start, n_probes) * size // n_probes
        needs_scan = n_candidates == 0
        n_candidates[needs_scan] = count_candidates(
            row[needs_scan],
            (start + n_probes)[needs_scan],
            (size - n_probes)[needs_scan],
        )
        yield tuple(column[n_candidates > 0] for column in (row, start, n_candidates))


def _assign_blocks(
    leaves: DataFrame, sets: DataFrame, min_sketch_matches: int, tile_size: int
) -> DataFrame:
    """Assign each set with candidates to a ``block``, a slice of the leaf where it has the most."""

    def estimate_degrees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        node, path, n_slices = numbers(batch, "node", "path", "slices")
        for row, _, n_candidates in _estimate_candidates(
            batch, "path", min_sketch_matches
        ):
            degree = n_candidates * n_slices[row]
            yield pa.record_batch(
                {"node": node[row], "path": path[row], "degree": degree}
            )

    schema = "node bigint, path bigint, degree bigint"
    best_leaves = checkpoint_and_release_shuffles(
        map_groups(
            _assign_tiles(leaves, "node", tile_size),
            "tile",
            ["side"],
            estimate_degrees,
            schema,
        )
        .groupBy("node")
        .agg(F.max(struct("degree", "path"))["path"].alias("home"))
        .join(sets.select("node", "key", "copies", "n_shingles"), "node")
    )
    load_factor = greatest(
        count("*") / tile_size, F.sum("n_shingles") / _SHINGLES_PER_BLOCK
    )
    with_slice_counts = join_totals(
        best_leaves,
        best_leaves.groupBy("home").agg(ceil(load_factor).alias("slices")),
        ["home"],
    )
    block = xxhash64("home", pmod("node", "slices"))
    return with_slice_counts.select("node", "key", "copies", block.alias("block"))


def _candidate_block_pairs(
    leaves_with_blocks: DataFrame, min_sketch_matches: int, tile_size: int
) -> DataFrame:
    """Return each ``node`` and its ``block`` once per ``other`` block containing a candidate."""

    def find_block_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        node, block = numbers(batch, "node", "block")
        row, group_start, _ = np.hstack(
            [*_estimate_candidates(batch, "block", min_sketch_matches)]
        )
        order = np.lexsort((block[group_start], block[row]))
        own_block = block[row[order]]
        other_block = block[group_start[order]]
        offsets = run_offsets(own_block, other_block)
        run_starts = offsets[:-1]
        nodes = to_list_array(node[row[order]], offsets)
        yield pa.record_batch(
            {
                "block": own_block[run_starts],
                "other": other_block[run_starts],
                "nodes": nodes,
            }
        )

    schema = "block bigint, other bigint, nodes array<bigint>"
    return (
        map_groups(
            _assign_tiles(leaves_with_blocks, "block", tile_size),
            "tile",
            ["side", "block"],
            find_block_pairs,
            schema,
        )
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .select("block", "other", explode("nodes").alias("node"))
    )


def _verify_tile(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Count the exact links between a tile's two blocks, or within a single-block tile."""
    node, copies, block, other_block = numbers(tile, "node", "copies", "block", "other")
    n_left = int(np.count_nonzero(block < other_block))
    left, right = (
        (slice(n_left), slice(n_left, None)) if n_left else (slice(None), slice(None))
    )
    hashes, offsets = unpack(tile["shingles"], np.uint64)
    intersections = intersection_sizes(hashes, offsets, left, right)
    sizes = np.diff(offsets)
    unions = sizes[left, None] + sizes[right] - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    n_links = np.zeros(len(node), np.int64)
    n_links[left] = adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency if n_left else -copies
    peers = node[
        _component_roots(
            adjacency, *(np.arange(len(node))[side] for side in (left, right))
        )
    ]
    return pa.record_batch({"node": node, "links": n_links, "peer": peers}).filter(
        n_links > 0
    )


def _component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Each union-find step merges along one cross-component edge per row.
    """
    root = np.arange(right[-1] + 1)
    while (adjacency := adjacency & (root[left, None] != root[right])).any():
        for src, dst, edges in ((left, right, adjacency), (right, left, adjacency.T)):
            edge_roots = root[
                np.stack([src, dst[edges.argmax(axis=1)]])[:, edges.any(axis=1)]
            ]
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
    return root
