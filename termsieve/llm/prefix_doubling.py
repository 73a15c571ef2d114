"""Rank the suffixes of many byte strings by prefix doubling with discarding (Dementiev, 2008).

For prefix length ``h``, a position's rank is the first position where the same ``h`` bytes occur.
Sorting positions by the pair of ranks at ``p`` and ``p + h`` gives the ranks for length ``2h``.
Positions with a unique rank are discarded, along with every pair that depends on them.

Within a duplicated passage, consecutive positions have consecutive ranks, so all DataFrames here
are run-length encoded: a row with ``position``, ``length`` and ``rank`` means that ``position + i``
has ``rank + i`` for each ``i < length``. Shuffle size then scales with the number of matches rather
than their length. In periodic text, one row represents ``repeats`` runs, ``stride`` bytes apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    row_number,
    substring,
    xxhash64,
)

from termsieve.llm.arrays import (
    numbers,
    owners,
    batch_slices,
    concat_ranges,
    factorize_rows,
    run_offsets,
    segment_sums,
    unpack,
)
from termsieve.llm.execution import map_groups, checkpoint_and_release_shuffles
from termsieve.llm.minimizers import explode_runs, minimizer_runs
from termsieve.runtime import broadcast_if_small, join_totals

SEED_BYTES = 50
BUCKET_POSITIONS = 1 << 16

# Rank pairs are sorted in cells spanning this many first ranks, to bound distinct runs per cell.
_CELL_SIZE = 256
_POSITIONS_PER_BATCH = 1 << 17

_LOCATION_COLUMNS = ("region", "weight", "stride", "repeats")
_RUN = (*_LOCATION_COLUMNS, "position", "length", "rank")
_PAIR_COLUMNS = ("first", "second", "length")


def find_repeat_starts(
    regions: DataFrame,
    match_length: int,
    seed_bytes: int = SEED_BYTES,
    bucket_positions: int = BUCKET_POSITIONS,
    width: int = 1,
) -> DataFrame:
    """Return the runs of positions where a duplicated substring of ``match_length`` bytes starts.

    ``regions`` is a checkpointed DataFrame with ``content``, ``region`` (the position of its first
    byte) and ``weight`` (2 if it represents multiple copies, otherwise 1). Regions must be
    separated by at least one unused position. Initial ranks compare ``seed_bytes`` bytes directly.
    No stride in the result exceeds ``match_length``. If the content consists of ``width``-byte
    symbols, positions and ``match_length`` are measured in symbols.
    """
    prefix_length = min(seed_bytes // width, match_length)
    runs = _seed_ranks(regions, prefix_length, bucket_positions, width)
    while prefix_length < match_length and not runs.isEmpty():
        offset = min(prefix_length, match_length - prefix_length)
        runs = checkpoint_and_release_shuffles(
            _rerank(checkpoint_and_release_shuffles(_build_rank_pairs(runs, offset)))
        )
        prefix_length += offset
    return runs.drop("weight", "rank")


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"`{name}` bigint" for name in names)


def _seed_ranks(
    regions: DataFrame, seed_length: int, bucket_positions: int, width: int
) -> DataFrame:
    """Rank by the first ``seed_length`` symbols. Bucketing by minimizer co-locates equal seeds."""
    runs = minimizer_runs(col("content"), seed_length, max(seed_length // 3, 1), width)
    piece_bytes = (col("count") + (seed_length - 1)) * width
    pieces = (
        checkpoint_and_release_shuffles(
            regions.select("region", "weight", "content", runs.alias("runs"))
        )
        .select("region", "weight", "content", explode_runs("runs"))
        .select(
            "label",
            "region",
            "weight",
            col("count").cast("bigint").alias("stride"),
            col("repeats").cast("bigint"),
            (col("region") + col("first")).alias("position"),
            col("count").cast("bigint").alias("length"),
            substring("content", col("first") * width + 1, piece_bytes).alias("piece"),
        )
    )

    def rank_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batch, "label"):
            _, weight, _, repeats, position, length = numbers(
                chunk, *_LOCATION_COLUMNS, "position", "length"
            )
            data, offsets = unpack(chunk["piece"], f"u{width}")
            class_ids = factorize_rows(
                sliding_window_view(data, seed_length)[
                    concat_ranges(offsets[:-1], length)
                ]
            )
            row_idx, shift, *rank_columns = _build_ranked_runs(
                class_ids, position, length, weight * repeats
            )
            location_columns = chunk.select(_LOCATION_COLUMNS).take(row_idx).columns
            yield pa.record_batch(
                [*location_columns, position[row_idx] + shift, *rank_columns], _RUN
            )

    bucket_sizes = pieces.groupBy("label").agg(F.sum("length").alias("load"))
    skewed_keys = checkpoint_and_release_shuffles(
        bucket_sizes.filter(col("load") > bucket_positions).select("label")
    )
    skewed_keys = broadcast_if_small(skewed_keys)
    regular_runs = map_groups(
        pieces.join(skewed_keys, "label", "left_anti"),
        "label",
        [],
        rank_batch,
        _bigint_schema(*_RUN),
    )
    if skewed_keys.isEmpty():
        return checkpoint_and_release_shuffles(regular_runs)
    skewed_runs = _rank_skewed_buckets(
        checkpoint_and_release_shuffles(pieces.join(skewed_keys, "label", "left_semi")),
        seed_length,
        width,
    )
    return checkpoint_and_release_shuffles(regular_runs).union(
        checkpoint_and_release_shuffles(skewed_runs)
    )


def _rank_skewed_buckets(pieces: DataFrame, seed_length: int, width: int) -> DataFrame:
    """Rank skewed buckets by deduplicating their pieces and distributing the work by seed."""
    seeds = (
        _merge_duplicate_runs(pieces, "piece", "length")
        .withColumn("shift", explode(expr("sequence(0L, length - 1)")))
        .withColumn(
            "seed",
            expr(f"substring(piece, shift * {width} + 1, {seed_length * width})"),
        )
    )
    seed_stats = seeds.groupBy("seed").agg(
        expr("min(position + shift) AS rank"), F.sum("weight").alias("occurrences")
    )
    ranked_seeds = join_totals(seeds, seed_stats.filter("occurrences > 1"), ["seed"])
    island_window = Window.partitionBy("piece", "origin").orderBy("shift")
    runs = (
        ranked_seeds.selectExpr("piece", "shift", "rank - shift AS origin")
        .withColumn("island", col("shift") - row_number().over(island_window))
        .groupBy("piece", "origin", "island")
        .agg(F.min("shift").alias("shift"), count("*").alias("size"))
        .selectExpr("piece", "shift", "size", "origin + shift AS rank")
    )
    return _shift_runs(join_totals(pieces, runs, ["piece"]))


def _build_rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return runs of rank pairs: ``first`` at each position and ``second`` at ``offset`` past it."""
    column_names = (*_LOCATION_COLUMNS, "position", *_PAIR_COLUMNS)

    def pair_ranks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batch, "region", "repeats"):
            source_rows, starts, ends, rank_deltas = _maximal_runs(chunk)
            boundaries = np.unique(
                np.concatenate([starts, ends, starts - offset, ends - offset])
            )
            position, stop = boundaries[:-1], boundaries[1:]
            first_run, second_run = (
                np.searchsorted(starts, position + step, "right") - 1
                for step in (0, offset)
            )
            has_both_ranks = (
                (first_run >= 0)
                & (position < ends[first_run])
                & (position + offset < ends[second_run])
            )
            position, stop, first_run, second_run = (
                column[has_both_ranks]
                for column in (position, stop, first_run, second_run)
            )
            first, second = (
                position + rank_deltas[first_run],
                position + offset + rank_deltas[second_run],
            )
            run_idx, shift, length = _split_at_cell_boundaries(first, stop - position)
            position, first, second = (
                column[run_idx] + shift for column in (position, first, second)
            )
            region, weight = (
                column[source_rows[first_run[run_idx]]]
                for column in numbers(chunk, "region", "weight")
            )
            output_idx, *repeat_columns = _compress_repeats(
                position, offset, region, first, second, length
            )
            columns = [
                column[output_idx] for column in (position, first, second, length)
            ]
            yield pa.record_batch(
                [region[output_idx], weight[output_idx], *repeat_columns, *columns],
                column_names,
            )

    return map_groups(
        runs, "region", ["position"], pair_ranks, _bigint_schema(*column_names)
    )


def _maximal_runs(runs: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Expand repeats, sort by position and merge runs that are contiguous in position and rank.

    Returns a source row index, start, end and rank delta (rank minus start) for each merged run.
    """
    _, _, stride, repeats, position, length, rank = numbers(runs, *_RUN)
    row_idx = owners(repeats)
    starts = position[row_idx] + concat_ranges(0, repeats) * stride[row_idx]
    order = np.argsort(starts)
    row_idx, starts = row_idx[order], starts[order]
    ends = starts + length[row_idx]
    rank_deltas = rank[row_idx] - starts
    offsets = run_offsets(ends - np.cumsum(length[row_idx]), rank_deltas)
    return (
        row_idx[offsets[:-1]],
        starts[offsets[:-1]],
        ends[offsets[1:] - 1],
        rank_deltas[offsets[:-1]],
    )


def _compress_repeats(
    position: np.ndarray, max_stride: int, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first index, stride and count of each series of equal, evenly spaced runs."""
    order = np.lexsort((position, *keys))
    strides = np.diff(position[order], append=0)
    strides[run_offsets(*(key[order] for key in keys))[1:] - 1] = 0
    strides[strides > max_stride] = 0
    series_offsets = run_offsets(strides, np.cumsum(strides == 0))
    return (
        order[series_offsets[:-1]],
        strides[series_offsets[:-1]],
        np.diff(series_offsets),
    )


def _split_at_cell_boundaries(
    first: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, ...]:
    n_cells = (first + length - 1) // _CELL_SIZE - first // _CELL_SIZE + 1
    run_idx = owners(n_cells)
    cell_start = concat_ranges(first // _CELL_SIZE, n_cells) * _CELL_SIZE
    start = np.maximum(cell_start, first[run_idx])
    return (
        run_idx,
        start - first[run_idx],
        np.minimum(cell_start + _CELL_SIZE, (first + length)[run_idx]) - start,
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the rank pairs and use the first position of each distinct pair as its new rank."""

    def rank_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batch, "cell"):
            first, second, length, position, weight = numbers(
                chunk, *_PAIR_COLUMNS, "position", "weight"
            )
            cell_idx = owners(np.diff(run_offsets(second - first, first // _CELL_SIZE)))
            class_ids = concat_ranges(
                cell_idx * _CELL_SIZE + first % _CELL_SIZE, length
            )
            row_idx, *rank_columns = _build_ranked_runs(
                class_ids, position, length, weight
            )
            yield pa.record_batch(
                [first[row_idx], second[row_idx], length[row_idx], *rank_columns],
                column_names,
            )

    # Runs can only share a pair if their two ranks differ by the same amount.
    column_names = (*_PAIR_COLUMNS, "shift", "size", "rank")
    rank_diff = col("second") - col("first")
    cell_key = xxhash64(rank_diff, expr(f"first div {_CELL_SIZE}"))
    distinct_pairs = _merge_duplicate_runs(pairs, *_PAIR_COLUMNS).withColumn(
        "cell", cell_key
    )
    ranked_pairs = map_groups(
        distinct_pairs,
        "cell",
        [rank_diff, "first"],
        rank_batch,
        _bigint_schema(*column_names),
    )
    return _shift_runs(pairs.join(ranked_pairs, list(_PAIR_COLUMNS)))


def _merge_duplicate_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate runs by ``keys``, keeping the minimum ``position`` and the total ``weight``."""
    total_weight = expr("sum(weight * repeats) AS weight")
    return runs.groupBy(*keys).agg(F.min("position").alias("position"), total_weight)


def _shift_runs(joined_runs: DataFrame) -> DataFrame:
    return joined_runs.selectExpr(
        *_LOCATION_COLUMNS, "position + shift", "size", "rank"
    ).toDF(*_RUN)


def _parts(
    batch: pa.RecordBatch, key_col: str, size_col: str = "length"
) -> Iterator[pa.RecordBatch]:
    """Split a batch at group boundaries to limit how many positions are expanded at once."""
    keys, sizes = numbers(batch, key_col, size_col)
    group_offsets = run_offsets(keys)
    for group_slice in batch_slices(
        segment_sums(sizes, group_offsets), _POSITIONS_PER_BATCH
    ):
        yield batch[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]


def _build_ranked_runs(
    class_ids: np.ndarray, position: np.ndarray, length: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rank positions by equivalence class, dropping classes that occur only once.

    Returns the source row index, shift within that row, length and rank of each new run.
    """
    positions = concat_ranges(position, length)
    row_idx = owners(length)
    min_positions = np.full(class_ids.max() + 1, positions.max())
    np.minimum.at(min_positions, class_ids, positions)
    duplicate_idx = np.flatnonzero(
        (np.bincount(class_ids, weight[row_idx]) > 1)[class_ids]
    )
    positions = positions[duplicate_idx]
    row_idx = row_idx[duplicate_idx]
    ranks = min_positions[class_ids[duplicate_idx]]
    offsets = run_offsets(
        row_idx, duplicate_idx - np.arange(len(duplicate_idx)), ranks - positions
    )
    run_starts = offsets[:-1]
    return (
        row_idx[run_starts],
        positions[run_starts] - position[row_idx[run_starts]],
        np.diff(offsets),
        ranks[run_starts],
    )
