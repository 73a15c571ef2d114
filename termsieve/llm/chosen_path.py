"""Recursive bucketing for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket hashes its path to sample ``1 / threshold``
coordinates on average, and creates a child for each distinct token at those coordinates. Two sets
at the threshold thus share one child on average, while less similar sets are quickly separated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from termsieve.llm.arrays import numbers, run_offsets, segment_sums, unpack
from termsieve.llm.execution import map_groups, checkpoint_and_release_shuffles
from termsieve.llm.shingles import (
    COORDINATES,
    SKETCH_BITS,
    TOKEN_BYTES,
    count_sketch_matches,
)
from termsieve.runtime import join_totals

_EXPECTED_DEPTH = 4

# Further splits must reduce a bucket's pairs by this factor to justify the shuffles and extra runs.
_LEAST_GAIN = 4


class Recall:
    """Bounds the miss probability for a pair at the threshold; it is lower for more similar pairs."""

    def __init__(self, threshold: float, target_recall: float):
        overlaps = np.arange(COORDINATES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(COORDINATES, overlap)) for overlap in overlaps]
        )
        # Indexed by shared token count: the joint probability of that overlap and a miss so far.
        self._missed = (
            binomial_coeffs * threshold**overlaps * (1 - threshold) ** overlaps[::-1]
        )
        self._allowed = 1 - target_recall
        self._children = divmod(1 / threshold, 1)
        self.least_agreement = int(
            np.searchsorted(np.cumsum(self._missed), self._allowed / 4)
        )
        self._similarity = np.where(
            overlaps < self.least_agreement, 0, overlaps / COORDINATES
        )

    def runs_needed(self, depth: int) -> int:
        """Return how many more runs of at most ``depth`` levels reach the target recall."""
        miss_prob = self._lost_in_a_run(depth)
        return next(
            num_runs
            for num_runs in count()
            if self._missed @ miss_prob**num_runs <= self._allowed
        )

    def record(self, num_runs: int, depth: int) -> None:
        """Update the miss probabilities after ``num_runs`` completed runs."""
        self._missed *= self._lost_in_a_run(depth) ** num_runs

    def _lost_in_a_run(self, depth: int) -> np.ndarray:
        """Return the extinction probability of the branching process of a pair's shared paths."""
        (min_branches, extra_branch_prob), miss_prob = self._children, np.zeros(
            COORDINATES + 1
        )
        for _ in range(depth):
            child_miss_prob = 1 - self._similarity * (1 - miss_prob)
            miss_prob = child_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_prob
            )
        return miss_prob


def leaf_buckets(
    sets: DataFrame, threshold: float, recall: Recall, leaf_size: int
) -> DataFrame:
    """Repeat runs until ``recall`` is met. Return each leaf's ``path``, ``size`` and ``node``s."""
    leaves = []
    completed_runs = 0
    depth = _EXPECTED_DEPTH
    while num_runs := recall.runs_needed(depth):
        roots = explode(
            expr(f"sequence({completed_runs}L, {completed_runs + num_runs - 1}L)")
        )
        levels = list(
            _split_buckets(sets.withColumn("path", roots), sets, threshold, leaf_size)
        )
        leaves = leaves + levels
        completed_runs = completed_runs + num_runs
        depth = len(levels)
        recall.record(num_runs, depth)
    return reduce(DataFrame.unionByName, leaves)


def _split_buckets(
    members: DataFrame, sets: DataFrame, threshold: float, leaf_size: int
) -> Iterator[DataFrame]:
    """Split the buckets of several runs together, and yield the leaves of each level."""
    while True:
        children = _split(members, threshold)
        bucket_sizes = (
            children.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        )
        level = checkpoint_and_release_shuffles(
            join_totals(children, bucket_sizes, ["path"])
        )
        oversized = level.filter(col("size") > leaf_size)
        if oversized.isEmpty():
            yield level
            return
        oversized = checkpoint_and_release_shuffles(
            oversized.join(sets.select("node", "tokens", "sketch"), "node")
        )
        splittable = checkpoint_and_release_shuffles(
            _filter_splittable_buckets(oversized, threshold, leaf_size)
        )
        yield level.join(splittable, "path", "left_anti")
        if splittable.isEmpty():
            return
        members = oversized.join(splittable, "path", "left_semi")


def _split(members: DataFrame, threshold: float) -> DataFrame:
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    has_extra_branch = pmod(xxhash64("path"), lit(1 << 30)) < extra_branch_prob * (
        1 << 30
    )
    branches = explode(
        sequence(lit(1), int(min_branches) + has_extra_branch.cast("int"))
    )
    coordinate = pmod(xxhash64("path", "branch"), lit(COORDINATES)).cast("int")
    token = substring("tokens", coordinate * TOKEN_BYTES + 1, TOKEN_BYTES)
    child_path = xxhash64("path", "branch", token).alias("path")
    return members.withColumn("branch", branches).select(child_path, "node")


def _filter_splittable_buckets(
    oversized: DataFrame, threshold: float, leaf_size: int
) -> DataFrame:
    """Return the buckets worth splitting, which excludes clusters of near-duplicates.

    At mean similarity ``s``, each level scales the total pair count by ``s / threshold`` and the
    size of one bucket by ``sqrt(s)``. ``s`` is estimated from random neighbours in the bucket.
    """

    def count_neighbour_matches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        part, path, size = numbers(batch, "part", "path", "size")
        offsets = run_offsets(part)
        next_indices = np.arange(1, len(part) + 1)
        starts = next_indices[offsets[1:] - 1] = offsets[:-1]
        match_counts = count_sketch_matches(
            unpack(batch["sketch"])[0], np.arange(len(part)), next_indices
        )
        columns = {
            "path": path[starts],
            "size": size[starts],
            "agreed": segment_sums(match_counts, offsets),
        }
        yield pa.record_batch(columns)

    salted_key = xxhash64("path", pmod("node", floor(col("size") / leaf_size)))
    salted_df = oversized.select(
        salted_key.alias("part"), "path", "size", "node", "sketch"
    )
    totals = (
        map_groups(
            salted_df,
            "part",
            ["node"],
            count_neighbour_matches,
            "path bigint, size bigint, agreed bigint",
        )
        .groupBy("path", "size")
        .agg(F.sum("agreed").alias("agreed"))
    )
    collision_prob = 0.5**SKETCH_BITS
    estimate = (col("agreed") / col("size") / COORDINATES - collision_prob) / (
        1 - collision_prob
    )
    similarity = least(greatest(estimate, lit(1e-6)), lit(1 - 1e-6))
    levels_needed = ceil(2 * log(leaf_size / col("size")) / log(similarity))
    meets_min_gain = levels_needed * log(threshold / similarity) >= math.log(
        _LEAST_GAIN
    )
    return totals.filter(meets_min_gain & (estimate < threshold)).select("path")
