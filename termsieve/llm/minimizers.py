"""Compute minimizers for the sliding windows of a text (Schleimer et al., 2003).

A window's minimizer, stored as ``label``, is the minimum hash of its n-grams, so equal windows
have equal minimizers. Adjacent windows usually share a minimizer, so they are run-length encoded
as one row per run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline

from termsieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    record,
    run_offsets,
    unpack,
)

_FIELDS = {"label": "bigint", "first": "int", "count": "int", "repeats": "int"}
_WINDOWS_PER_BATCH = 1 << 15


def minimizer_runs(
    content: Column, window_size: int, ngram_size: int, width: int = 1
) -> Column:
    """Return the runs of windows that share a minimizer in a string or binary column.

    Lengths and positions are measured in symbols of ``width`` bytes. See :func:`explode_runs` for
    the output fields.
    """

    @arrow_udf(
        ", ".join(f"`{name}` array<{sql_type}>" for name, sql_type in _FIELDS.items())
    )
    def compute_runs(column: pa.Array) -> pa.Array:
        return label_windows(column, window_size, ngram_size, width)

    return compute_runs(content)


def explode_runs(runs_col: str) -> Column:
    """Explode to one row per run: ``label``, ``first`` window, window ``count`` and ``repeats``.

    The windows within a run are distinct. Consecutive identical runs, which occur in periodic
    text, are collapsed into one row with ``repeats`` greater than 1.
    """
    return inline(arrays_zip(*[col(runs_col)[name].alias(name) for name in _FIELDS]))


def label_windows(
    column: pa.Array, window_size: int, ngram_size: int, width: int = 1
) -> pa.Array:
    """Compute minimizer runs over a batch's concatenated rows, then split at row boundaries."""
    data, offsets = unpack(column, f"u{width}")
    run_starts, minimizers = _find_minimizer_changes(data, window_size, ngram_size)
    row_starts = offsets[:-1]
    row_stops = offsets[1:] - window_size + 1
    first_run = np.searchsorted(run_starts, row_starts, "right") - 1
    n_runs = np.where(
        row_starts < row_stops, np.searchsorted(run_starts, row_stops) - first_run, 0
    )
    run_idx = concat_ranges(first_run, n_runs)
    row_idx = owners(n_runs)
    first = np.maximum(run_starts[run_idx], row_starts[row_idx])
    count = (
        np.minimum(np.append(run_starts, len(data))[run_idx + 1], row_stops[row_idx])
        - first
    )
    group_offsets = run_offsets(row_idx, minimizers[run_idx], count)
    output_idx = np.flatnonzero(
        ~_flag_repeated_runs(data, first, count, group_offsets, window_size)
    )
    list_offsets = np.searchsorted(output_idx, lengths_to_offsets(n_runs))
    return record(
        label=to_list_array(minimizers[run_idx[output_idx]], list_offsets),
        first=to_list_array(
            (first - row_starts[row_idx])[output_idx].astype(np.int32), list_offsets
        ),
        count=to_list_array(count[output_idx].astype(np.int32), list_offsets),
        repeats=to_list_array(
            np.diff(output_idx, append=len(run_idx)).astype(np.int32), list_offsets
        ),
    )


def _find_minimizer_changes(
    data: np.ndarray, window_size: int, ngram_size: int
) -> list[np.ndarray]:
    """Return the positions and minimizers of windows where the leftmost minimal n-gram changes."""
    results = [[np.empty(0, np.int64)] * 2]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        chunk = data[start : start + _WINDOWS_PER_BATCH + window_size].astype(np.uint64)
        ngram_hashes = _sliding_reduce(chunk, ngram_size, _concatenate_hashes).view(
            np.int64
        )
        minimizers = _sliding_reduce(
            ngram_hashes, window_size - ngram_size + 1, np.minimum
        )
        has_changed = (minimizers[1:] != minimizers[:-1]) | (
            ngram_hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        change_idx = np.flatnonzero(np.append(start == 0, has_changed))
        results.append([start + change_idx, minimizers[change_idx]])
    return [np.concatenate(column) for column in zip(*results)]


def _flag_repeated_runs(
    data: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
    group_offsets: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a mask of the runs that are byte-identical to the previous run in their group."""
    group_starts, n_candidates = (
        x[np.diff(group_offsets) > 1]
        for x in (group_offsets[:-1], np.diff(group_offsets) - 1)
    )
    period = count[group_starts]
    extent = n_candidates * count[group_starts] + window_size - 1
    positions = concat_ranges(first[group_starts], extent)
    mismatch_cumsum = lengths_to_offsets(
        data[positions] != data[positions + np.repeat(period, extent)]
    )
    group_idx = owners(n_candidates)
    start = (
        lengths_to_offsets(extent)[group_idx]
        + concat_ranges(0, n_candidates) * period[group_idx]
    )
    is_repeat = np.zeros(len(first), bool)
    end = start + period[group_idx] + window_size - 1
    is_repeat[concat_ranges(group_starts + 1, n_candidates)] = (
        mismatch_cumsum[start] == mismatch_cumsum[end]
    )
    return is_repeat


def _sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window with ``combine`` by repeatedly doubling the covered span."""
    span = 1
    while step := min(span, window_size - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _concatenate_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> 29
    return mixed
