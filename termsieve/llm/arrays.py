"""NumPy and Arrow helpers for processing batches inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets; uint64 sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into slices whose total size exceeds ``limit`` by at most one item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each row a zero-based code; two rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, data_buffer])
    return rows.dictionary_encode().indices.to_numpy()


def unpack(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, ...]:
    """View a string or binary column without nulls as a flat ``dtype`` array and row offsets."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers as a unit."""
    buffers = [
        np.asarray(offsets, np.int64) * values.itemsize,
        np.ascontiguousarray(values),
    ]
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return column.cast(pa.binary())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def record(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def numbers(batch: pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    """Return the named columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
