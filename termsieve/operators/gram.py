"""Compute the Gram matrix ``A.T @ A`` of a tall sparse matrix.

Co-occurrence counts and cosine similarities are cells of this matrix. Each task multiplies its
own rows and pre-aggregates the products in bounded memory, so the shuffle carries partial sums
rather than individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

_CELL_SCHEMA = "i bigint, j bigint, shared bigint, product double"
_BUFFERED_CELLS = 2_000_000
_DENSE_CELLS = 16_000_000

# Parallel arrays: feature pair packed into one integer, co-occurrence count, dot product.
_Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_gram_matrix(entries: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """Compute the Gram matrix of ``entries``, which has a ``weight`` per row key and ``feature``.

    Feature indices must be below 2**31 and unique within a row. The result has one record per
    co-occurring feature pair ``i <= j``, with the number of rows containing both (``shared``) and
    their dot ``product``.
    """
    entry = struct(col("feature").cast("int"), col("weight").cast("double"))
    entry = entry.cast("struct<feature: int, weight: double>")
    rows = entries.groupBy(*row_keys).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return compute_gram_matrix_from_rows(
        rows.select("entries.feature", "entries.weight")
    )


def compute_gram_matrix_from_rows(rows: DataFrame) -> DataFrame:
    """Compute the Gram matrix from rows of ``feature`` (sorted ascending) and ``weight`` arrays."""
    partial_sums = rows.mapInArrow(_compute_partial_gram, _CELL_SCHEMA)
    return partial_sums.groupBy("i", "j").agg(
        F.sum("shared").alias("shared"), F.sum("product").alias("product")
    )


def collect_symmetric(cells: DataFrame, size: int) -> np.ndarray:
    """Collect a Gram matrix to the driver as a dense array. The caller must bound ``size``."""
    table = cells.select("i", "j", "product").toArrow()
    i, j, product = (column.to_numpy() for column in table.columns)
    matrix = np.zeros((size, size))
    matrix[i, j] = matrix[j, i] = product
    return matrix


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[_Cells] = []
    num_buffered = 0
    for batch in batches:
        for cells in _generate_batch_cells(batch):
            buffer.append(cells)
            num_buffered += len(cells[0])
            if num_buffered > _BUFFERED_CELLS:
                buffer = [_sum_cells(buffer)]
                num_buffered = len(buffer[0][0])
                if num_buffered > _BUFFERED_CELLS // 2:
                    yield _to_record_batch(buffer.pop())
                    num_buffered = 0
    if buffer:
        yield _to_record_batch(_sum_cells(buffer))


def _generate_batch_cells(batch: pa.RecordBatch) -> Iterator[_Cells]:
    row_lengths = batch["feature"].value_lengths().to_numpy().astype(np.int64)
    features = batch["feature"].flatten().to_numpy().astype(np.int64)
    weights = batch["weight"].flatten().to_numpy()
    unique_features, column_indices = np.unique(features, return_inverse=True)

    is_dense = len(unique_features) ** 2 < (row_lengths**2).sum()
    if (
        is_dense
        and max(len(row_lengths), len(unique_features)) * len(unique_features)
        <= _DENSE_CELLS
    ):
        coords = np.repeat(np.arange(len(row_lengths)), row_lengths), column_indices
        values = np.zeros((len(row_lengths), len(unique_features)))
        indicator = np.zeros(values.shape, np.float32)
        values[coords], indicator[coords] = weights, 1
        counts = np.triu(indicator.T @ indicator)
        i, j = np.nonzero(counts)
        yield unique_features[i] << 32 | unique_features[j], counts[i, j], (
            values.T @ values
        )[i, j]
        return

    # Sparse path: pair entries at offsets 0, 1, 2, ... within the same row.
    row_end = np.repeat(np.cumsum(row_lengths), row_lengths)
    left = right = np.arange(len(features))
    while len(left):
        keys = features[left] << 32 | features[right]
        yield keys, np.ones(len(keys)), weights[left] * weights[right]
        in_bounds = right + 1 < row_end[left]
        left = left[in_bounds]
        right = right[in_bounds] + 1


def _sum_cells(chunks: list[_Cells]) -> _Cells:
    keys, counts, products = (np.concatenate(arrays) for arrays in zip(*chunks))
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(group_ids, counts), np.bincount(group_ids, products)


def _to_record_batch(cells: _Cells) -> pa.RecordBatch:
    keys, counts, products = cells
    return pa.record_batch(
        [keys >> 32, keys & 0xFFFFFFFF, counts.astype(np.int64), products],
        names=["i", "j", "shared", "product"],
    )
