"""Tests comparing sharded matrix passes with dense matrix products."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from termsieve.operators import shards
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("limit", ["_TERMS_PER_SHARD", "_BYTES_PER_SHARD"])
def test_sweep_processes_all_rows_when_shards_reach_size_limit(
    spark, monkeypatch, settings, limit
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(shards, "_CELLS_AT_ONCE", 50)
    monkeypatch.setattr(shards, limit, 20)
    rng = np.random.default_rng(3)
    terms_by_row = [rng.choice(40, size % 7, replace=False) for size in range(90)]
    records = [([f"{term:02}" for term in terms],) for terms in terms_by_row]
    terms_df = spark.createDataFrame(
        [*records, (None,)], "terms array<string>"
    ).repartition(2)

    def accumulate_row_sums(shard, vectors):
        sums = np.zeros_like(vectors)
        for indices, lengths in shard.blocks():
            row_sums = np.add.reduceat(vectors[indices], lengths.cumsum() - lengths)
            np.add.at(sums, indices, row_sums.repeat(lengths, axis=0))
        return sums

    with shards.in_shards(terms_df, 2, cells_per_block=16) as matrix:
        vectors = matrix.hold(
            matrix.slots().withColumn("vector", expr("array(1F, float(term))"))
        )
        actual = matrix.table(
            "vector array<float>", matrix.sweep(accumulate_row_sums, vectors)
        )
    dense = np.array([np.isin(range(40), terms) for terms in terms_by_row], int)
    expected = dense.T @ dense @ np.array([[1, term] for term in range(40)])
    assert matrix.count > 2
    assert collect_sorted_rows(actual) == [
        (f"{term:02}", sums.tolist()) for term, sums in enumerate(expected)
    ]
