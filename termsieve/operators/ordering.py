"""Top-k lists, row numbers and running totals that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    rank,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from termsieve.runtime import checkpoint

Order = Sequence[Column | str]

_NUM_RANGE_PARTITIONS = 256


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    k: int,
    name: str = "rank",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based rank in the column ``name``.

    With ``keep_ties``, rows equal in ``order`` share a rank, and all ties at the cutoff are kept.
    Spark limits each task to ``k`` rows per group before the shuffle, but only up to
    ``windowGroupLimitThreshold``. For larger ``k``, each group is first salted with a row hash
    and limited per bucket.
    """
    if k < 1:
        raise ValueError("The list length must be at least 1.")
    rank_expr = rank() if keep_ties else F.row_number()

    def filter_top_k(input_df: DataFrame, keys: Order) -> DataFrame:
        ranked = input_df.withColumn(
            name, rank_expr.over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.filter(f"`{name}` <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(
            df, [*group_keys, pmod(xxhash64(*df.columns), lit(_NUM_RANGE_PARTITIONS))]
        )
    return filter_top_k(df, group_keys).withColumn(name, col(name).cast("bigint"))


def top_overall(df: DataFrame, order: Order, k: int, name: str = "rank") -> DataFrame:
    """Return the top ``k`` rows with a one-based rank. At most ``k`` rows per task are merged."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).withColumn(name, row_number)


def with_running_totals(df: DataFrame, order: Order, **measures: Column) -> DataFrame:
    """Add a cumulative sum for each named measure. ``order`` must be a total order.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions. The offsets have one row per shuffle partition, regardless of data size.
    The checkpoint fixes the range boundaries, which Spark determines by sampling.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("span", spark_partition_id())
    )
    offset_window = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("span")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "span",
            *[
                F.sum(name).over(offset_window).alias(f"{name}_before")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("span")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(measure).over(running_window) + zeroifnull(f"{name}_before")).alias(name)
        for name, measure in measures.items()
    ]
    return partitioned.join(broadcast(offsets), "span").select(*df.columns, *totals)


def with_position(df: DataFrame, order: Order, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order`` must be a total order."""
    numbered = with_running_totals(df, order, **{name: lit(1)})
    return (
        numbered if start == 1 else numbered.withColumn(name, col(name) + (start - 1))
    )
