"""Spark helpers for the corpus operators: UDF batching, checkpointing and adding columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from termsieve.runtime import (
    checkpoint,
    evaluate_once,
    partition_by,
    repartition_small_input,
)

BATCH_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores and cap Arrow batches at a few megabytes.

    Intermediate arrays are many times the size of a batch, so Spark's default is too large for
    wide text rows. A batch size already set on the session is left unchanged.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return repartition_small_input(df)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, True)
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sort by the non-null ``key`` and ``order_by``, and apply ``func`` to batches of whole groups.

    Unlike ``applyInArrow``, one call handles many small groups. The caller must bound group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
            if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
                yield from func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    return (
        partition_by(df, key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD.

    Spark and Parquet do not validate UTF-8, but a single invalid byte would fail a Python task.
    """
    return make_valid_utf8(col(column).cast("string"))


def text_or_empty(column: str) -> Column:
    """Apply :func:`sanitize_utf8` to a column and replace nulls with the empty string."""
    return coalesce(sanitize_utf8(column), lit(""))


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, to identify a text even if ids are null or duplicated."""
    return unhex(substring(sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = evaluate_once(df, **{temp_col: struct_expr})
    new_columns = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(new_columns).drop(temp_col)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add ``build_columns(match)``.

    ``match`` is the matching lookup row as a struct, or null if there is none. Pass a checkpointed
    lookup table so that Spark can split skewed join partitions. Columns of ``df`` that are unused
    downstream are not shuffled.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    values = struct(*lookup_df.drop("key").columns)
    lookup_structs = lookup_df.select(
        col("key").alias(key_col), values.alias(match_col)
    )
    joined = df.withColumn(key_col, join_key).join(lookup_structs, key_col, "left")
    return joined.withColumns(build_columns(col(match_col))).drop(key_col, match_col)
