"""Readers for line-oriented input.

Every job reads lines from either text files or an *archive*: a Parquet table (its path ends in
``.parquet``) that stores the lines of many files along with their source metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from termsieve.runtime import checkpoint, materialize_lookup_table
from termsieve.sources.files import list_subdirs
from termsieve.sources.tables import FEED_SCHEMA, RUN_SCHEMA

Paths = str | Sequence[str]

# Source metadata columns for a line. Not every source provides all of them.
ORIGIN_COLUMNS = ("file_id", "line_id", "delivered_at", "run_id", "line_no")


class InvalidInputError(ValueError):
    """Raised when an input has the wrong format or lacks data required in strict mode."""


def is_archive(path: str) -> bool:
    """Return whether ``path`` names a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table, even if it has no ``.parquet`` suffix."""
    return is_archive(path) or any(map(is_archive, spark.read.text(path).inputFiles()))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per line, including blanks, with ``file_id``, ``delivered_at`` and ``line``.

    For text files, ``file_id`` is the file path and ``delivered_at`` is its modification time.
    """
    paths = _to_path_list(paths)
    if all(is_archive(path) for path in paths):
        return spark.read.schema(FEED_SCHEMA).parquet(*paths)
    return _read_text(spark, paths)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in a directory, with the same schema as :func:`read_lines`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_archive(path):
        return (
            reader.schema(FEED_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
    return _with_file_metadata(reader.text(path))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id``, the line number within each file. Archives keep their existing IDs.

    Numbering checkpoints the text, so only call this in jobs that need the IDs.
    """
    return (
        lines
        if "line_id" in lines.columns
        else _number_lines(lines, "file_id", "line_id")
    )


def read_runs(spark: SparkSession, paths: Paths, numbered: bool = True) -> DataFrame:
    """Read the output of previous runs as ``run_id``, ``line_no`` (1-based) and ``line``.

    Archives and job output partitioned into ``run_id=<number>`` directories provide their own run
    IDs. Any other file or directory is a single run whose ID is its index in ``paths``; its lines
    are numbered across its part files in name order.

    Numbering text files requires a checkpoint. With ``numbered=False``, their ``line_no`` is a
    sort key struct instead; use :func:`filter_with_line_numbers` to number a small subset.
    """
    paths = _to_path_list(paths)
    numbered = numbered or any(map(is_archive, paths))
    runs = [
        _read_run(spark, path, path_index, numbered)
        for path_index, path in enumerate(paths)
    ]
    return reduce(DataFrame.unionByName, runs)


def filter_with_line_numbers(runs: DataFrame, condition: Column) -> DataFrame:
    """Filter complete runs and number the matching lines without checkpointing the others."""
    if not isinstance(runs.schema["line_no"].dataType, StructType):
        return runs.filter(condition)
    matched_row = when(condition, struct(*runs.columns)).alias("row")
    positions_df = checkpoint(
        runs.groupBy(
            "run_id", "line_no.file_id", "line_no.split_start", matched_row
        ).agg(count("*").alias("lines"), F.max("line_no.place").alias("place"))
    )
    matched_df = _positions_to_line_numbers(
        positions_df, "run_id", "line_no", col("lines")
    ).filter("row IS NOT NULL")
    return matched_df.select(
        *[name if name == "line_no" else f"row.{name}" for name in runs.columns]
    )


def _read_run(spark: SparkSession, path: str, place: int, numbered: bool) -> DataFrame:
    if is_archive(path):
        return spark.read.schema(RUN_SCHEMA).parquet(path)
    lines = _read_text(spark, [path])
    run_id = col("run_id") if "run_id" in lines.columns else lit(place)
    lines = lines.withColumn("run_id", run_id.cast("bigint"))
    if numbered:
        return _number_lines(lines, "run_id", "line_no").select(
            "run_id", "line_no", "line"
        )
    sort_key = struct(
        "file_id", "split_start", monotonically_increasing_id().alias("place")
    )
    return lines.select("run_id", sort_key.alias("line_no"), "line")


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files, rejecting Parquet tables and directories with only subdirectories.

    Spark would otherwise read the former as text and treat the latter as empty.
    """
    text = spark.read.text(paths)
    files = text.inputFiles()
    if any(map(is_archive, files)):
        raise InvalidInputError(
            f"{', '.join(paths)} holds Parquet files, not lines of text."
        )
    for path in paths if not files else ():
        if subdirs := list_subdirs(spark, path):
            raise InvalidInputError(
                f"{path} holds no text, but the folder {subdirs[0]}."
            )
    return _with_file_metadata(text)


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("delivered_at"),
        col("value").alias("line"),
        *({"run_id"} & set(text.columns)),
    )


def _number_lines(lines: DataFrame, group_col: str, name: str) -> DataFrame:
    """Number the lines within each ``group_col`` group without shuffling them.

    The checkpoint fixes the input splits, whose boundaries could change on a second scan if
    executors have been added or removed.
    """
    positions_df = checkpoint(lines.withColumn("place", monotonically_increasing_id()))
    return _positions_to_line_numbers(positions_df, group_col, name, lit(1))


def _positions_to_line_numbers(
    positions_df: DataFrame, group_col: str, name: str, lines: Column
) -> DataFrame:
    """Convert ``place`` to a line number; ``lines`` is the number of lines each row represents.

    A task reads its file split in order, so a line number is the position within the split plus
    the line count of all preceding splits. Only one row per split is sorted.
    """
    split_keys = list(dict.fromkeys([group_col, "file_id", "split_start"]))
    cumulative_window = Window.partitionBy(group_col).orderBy("file_id", "split_start")
    offsets_df = (
        positions_df.groupBy(*split_keys)
        .agg(F.sum(lines).alias("lines"), F.max("place").alias("last_place"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_place")).alias("shift"),
        )
    )
    return (
        positions_df.join(materialize_lookup_table(offsets_df), split_keys)
        .withColumn(name, col("place") + col("shift"))
        .drop("place", "shift", "split_start")
    )


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
