"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct

from termsieve.sources.files import count_row_groups

BROADCAST_LIMIT_BYTES = 32 << 20

_LARGEST_SPLIT_BYTES = 128 << 20
_SMALLEST_SPLIT_BYTES = 4 << 20
_SMALLEST_TASK_BYTES = 64 << 10

# With fewer row groups per task than this, some tasks get twice the work of others.
_ROW_GROUPS_PER_READER = 4

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("termsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="termsieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    The columns are re-aliased to avoid ambiguous references when joining back to ``df``.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint().toDF(*df.columns)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the actions inside the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a checkpointed or saved table is within the broadcast size limit."""
    size_bytes = stored.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()[0]
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise joins shuffle it."""
    return broadcast(stored) if fits_broadcast(stored) else stored


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if it fits, so that joins avoid shuffling the corpus."""
    return broadcast_if_small(checkpoint(df))


def join_totals(
    details: DataFrame, totals: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to their aggregated totals, handling skewed join keys.

    When an aggregate feeds a join directly, adaptive query execution can neither see its final
    size nor split hot keys. Rebalancing the aggregate first restores both: it is broadcast
    when its runtime size allows, and skewed partitions are split otherwise.
    """
    return details.join(totals.hint("rebalance"), list(join_keys), how)


def partition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that several downstream steps share one shuffle.

    The explicit count prevents coalescing of small partitions, as later steps may fan out rows.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_for_joins(stored: DataFrame, *join_keys: str) -> DataFrame:
    """Repartition a checkpointed table for repeated joins on ``join_keys``.

    Keeps the current partition count, with at least one per core, so that each join's task count
    scales with the table regardless of the session's shuffle partition setting.
    """
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(max(stored.rdd.getNumPartitions(), num_cores), *join_keys)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files to use idle cores for expensive per-row work.

    Input is returned unchanged if it is streaming, is already repartitioned, or can be scanned
    in parallel by more than half the cores.
    """
    plan = df._jdf.queryExecution().analyzed()
    if df.isStreaming or "Repartition " in plan.toString():
        return df
    leaves = plan.collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    target_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _SMALLEST_TASK_BYTES,
    )
    scan_tasks = max(size_bytes // _LARGEST_SPLIT_BYTES, 1)
    if 2 * scan_tasks <= target_tasks:
        files = df.inputFiles()
        scan_tasks = max(scan_tasks, len(files))
        if len(files) == 1 and size_bytes >= target_tasks * _SMALLEST_SPLIT_BYTES:
            scan_tasks = max(
                scan_tasks,
                count_row_groups(df.sparkSession, files[0]) // _ROW_GROUPS_PER_READER,
            )
    return df.repartition(target_tasks) if 2 * scan_tasks <= target_tasks else df


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Run independent jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    Predicate pushdown inlines a projected expression into each filter pushed below the projection,
    but Spark cannot push a filter below the generator that produces the filtered column.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_col)))
