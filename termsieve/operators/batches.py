"""Term aggregation over many small groups of documents, such as products or authors.

Few terms repeat within such a group, so Spark's partial aggregation holds an entry for nearly every
term of every document that a task reads, and then shuffles them all. It is cheaper to repartition
the documents into small batches of whole groups first, so the aggregation needs no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from termsieve.runtime import repartition_small_input

# Compressed text expands to tens of times its size once its terms are stored as hash table keys.
_BATCH_FILE_BYTES = 4 << 20
_SMALL_GROUP_DOCUMENTS = 1_000
_UNKNOWN_SIZE = 2**63 - 1


def batch_count(corpus: DataFrame, scale: float = 1) -> int:
    """Choose a partition count from the input file size, at least ``spark.sql.shuffle.partitions``.

    ``scale`` multiplies the batch size, for steps that need less or more memory per document.
    """
    java_leaves = corpus._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [java_leaves.apply(i) for i in range(java_leaves.size())]
    relations = [leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation"]
    sizes = [int(relation.stats().sizeInBytes()) for relation in relations]
    file_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    num_batches = math.ceil(file_bytes / (scale * _BATCH_FILE_BYTES))
    return max(
        num_batches, int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def aggregate_in_batches(
    corpus: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    scale: float = 1,
    sort: bool = True,
) -> DataFrame:
    """Apply ``aggregate`` to the corpus in batches of whole groups.

    A ``group_hash`` column is added, and ``aggregate`` must group by it and by ``keys``. Skewed
    groups too large for a batch are not repartitioned: their terms do repeat, so they use regular
    aggregation across all tasks that read them. Detecting them triggers a job over the key columns.

    ``sort`` keeps each group's rows together, so that they compress better if they are shuffled.
    """
    num_batches = batch_count(corpus, scale)
    documents = corpus.withColumn("group_hash", xxhash64(*keys))
    is_large_group = col("group_hash").isin(_find_large_groups(documents, num_batches))
    # Repartitioning later would undo the batching; here Spark collapses the two shuffles into one.
    small_groups = repartition_small_input(
        documents.filter(~is_large_group)
    ).repartition(num_batches, "group_hash")
    batched = aggregate(
        small_groups.sortWithinPartitions(*keys) if sort else small_groups
    )
    return batched.unionByName(aggregate(documents.filter(is_large_group))).drop(
        "group_hash"
    )


def _find_large_groups(documents: DataFrame, num_batches: int) -> list[int]:
    """Return the hashes of groups larger than both an average batch and the small-group limit.

    There are always fewer than ``num_batches`` such groups.
    """
    group_sizes = documents.groupBy("group_hash").count()
    avg_batch_size = group_sizes.select(F.sum("count") / num_batches).scalar()
    large_groups = group_sizes.filter(
        col("count") > greatest(avg_batch_size, lit(_SMALL_GROUP_DOCUMENTS))
    )
    return [row.group_hash for row in large_groups.collect()]
