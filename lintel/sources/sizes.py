"""Estimate a DataFrame's input size without running a Spark job, and tune partitioning to match."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lintel.session import by_default, overriding

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Compressed size of documents or workbooks at which the decoding cost justifies a separate task.
DECODING_TASK_BYTES = 96 << 10
# Compressed input per task when nearly every row is held in a hash table, where it uses about 30x as much memory.
GROUPING_TASK_BYTES = 4 << 20
# Compressed input per shuffle map task. Above 200 shuffle partitions, each task sorts all its rows in memory.
SCANNING_TASK_BYTES = 32 << 20
# The size Spark reports for a source without statistics, such as a database table.
UNKNOWN_BYTES = 2**63 - 1


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size of the files and local relations that ``df`` reads, counting each source once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    unique_leaves = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in unique_leaves.values())


def within_broadcast_limit(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return get_source_bytes(df) <= threshold


def estimate_grouping_tasks(df: DataFrame, repeats: int = 1) -> int | None:
    """Estimate the number of tasks needed to group ``df`` with each row replicated up to ``repeats`` times.

    Return None if the session's default parallelism is sufficient or the input size is unknown.
    """
    spark = df.sparkSession
    source_bytes = get_source_bytes(df)
    num_tasks = (
        math.ceil(repeats * source_bytes / GROUPING_TASK_BYTES)
        if source_bytes < UNKNOWN_BYTES
        else 0
    )
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_tasks if num_tasks > default_tasks else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``num_partitions``, or use the session default if it is None."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism with the size of ``inputs`` to limit the data per task.

    Unlike ``repartition_by_keys``, this preserves map-side aggregation and skew join handling. The session's shuffle
    partition count is never lowered, and explicitly configured partition sizes take precedence.
    """
    spark = inputs[0].sparkSession
    num_tasks = sum(estimate_grouping_tasks(df) or 0 for df in inputs)
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    size_settings = {
        "spark.sql.files.maxPartitionBytes": str(SCANNING_TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(GROUPING_TASK_BYTES),
    }
    with by_default(spark, size_settings), overriding(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        yield


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive decoding across cores. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source_bytes = get_source_bytes(df)
    num_partitions = min(num_cores, source_bytes // DECODING_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and source_bytes < num_cores * MIN_SPLIT_BYTES
        else df
    )
