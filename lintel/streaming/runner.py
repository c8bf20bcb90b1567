"""Helpers for reading an inbox directory as a stream and processing its micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lintel.session import by_default, cached, create_literal_df, overriding
from lintel.sources.catalog import read_files
from lintel.sources.files import Folder
from lintel.sources.sizes import get_source_bytes
from lintel.sources.tables import Table, Warehouse

# Use RocksDB because state that never expires would outgrow the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Target compressed input size per stateful task, since each task holds its share of the batch in memory.
STATE_TASK_BYTES = 4 << 20
# Each state partition has its own buffers. Above this limit, a backlog is split into more batches instead.
STATE_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class Pace:
    """Trigger and batch settings. Without an ``interval`` (e.g. ``"1 minute"``), the stream drains the inbox and stops.

    A new checkpoint uses the larger of the session's shuffle partition count and ``state_partitions`` for its state.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int = 1

    def fitted_to(self, backlog: DataFrame) -> "Pace":
        """Return a copy with batch size and state partitions tuned to the backlog's files to bound input per task."""
        num_files = len(backlog._jdf.inputFiles())
        if not num_files:
            return self
        tasks_per_file = get_source_bytes(backlog) / num_files / STATE_TASK_BYTES
        max_tasks = (
            STATE_TASKS_PER_CORE * backlog.sparkSession.sparkContext.defaultParallelism
        )
        batch_size = min(self.files_per_batch, max(1, int(max_tasks / tasks_per_file)))
        num_tasks = math.ceil(min(num_files, batch_size) * tasks_per_file)
        return replace(
            self,
            files_per_batch=batch_size,
            state_partitions=max(self.state_partitions, num_tasks),
        )


def read_inbox(spark: SparkSession, inbox: str, table: str, pace: Pace) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox``, using the declared schema of a source table.

    The stream fails to start if the first or last existing file is missing a column.
    """
    schema = read_files(spark, inbox, table).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(inbox)
    )


def run_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, str], None],
    only_write: Table | None = None,
    first_write: Table | None = None,
) -> None:
    """Call ``process_batch`` with the new or updated rows and the label of each micro-batch, until the stream ends.

    Evaluating a batch commits its state, so it must be evaluated exactly once, even if its rows are already written.
    The batch is therefore cached, unless ``process_batch`` uses it for a single write to the table ``only_write``.
    Materializing the cache takes an extra pass, unless ``process_batch`` starts by writing to ``first_write``.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        if only_write and not only_write.has(label):
            process_batch(batch_df, label)
            return
        with cached(batch_df):
            if not first_write or first_write.has(label):
                batch_df.count()
            process_batch(batch_df, label)

    checkpoint = f"{warehouse.path}/checkpoints/{name}"
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run_batch)
        .trigger(
            **(
                {"processingTime": pace.interval}
                if pace.interval
                else {"availableNow": True}
            )
        )
    )
    spark = stream.sparkSession
    partitions = max(
        pace.state_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with by_default(spark, ROCKSDB_STATE_SETTINGS), overriding(
        spark, {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(warehouse.spark, f"{checkpoint}/commits").count("[0-9]*"):
        # No data has arrived yet. Process an empty batch so that the tables exist for downstream readers.
        process_batch(
            create_literal_df(warehouse.spark, [], stream.schema.toDDL()),
            f"{name}-empty",
        )
