"""Scratch storage for intermediate results, under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.session import by_default, create_literal_df
from lintel.sources.files import Folder


class MaterializedGroup(NamedTuple):
    """The materialized ``rows`` for one grouping ``value``, and their ``count``."""

    value: str
    rows: DataFrame
    count: int


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lintel-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lintel/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, optionally partitioned to enable partition pruning.

    The result has no lineage, survives executor loss, and has a known size for planning later joins. Its files are
    deleted when the application exits.
    """
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        _write_to_scratch(df, *partition_by).path
    )
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files as soon as the write completes."""
    with by_default(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def materialize_groups(df: DataFrame, column: str) -> list[MaterializedGroup]:
    """Materialize ``df`` partitioned by a low-cardinality, non-null string ``column``, to run one job per value."""
    materialized_df = materialize(
        df.withColumn("_folder", F.concat(F.lit("g"), F.md5(column))), "_folder"
    )
    group_counts = sorted(materialized_df.groupBy(column, "_folder").count().collect())
    return [
        MaterializedGroup(
            value,
            materialized_df.filter(F.col("_folder") == folder).drop("_folder"),
            count,
        )
        for value, folder, count in group_counts
    ]


def materialize_parts(df: DataFrame, column: str, num_parts: int) -> list[DataFrame]:
    """Materialize ``df`` in one pass as separate DataFrames, each of known size. ``column`` is the 0-based part ID."""
    spark = df.sparkSession
    schema = df.drop(column).schema
    folder = _write_to_scratch(df, column)
    written_names = folder.names("*=*")
    part_names = [f"{column}={part}" for part in range(num_parts)]
    reader = spark.read.schema(schema)
    empty_df = create_literal_df(spark, [], schema.toDDL())
    return [
        reader.parquet(f"{folder.path}/{name}") if name in written_names else empty_df
        for name in part_names
    ]


def _write_to_scratch(df: DataFrame, *partition_by: str) -> Folder:
    """Write ``df`` to a new scratch directory and mark it for deletion on exit.

    The write fails if the directory already exists, so only directories created here are ever marked.
    """
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "step"))
    df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    folder.discard_at_exit()
    return folder
