"""Versioned Parquet tables with atomic, idempotent loads.

Overwriting Parquet in place deletes before it writes, so a failed load leaves nothing to read. Here a load
writes to a new directory and then publishes a small version manifest that lists the table's data directories.
An interrupted load is never listed, and earlier versions stay readable. A load may have a *label*, such as a
batch ID, as its idempotency key: loading the same label again is a no-op. Each table supports one writer at a time.
"""

import fnmatch
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.operators.joins import join_null_safe
from lintel.operators.ranking import first_per_group
from lintel.session import create_literal_df
from lintel.sources.files import Folder
from lintel.sources.scratch import new_scratch_path

LOAD_COLUMN = "_load"
DELETED_COLUMN = "_deleted"
# Appended to a load's directory name once per tiered compaction of its rows. The suffix count is the load's tier.
COMPACTED_SUFFIX = "-x"
# Version manifests are named <number>@<label>.json.
VERSION_FILE_GLOB = "[0-9]*"
# Full table scans slow down as loads accumulate, so a tier with more loads than this is compacted into one load.
COMPACT_AFTER = 16


class Version(NamedTuple):
    """A version manifest: the table definition, all its data ``folders``, and those ``written`` by this load."""

    schema: dict
    partition_by: str | None
    key: list[str]
    folders: list[str]
    written: list[str]


class Table:
    """A versioned table stored in its own directory.

    Writers specify the ``partition_by`` column or the upsert ``key``. Readers need neither.
    A ``long_running`` writer lists the versions once and then tracks its own commits in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        long_running: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.key = list(key)
        self._versions = Folder(spark, f"{path}/versions")
        self._tracked = (
            self._versions.names(VERSION_FILE_GLOB) if long_running else None
        )

    def version_count(self) -> int:
        """Return the number of published versions. Versions are numbered from 1."""
        return (
            self._versions.count(VERSION_FILE_GLOB)
            if self._tracked is None
            else len(self._tracked)
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version_count() > 0

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been published."""
        return bool(self._names(VERSION_FILE_GLOB + _label_suffix(label)))

    def labels(self) -> list[str]:
        """Return the labels of the published loads, oldest first."""
        manifest_names = self._names(f"{VERSION_FILE_GLOB}@?*.json")
        return [
            unquote(name.partition("@")[2].removesuffix(".json"))
            for name in manifest_names
        ]

    def builds_on(self, version: int) -> bool:
        """Return whether all files of ``version`` are still in use. Compacted or replaced files may be deleted."""
        return set(self._version(version).folders) <= set(self._version().folders)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``version``."""
        manifest = self._version(version)
        if not manifest.key or len(manifest.folders) < 2:
            return _drop_tombstones(self._scan(manifest, manifest.folders))
        base_df = self._scan(manifest, manifest.folders[:1])
        changes_df = self._scan(manifest, manifest.folders[1:])
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*manifest.key), manifest.key, "left_anti"
        )
        return _drop_tombstones(
            unchanged_df.unionByName(
                first_per_group(changes_df, manifest.key, [F.desc(LOAD_COLUMN)])
            )
        )

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written by the load with this label."""
        manifest = self._version_named(VERSION_FILE_GLOB + _label_suffix(label))
        return _drop_tombstones(self._scan(manifest, manifest.written))

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the current rows for the given partition values, without accessing other partitions."""
        manifest = self._version()
        partition_values = {str(value) for value in values}
        return _drop_tombstones(
            self._scan(
                manifest,
                [
                    folder
                    for folder in manifest.folders
                    if _parse_partition_value(folder) in partition_values
                ],
            )
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match a row of ``keys_df``, which holds some or all of the key columns."""
        manifest = self._version()
        matched_df = join_null_safe(
            self._scan(manifest, manifest.folders),
            keys_df.distinct(),
            keys_df.columns,
            "left_semi",
        )
        return _drop_tombstones(
            first_per_group(matched_df, manifest.key, [F.desc(LOAD_COLUMN)])
        )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``check`` validates the written rows before they are published, and can raise to abort the commit.
        """
        self._load(df, label, lambda current_folders, new_folders: new_folders, check)
        return self.read()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, matching columns by name. Create the table if it does not exist."""
        self._load(
            self._conformed(df),
            label,
            lambda current_folders, new_folders: current_folders + new_folders,
        )

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of all other partitions unchanged."""

        def merge_folders(
            current_folders: list[str], new_folders: list[str]
        ) -> list[str]:
            replaced_values = {_parse_partition_value(folder) for folder in new_folders}
            return [
                folder
                for folder in current_folders
                if _parse_partition_value(folder) not in replaced_values
            ] + new_folders

        self._load(self._conformed(df), label, merge_folders)

    def upsert(
        self, df: DataFrame, label: str | None = None, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``deletes``, writing only these changes.

        The keys in ``deletes`` must not also appear in ``df``.
        """
        if not self.key:
            raise ValueError(f"Upserting into {self.path} needs a key")
        changes_df = df.withColumn(DELETED_COLUMN, F.lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, F.lit(True).alias(DELETED_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(changes_df, label)
        self.fold()

    def fold(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact the newest loads into one, applying ``merge``, whenever their tier exceeds ``COMPACT_AFTER`` loads.

        Older, larger loads are not rewritten, so both the directory count and write amplification grow only
        logarithmically with the number of loads.
        """
        while True:
            manifest = self._version()
            loads = [folder.partition("/")[0] for folder in manifest.folders]
            tier = loads[-1].count(COMPACTED_SUFFIX) if loads else 0
            tier_loads = set(
                takewhile(
                    lambda load: load.count(COMPACTED_SUFFIX) == tier, reversed(loads)
                )
            )
            if len(tier_loads) <= COMPACT_AFTER:
                return
            tier_start = sum(load not in tier_loads for load in loads)
            df = self._scan(manifest, manifest.folders[tier_start:])
            df = merge(
                (
                    first_per_group(df, manifest.key, [F.desc(LOAD_COLUMN)])
                    if manifest.key
                    else df
                ).drop(LOAD_COLUMN)
            )
            version_number = self.version_count() + 1
            new_folders = self._write(
                df.hint("rebalance", *filter(None, [self.partition_by])),
                version_number,
                tier + 1,
            )
            self._publish(
                manifest._replace(
                    folders=manifest.folders[:tier_start] + new_folders,
                    written=new_folders,
                ),
                version_number,
                None,
            )

    def compact(self) -> None:
        """Rewrite the current snapshot as a single load."""
        manifest = self._version()
        df = (
            self.read().withColumn(DELETED_COLUMN, F.lit(False))
            if manifest.key
            else self.read()
        )
        Table(self.spark, self.path, manifest.partition_by, manifest.key).replace(df)

    def clear(self) -> None:
        """Truncate the table, keeping its definition. Do nothing if the table does not exist."""
        if self.exists():
            self._publish(self._emptied(), self.version_count() + 1, None)

    def rewind(self, labels: Sequence[str]) -> None:
        """Roll back to the last of ``labels`` that was published, or to an empty table, so later loads can be replayed.

        That version's files must still exist. Note that ``unused_folders`` lists them once they have been compacted.
        """
        published_labels = self.labels()
        target_label = next(
            (label for label in reversed(labels) if label in published_labels), None
        )
        if published_labels and published_labels[-1] != target_label:
            manifest = (
                self._version_named(VERSION_FILE_GLOB + _label_suffix(target_label))
                if target_label
                else self._emptied()
            )
            self._publish(manifest, self.version_count() + 1, target_label or "rewound")

    def register(self, view: str) -> None:
        """Register the current snapshot as a temp view, or a catalog view for a name such as ``reporting.units``."""
        manifest = self._version()
        if "." not in view:
            self.read().createOrReplaceTempView(view)
        elif manifest.partition_by or manifest.key or len(manifest.folders) != 1:
            raise ValueError(
                "A catalog view needs an unpartitioned table that was loaded by replacing it"
            )
        else:
            relation = f"parquet.`{self.path}/data/{manifest.folders[0]}`"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS SELECT * FROM {relation}",
                {"view": view},
            )

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List the load directories that the latest versions do not reference. Deleting them is left to the caller."""
        latest_version = self.version_count()
        retained_manifests = (
            self._version(number)
            for number in range(
                latest_version, max(latest_version - versions_to_keep, 0), -1
            )
        )
        referenced_loads = {
            folder.partition("/")[0]
            for manifest in retained_manifests
            for folder in manifest.folders
        }
        loads = Folder(self.spark, f"{self.path}/data").names(f"{LOAD_COLUMN}=*")
        return [
            f"{self.path}/data/{load}"
            for load in loads
            if load not in referenced_loads
            and load < _load_folder_name(latest_version + 1)
        ]

    def _load(
        self,
        df: DataFrame,
        label: str | None,
        merge_folders: Callable,
        check: Callable | None = None,
    ) -> None:
        if label and self.has(label):
            return
        version_number = self.version_count() + 1
        new_folders = self._write(df, version_number)
        current_folders = (
            self._version(version_number - 1).folders if version_number > 1 else []
        )
        manifest = Version(
            df.schema.jsonValue(),
            self.partition_by,
            self.key,
            merge_folders(current_folders, new_folders),
            new_folders,
        )
        if check:
            check(_drop_tombstones(self._scan(manifest, new_folders)))
        self._publish(manifest, version_number, label)

    def _write(self, df: DataFrame, version_number: int, tier: int = 0) -> list[str]:
        folder = f"{_load_folder_name(version_number)}-{uuid.uuid4().hex[:8]}{COMPACTED_SUFFIX * tier}"
        location = f"{self.path}/data/{folder}"
        df.write.parquet(location, partitionBy=self.partition_by)
        if not self.partition_by:
            return [folder]
        return [
            f"{folder}/{name}" for name in Folder(self.spark, location).names("*=*")
        ]

    def _publish(
        self, version: Version, version_number: int, label: str | None
    ) -> None:
        if self.version_count() + 1 != version_number:
            raise RuntimeError(f"Another writer changed {self.path} during this load")
        name = f"{version_number:09d}{_label_suffix(label or '')}"
        self._versions.publish_text(name, json.dumps(version._asdict()))
        if self._tracked is not None:
            self._tracked.append(name)

    def _names(self, pattern: str) -> list[str]:
        return (
            self._versions.names(pattern)
            if self._tracked is None
            else fnmatch.filter(self._tracked, pattern)
        )

    def _version(self, version_number: int | None = None) -> Version:
        return self._version_named(f"{version_number or self.version_count():09d}@*")

    def _emptied(self) -> Version:
        return self._version()._replace(folders=[], written=[])

    def _version_named(self, pattern: str) -> Version:
        names = self._names(pattern)
        if not names:
            raise FileNotFoundError(f"No such version was published at {self.path}")
        return Version(**json.loads(self._versions.read_text(names[0])))

    def _conformed(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return df
        manifest = self._version()
        schema = StructType.fromJson(manifest.schema)
        if (manifest.partition_by, manifest.key) != (self.partition_by, self.key):
            raise ValueError(
                f"{self.path} is partitioned by {manifest.partition_by} and has the key {manifest.key}"
            )
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.path} has the columns {schema.names}, not {df.columns}"
            )
        return df.to(schema.toNullable())

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(LOAD_COLUMN, "string")
        if not folders:
            return create_literal_df(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders)).to(
            schema.toNullable()
        )


class Warehouse:
    """A job's output directory. Defaults to a new directory in the shared scratch space."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, long_running: bool = False
    ):
        self.spark = spark
        self.long_running = long_running
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def is_at(self, path: str) -> bool:
        """Return whether ``path`` resolves to the same fully qualified location as this warehouse."""
        return (
            Folder(self.spark, self.path).location()
            == Folder(self.spark, path).location()
        )

    def table(
        self, name: str, partition_by: str | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return the table stored in the subdirectory ``name``."""
        return Table(
            self.spark, f"{self.path}/{name}", partition_by, key, self.long_running
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(~F.col(DELETED_COLUMN)) if DELETED_COLUMN in df.columns else df
    ).drop(LOAD_COLUMN, DELETED_COLUMN)


def _load_folder_name(version_number: int) -> str:
    return f"{LOAD_COLUMN}={version_number:09d}"


def _label_suffix(label: str) -> str:
    return f"@{quote(label, safe='')}.json"


def _parse_partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.rpartition("=")[2])
