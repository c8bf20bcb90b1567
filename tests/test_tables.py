"""Tests for published tables: atomic loads, load labels, partitions and upserts."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from lintel.session import create_literal_df
from lintel.sources.scratch import materialize, new_scratch_path
from lintel.sources.tables import Warehouse
from tests.support import assert_rows, crash_before_publishing


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "k string, v int")


def test_replace_keeps_earlier_versions(warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs(("a", 1)))
    assert_rows(table.replace(table.read().withColumn("v", F.col("v") + 1)), [("a", 2)])
    assert_rows(table.read(version=1), [("a", 1)])


def test_failed_interrupted_and_rejected_loads_leave_table_unchanged(warehouse, pairs):
    def reject_load(staged_df):
        raise ValueError(f"refused {staged_df.count()}")

    table = warehouse.table("t")
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().withColumn("v", F.raise_error("broken row").cast("int"))
        )
    with crash_before_publishing("t"):
        table.replace(pairs(("b", 2)))
    with pytest.raises(ValueError, match="refused 1"):
        table.replace(pairs(("c", 3)), check=reject_load)
    assert_rows(table.read(), [("a", 1)])
    table.append(pairs(("d", 4)))
    assert_rows(table.read(), [("a", 1), ("d", 4)])
    orphans = table.unused_folders()
    assert len(orphans) == 3 and not any(
        folder in path for folder in orphans for path in table.read().inputFiles()
    )


def test_append_matches_columns_by_name_and_is_idempotent_per_label(warehouse, pairs):
    table = warehouse.table("t")
    table.append(pairs(("a", 1), ("a", 1)), "x/11")
    table.append(pairs(("b", 2)).select(F.col("v").cast("long"), "k"), "1")
    table.append(pairs(("c", 3)), "x/11")
    assert_rows(table.read(), [("a", 1), ("a", 1), ("b", 2)])
    assert_rows(table.read_load("1"), [("b", 2)])
    with pytest.raises(ValueError, match="has the columns"):
        table.append(pairs(("d", 4)).drop("v"))


def test_clear_preserves_schema_and_tolerates_missing_table(warehouse, pairs):
    table = warehouse.table("t")
    table.clear()
    assert not table.exists()
    table.replace(pairs(("a", 1)))
    table.clear()
    assert table.read().isEmpty() and table.read().dtypes == [
        ("k", "string"),
        ("v", "int"),
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    week1, week2 = date(2024, 1, 1), date(2024, 1, 8)
    table = warehouse.table("t", partition_by="week")
    table.replace(
        create_literal_df(
            spark, [(week1, 1), (week2, 2), (week2, 3)], "week date, v int"
        )
    )
    week1_files = table.read_partitions([week1]).inputFiles()
    table.replace_partitions(create_literal_df(spark, [(week2, 4)], "week date, v int"))
    assert_rows(table.read(), [(week1, 1), (week2, 4)])
    assert table.read_partitions([week1]).inputFiles() == week1_files


def test_string_partition_values_round_trip(warehouse, pairs):
    rows = [("007", 1), ("a/b=c*", 2), ("其他 ", 3), (None, 4)]
    table = warehouse.table("t", partition_by="k")
    assert_rows(table.replace(pairs(*rows)), rows)
    assert_rows(table.read_partitions(["a/b=c*"]), [rows[1]])


def test_upserts_update_delete_and_survive_compaction(warehouse, pairs, monkeypatch):
    monkeypatch.setattr("lintel.sources.tables.COMPACT_AFTER", 2)
    table = warehouse.table("t", key=["k"])
    table.upsert(pairs(("a", 1), ("b", 1), (None, 1)), "first")
    table.upsert(pairs(("c", 2), (None, 2)), "second", deletes=pairs(("b", 0)))
    assert_rows(warehouse.table("t").read(), [("a", 1), ("c", 2), (None, 2)])
    assert_rows(
        table.read_matching(pairs(("b", 0), (None, 0)).select("k")), [(None, 2)]
    )
    table.upsert(pairs(("b", 3)), "third")
    table.upsert(pairs(("a", 9)), "first")
    assert_rows(table.read(), [("a", 1), ("b", 3), ("c", 2), (None, 2)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1
    assert_rows(table.read_load("third"), [("b", 3)])


def test_catalog_view_exposes_registered_version_to_other_sessions(
    spark, warehouse, pairs
):
    table = warehouse.table("t")
    for value in (1, 2):
        table.replace(pairs(("a", value)))
        table.register("default.published")
        assert_rows(spark.newSession().table("default.published"), [("a", value)])


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    root = new_scratch_path(spark, "x").partition("/lintel/")[0].removeprefix("file:")
    assert all(root in path for path in materialize(pairs(("a", 1))).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/lintel/x-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_incremental_compaction_limits_file_count_without_rewriting_older_loads(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr("lintel.sources.tables.COMPACT_AFTER", 2)
    table = warehouse.table("t", partition_by="k")
    snapshots = []
    for value in range(10):
        table.append(pairs(("a", value)), str(value))
        table.fold()
        snapshots.append(set(table.read().inputFiles()))
    assert [len(files) for files in snapshots] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
    ] and snapshots[2] < snapshots[7]
    assert_rows(table.read(), [("a", value) for value in range(10)])


def test_rewind_restores_version_of_last_matching_label(warehouse, pairs):
    table = warehouse.table("t")
    for label in "abc":
        table.append(pairs((label, 1)), label)
    for labels, expected in (("abx", "ab"), ("x", ""), ("abc", "abc")):
        table.rewind(labels)
        assert_rows(table.read().select("k"), zip(expected))
