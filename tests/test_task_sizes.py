"""Tests that larger inputs increase task count rather than task size. All forms and reports are synthetic."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from lintel import streaming
from lintel.operators.rollups import rollup_hierarchy, count_members, with_branch_depth
from lintel.plans.advertising.comparison import totals_by_selection
from lintel.session import overriding
from lintel.sources import sizes
from lintel.sources.catalog import read_table
from lintel.sources.scratch import materialize
from tests.support import assert_rows, write_rows


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    context = spark.sparkContext._jsc.sc()
    collected_metrics = []
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        return 0 if stages.isEmpty() else stages.head().stageId() + 1

    first_stage_id = get_next_stage_id()
    yield collected_metrics
    for stage_id in range(first_stage_id, get_next_stage_id()):
        tasks = context.statusStore().taskList(stage_id, 0, 1000)
        metrics = (tasks.apply(index).taskMetrics() for index in range(tasks.size()))
        collected_metrics.extend(
            option.get() for option in metrics if option.isDefined()
        )


def max_shuffle_records_read(tasks) -> int:
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


def make_backlog(input_dir, table, batches, monkeypatch) -> str:
    """Write one streaming input file per batch, size tasks to about one file each, and return the directory."""
    for index, rows in enumerate(batches):
        write_rows(input_dir / f"{index}.parquet", table, rows)
        os.utime(input_dir / f"{index}.parquet", (1_700_000_000 + index,) * 2)
    max_file_bytes = max(path.stat().st_size for path in input_dir.iterdir())
    monkeypatch.setattr("lintel.streaming.runner.STATE_TASK_BYTES", max_file_bytes)
    return str(input_dir)


def test_activity_is_shuffled_before_replication_per_selection(spark):
    ads = spark.range(1000).selectExpr(
        "id AS ad_id", "'D' AS district", "DATE '2024-10-07' AS week_start", "2 AS hits"
    )
    activity = materialize(ads)
    with task_metrics(spark) as tasks:
        totals = totals_by_selection(
            activity, {"all": {}, "one": {"district": ["D"]}}
        ).collect()
    assert [(row.ads, row.hits) for row in totals] == [(1000, 2000)] * 4
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 1500


def test_additive_rollup_matches_count_distinct(spark):
    levels = ["a", "b", "c"]
    level_exprs = [
        f"nullif(pmod(hash(id, '{name}'), 3), 0) AS {name}" for name in levels
    ]
    df = (
        spark.range(300)
        .selectExpr("nullif(id % 40, 0) AS member", *level_exprs)
        .distinct()
    )
    result = rollup_hierarchy(
        with_branch_depth(df, levels, ["member"]),
        levels,
        [count_members("member", levels).alias("n")],
    )
    assert_rows(
        result, rollup_hierarchy(df, levels, [F.count_distinct("member").alias("n")])
    )


def test_bounded_tasks_respects_session_config_and_restores_it_after_failure(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    large_df = spark.range(1000 * sizes.GROUPING_TASK_BYTES // 8)

    def get_current_settings():
        return [
            spark.conf.get(key, None)
            for key in (partitions_key, advisory_size_key, split_size_key)
        ]

    with overriding(
        spark, {partitions_key: "50", advisory_size_key: "1m", split_size_key: "1m"}
    ):
        spark.conf.unset(split_size_key)
        with sizes.bounded_tasks(spark.range(1)):
            assert spark.conf.get(partitions_key) == "50"
        with pytest.raises(InterruptedError), sizes.bounded_tasks(large_df, large_df):
            assert get_current_settings() == [
                "2000",
                "1m",
                str(sizes.SCANNING_TASK_BYTES),
            ]
            raise InterruptedError
        assert get_current_settings() == ["50", "1m", None]
