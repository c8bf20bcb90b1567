"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from lintel.operators.copies import deduplicate_and_join
from lintel.operators.frequencies import estimate_frequent_values
from lintel.plans import advertising, agents, hierarchy, surveys, videos
from lintel.plans.surveys.matrix import build_matrix, get_survey_questions
from lintel.plans.surveys.responses import VIEWING_SURVEY_ID
from lintel.sources.catalog import read_tables
from lintel.sources.tables import Warehouse
from tests.support import (
    NO_BROADCAST_SETTINGS,
    make_source,
    make_scan_counter,
    settings,
)


@pytest.fixture
def plan_of(spark, capsys):
    def get_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_plan


def test_ad_reports_push_down_filters_and_prune_columns(spark, sample, plan_of):
    sliced_plan = plan_of(advertising.sliced_ad_report(spark, sample))
    assert (
        "In(segment, [rent,sale])" in sliced_plan
        and "In(channel, [app,web])" in sliced_plan
    )
    assert "price" not in sliced_plan and "street" not in sliced_plan
    assert "GreaterThanOrEqual(ts,2024-10-07" in plan_of(
        advertising.weekly_ad_pivot(spark, sample)
    )


def test_key_range_filter_is_pushed_down_to_upserted_table(spark, target, plan_of):
    table = Warehouse(spark, target).table("words", key=["id"])
    for _ in range(2):
        table.upsert(spark.range(9))
    plan = plan_of(
        table.read_matching(spark.range(5)).filter(F.col("id").between(3, 4))
    )
    assert "GreaterThanOrEqual(id,3)" in plan and "LessThanOrEqual(id,4)" in plan


@pytest.mark.parametrize(
    "job",
    [
        surveys.survey_choice_tally,
        surveys.survey_remarks,
        surveys.survey_spec_discovery,
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, sample, plan_of, job):
    plan = plan_of(job(spark, sample))
    assert plan.count("parseJson") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "job", [agents.agent_feed_reconciliation, advertising.top_ads_per_district_week]
)
def test_plan_branches_reuse_shuffle_exchange(spark, sample, plan_of, job):
    result = job(spark, sample)
    result.collect()
    assert "ReusedExchange" in plan_of(result)


@pytest.mark.parametrize(
    ("identity", "shuffles"), [("id", 1), ("if(id % 3 = 0, 0, id)", 2)]
)
def test_deduplication_and_join_share_a_shuffle_unless_skewed(
    spark, plan_of, identity, shuffles
):
    df = (
        spark.range(9000)
        .select(F.expr(identity).alias("n"))
        .withColumn("k", F.col("n") % 2)
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = plan_of(
            deduplicate_and_join(df, "n", spark.range(9000).toDF("k"), ["k"])
        )
    lookup_shuffles = 1
    assert plan.count("Exchange hashpartitioning") == shuffles + lookup_shuffles


def test_matrix_uses_one_shuffle_for_all_questions(spark, sample, plan_of):
    surveys_df, answers_df, staff_df = read_tables(
        spark, sample, "surveys", "survey_answers", "survey_staff"
    )
    plan = plan_of(
        build_matrix(
            answers_df,
            staff_df,
            VIEWING_SURVEY_ID,
            get_survey_questions(surveys_df, VIEWING_SURVEY_ID),
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        advertising.top_ads_per_district_week,
        surveys.survey_choice_tally,
        videos.video_audit_sample,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, plan_of, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(job(spark, sample)))


@pytest.mark.parametrize("job", [hierarchy.hierarchy_resolved_mapping])
def test_large_mapping_is_scanned_at_most_three_times(spark, tmp_path, job):
    source = make_source(
        tmp_path, building_hma=[("E", "B", "H", "A", "S", "D", "T")] * 10_000
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        rows_scanned = make_scan_counter(spark)
        job(spark, source).collect()
    assert 10_000 < rows_scanned() < 31_000


def test_hot_keys_are_estimated_from_a_sample_of_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lintel.operators.frequencies.SAMPLED_FILES", 20)
    spark.range(6000, numPartitions=100).selectExpr(
        "if(id % 3 = 0, -1, id) AS k"
    ).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t").select("k")
    rows_scanned = make_scan_counter(spark)
    assert (
        estimate_frequent_values(df, F.col("k"), 10) == pytest.approx({-1: 1 / 3})
        and rows_scanned() < 3000
    )
    assert estimate_frequent_values(df.distinct(), F.col("k"), 10) == {}
