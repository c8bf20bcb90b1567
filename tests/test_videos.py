"""Tests for the video jobs, using a row-by-row reference implementation and synthetic workbooks."""

import shutil
from collections import Counter
from datetime import date

import pytest

from lintel.plans import videos
from lintel.plans.videos.duckdb_sql import STAMPS
from tests.support import (
    NO_BROADCAST_SETTINGS,
    run_sql,
    settings,
    read_source_rows,
    to_sorted_tuples,
    write_rows,
)

NOTICE = "\r\r拍攝日期: 2024-10-07\r廣告日期: 2024-11-01"


@pytest.fixture(params=["sample", "awkward"])
def source(request, spark):
    with settings(spark, NO_BROADCAST_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


def test_audit_sample_is_stratified_and_deterministic(spark, sample, tmp_path):
    eligible_sql = f"WITH {STAMPS} SELECT video_id, date_trunc('month', video_date)::DATE FROM stamped WHERE eligible"
    month_by_video = dict(to_sorted_tuples(run_sql(sample, eligible_sql)))
    stratum_sizes = Counter(month_by_video.values())
    sampled_rows = to_sorted_tuples(videos.video_audit_sample(spark, sample))
    assert Counter(month for _, month, *_ in set(sampled_rows)) == {
        month: min(size, 50) for month, size in stratum_sizes.items()
    }
    for video_id, month, size, weight in sampled_rows:
        assert (month, size, weight) == (
            month_by_video[video_id],
            stratum_sizes[month],
            size / min(size, 50),
        )
    write_rows(
        tmp_path / "videos.parquet", "videos", read_source_rows(sample, "videos")[::-1]
    )
    shutil.copy(f"{sample}/menus.parquet", tmp_path)
    assert (
        to_sorted_tuples(videos.video_audit_sample(spark, str(tmp_path)))
        == sampled_rows
    )
    assert (
        to_sorted_tuples(videos.video_audit_sample(spark, sample, seed=1))
        != sampled_rows
    )
