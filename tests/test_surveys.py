"""Tests for the survey jobs on small synthetic datasets."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lintel.plans import surveys
from lintel.plans.surveys.duckdb_sql import CURRENT_RESPONSES, EXPORT_SUMMARY
from lintel.sources.catalog import read_table
from lintel.sources.tables import Table, Warehouse
from tests.support import assert_rows, make_source, run_sql, settings


def test_ingest_classifies_responses_and_quarantines_invalid_ones(
    spark, tmp_path, target
):
    # The malformed documents are synthetic.
    valid_json = '{"staffNo":"001"}'
    payloads_by_status = {
        "ok": [
            valid_json,
            f"\n {valid_json}\t",
            '{"x":{"staffNo":5},"staff\\u004eo":"\\u003001"}',
        ],
        "empty": [None, "", "  "],
        "no_respondent": [
            "{}",
            '{"staffNo":1}',
            '{"staffNo":["001"]}',
            '{"staffno":"001"}',
        ],
        "unknown_staff": ['{"staffNo":"1"}', '{"staffNo":""}'],
        "malformed": [
            *(valid_json + suffix for suffix in ("x", valid_json, ",1", "]", ",1]")),
            *(
                valid_json[:-1] + suffix
                for suffix in ("", ",}", ',"a":NaN}', ',"a":01}', ',"a":"\t"}')
            ),
            *(
                "\t",
                "[]",
                f"[{valid_json}]",
                "null",
                '"text"',
                valid_json.replace('"', "'"),
            ),
        ],
    }
    rows = list(
        enumerate(
            (status, text)
            for status, texts in payloads_by_status.items()
            for text in texts
        )
    )
    answers = [(answer_id, "S", None, text) for answer_id, (_, text) in rows]
    source = make_source(
        tmp_path,
        surveys=[("S", None, [])],
        survey_staff=[("001",)],
        survey_answers=answers,
    )
    result = surveys.survey_response_ingest(spark, source, target)
    assert_rows(
        result.select("answer_id", "status"),
        [(answer_id, status) for answer_id, (status, _) in rows],
    )
    for partition, is_valid in {"S": True, "quarantine": False}.items():
        stored_df = (
            Warehouse(spark, target).table("submissions").read_partitions([partition])
        )
        assert_rows(
            stored_df.select("status", "answer_js"),
            [row for _, row in rows if (row[0] == "ok") == is_valid],
        )


def test_duplicate_keys_and_deep_nesting_are_valid_regardless_of_session_config(
    spark, tmp_path
):
    nested = "[" * 1500 + '"]}"' + "]" * 1500
    texts = [
        '{"staffNo":"1","meta":{"a":1,"a":1}}',
        '{"staffNo":"2","staffNo":"1"}',
        f'{{"x":{nested},"staffNo":"1"}}',
    ]
    answers = [
        (answer_id, "S", None, text)
        for answer_id, text in enumerate([*texts, texts[2].replace("]]", "]", 1)])
    ]
    source = make_source(
        tmp_path,
        surveys=[("S", None, [])],
        survey_staff=[("1",)],
        survey_answers=answers,
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        result = surveys.survey_response_ingest(spark, source).select(
            "answer_id", "status"
        )
    assert_rows(result, [(0, "ok"), (1, "ok"), (2, "ok"), (3, "malformed")])


def test_matrix_selection_counts_match_export(spark, sample):
    matrix_counts = (
        surveys.survey_matrix_lost_picks(spark, sample)
        .groupBy("survey_id")
        .agg(F.sum("in_matrix"))
        .collect()
    )
    export_counts = {
        row["survey_id"]: row["picks"]
        for row in run_sql(sample, EXPORT_SUMMARY).to_pylist()
    }
    assert any(export_counts[survey_id] is None for survey_id, _ in matrix_counts)
    assert all(
        count == (export_counts[survey_id] or 0) for survey_id, count in matrix_counts
    )
