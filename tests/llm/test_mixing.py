"""Tests for source mixing: hand-computed targets and sampling guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lintel.llm.duckdb_sql import SOURCE_MIX
from lintel.llm.mixing import mix, plan_mix, source_targets
from lintel.llm.queries import MIX_PARAMS, source_mix
from lintel.session import create_literal_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_sorted_tuples


def collect_source_targets(spark, sizes: dict, weights, factor: float) -> dict:
    sizes_df = create_literal_df(
        spark, sizes.items(), "source string, source_size long"
    )
    return {
        row.source: row.target
        for row in source_targets(sizes_df, weights, factor, 2).collect()
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights 3, 1, 2, 3 split a total of 1,500. "B" is capped at 20, then "b" at 400; the rest split 1,080 at 1:3.
    targets = collect_source_targets(
        spark, {"a": 300, "B": 10, None: 490, "b": 200}, (3, 1, 2), 1.5
    )
    assert targets == pytest.approx({"B": 20, "a": 270, "b": 400, None: 810})


def test_named_weights_respect_caps_when_total_is_unreachable(spark):
    sizes = {"a": 10, "b": 30, None: 5, "empty": 0}
    assert collect_source_targets(spark, sizes, {"a": 1, None: 2, "empty": 9}, 3) == {
        "a": 20,
        "b": 0,
        None: 10,
        "empty": 0,
    }


def test_each_source_is_within_one_document_of_its_target(spark):
    rng = random.Random(1)
    rows = [
        (index, "w " * int(rng.lognormvariate(3, 1)), "en", f"s{rng.randrange(7)}")
        for index in range(3000)
    ]
    rows += [
        (index, "the same five words again", "en", "s1") for index in range(3000, 4500)
    ]
    plan_df = plan_mix(make_documents(spark, rows), **MIX_PARAMS)
    deviation = F.abs(F.sum(F.col("copies") * F.col("size")) - F.max("target"))
    checks_df = plan_df.groupBy("source").agg(
        deviation < F.max("size"), F.max("copies") - F.min("copies") <= 1
    )
    assert all(row[1] and row[2] for row in checks_df.collect())
    assert to_sorted_tuples(plan_df) == to_sorted_tuples(
        plan_mix(make_documents(spark, rows[::-1], partitions=7), **MIX_PARAMS)
    )
    assert to_sorted_tuples(plan_df) != to_sorted_tuples(
        plan_mix(make_documents(spark, rows), **MIX_PARAMS, seed=1)
    )


def test_edge_case_rows_match_planned_copy_counts(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), (70, None, "en", "wordless")])
    )
    plan_rows = plan_mix(docs, **MIX_PARAMS).collect()
    mixed_df = mix(docs, **MIX_PARAMS)
    assert len(plan_rows) == docs.count() and mixed_df.columns == docs.columns
    assert all(
        row.size == len((row.text or "").encode().split()) and 0 <= row.copies <= 2
        for row in plan_rows
    )
    assert [
        (row.target, row.copies) for row in plan_rows if row.source == "wordless"
    ] == [(0, 0)]
    expected = Counter(
        (row.doc_id, row.text) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert mix(make_documents(spark, []), **MIX_PARAMS).collect() == []


def test_sample_data_matches_sql(spark, sample):
    assert_matches_sql(source_mix(spark, sample), sample, SOURCE_MIX)
