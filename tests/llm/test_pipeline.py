"""Tests for the corpus pipeline: each stage on injected bad records, and end-to-end runs."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lintel.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_handles_dirty_rows_and_preserves_clean_documents(spark):
    rng = random.Random(1)
    clean_rows = [
        (index, generate_text(rng, 600, lang), lang, lang)
        for index, lang in enumerate(["en", "de"] * 30)
    ]
    unique_prefix = f"{generate_text(rng, 500)}|"
    dirty_rows = [
        (100, "12345 67890"),
        (101, clean_rows[0][1]),
        (102, clean_rows[2][1].upper()),
        (103, unique_prefix + clean_rows[4][1][:400]),
    ]
    docs = with_conflicting_columns(make_documents(spark, clean_rows + dirty_rows))
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()
    assert sorted(row.doc_id for row in outputs["language_id"]) == [
        *range(60),
        101,
        102,
        103,
    ]
    assert sorted(row.doc_id for row in outputs["simhash_near_dedup"]) == [
        *range(60),
        103,
    ]
    expected = {
        (row[0], row[1], len(row[1])) for row in [*clean_rows, (103, unique_prefix)]
    }
    assert {
        (row.doc_id, row.text, row.n_chars) for row in outputs["suffix_array_dedup"]
    } == expected
    word_counts = [
        sum(len(row.text.split()) for row in outputs[name])
        for name in ("suffix_array_dedup", "source_mixing")
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
    packed_doc_ids = sorted(
        piece.doc_id for piece in outputs["packing"] if piece.start == 0
    )
    assert packed_doc_ids == sorted(row.doc_id for row in outputs["source_mixing"])


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "empty table"]
)
def test_runs_end_to_end(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    packed_tokens, expected_tokens = pieces.agg(
        F.sum("length"), F.sum(F.when(F.col("start") == 0, F.col("doc_tokens")))
    ).first()
    assert packed_tokens == expected_tokens and bool(packed_tokens) == bool(rows)
