"""Tests comparing suffix sorting and substring deduplication with brute force."""

import hashlib
import random
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lintel.llm import substring_dedup
from lintel.llm.queries import repeated_passages
from lintel.llm.substring_dedup import (
    drop_duplicate_substrings,
    mark_duplicate_substrings,
)
from lintel.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows


def brute_force(rows, width=50) -> list[tuple]:
    """Return the document ID, retained bytes and number of removed spans for each row."""
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    min_id_by_substring = {}
    for doc_id, body in sorted(pair for pair in encoded_docs if pair[0] is not None):
        for start in range(len(body) - width + 1):
            min_id_by_substring.setdefault(body[start : start + width], doc_id)
    results = []
    for doc_id, body in encoded_docs:
        keep_mask = bytearray(b"\1" * len(body))
        for start in range(len(body) - width + 1 if doc_id is not None else 0):
            if min_id_by_substring[body[start : start + width]] < doc_id:
                keep_mask[start : start + width] = bytes(width)
        results.append(
            (
                doc_id,
                bytes(compress(body, keep_mask)),
                sum(not flag for flag, _ in groupby(keep_mask)),
            )
        )
    return results


def run_mark_repeats(spark, rows, *args):
    return mark_duplicate_substrings(make_documents(spark, rows), *args).select(
        "doc_id", "kept", F.size("removed")
    )


def test_difference_cover_is_complete():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab" * 30, b"a" * 70, b"abc" * 21]),
        min_size=1,
        max_size=20,
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), len(text)).buckets(
        np.arange(len(text)), size=40
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_minimum_duplicate_length_is_50_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"1{passage}1"),
        (2, f"2{passage}2"),
        (3, f"3{passage[:49]}3"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    expected = [(doc_id, text.encode(), 0) for doc_id, text in rows if doc_id != 2] + [
        (2, b"22", 1)
    ]
    assert_rows(run_mark_repeats(spark, rows), expected)


def test_removed_spans_do_not_affect_shorter_text_with_same_id(spark):
    passage = generate_text(random.Random(4), 30)
    rows = [(1, passage), (2, passage), (2, "short"), (2, None)]
    assert_rows(
        run_mark_repeats(spark, rows),
        [(1, passage.encode(), 0), (2, b"", 1), (2, b"short", 0), (2, b"", 0)],
    )


def test_edge_case_rows_match_brute_force(spark):
    assert_rows(
        run_mark_repeats(spark, make_edge_case_rows()),
        brute_force(make_edge_case_rows()),
    )


@pytest.mark.parametrize(
    "width, shard_bytes, fan_out",
    [(50, 10**6, 9), (50, 4000, 3), (20, 9000, 4), (130, 9000, 9)],
)
def test_deduplicates_overlapping_and_periodic_passages_across_shard_configs(
    spark, width, shard_bytes, fan_out
):
    rng = random.Random(width)
    passages = [generate_text(rng, 60, language) for language in ("en", "de", "zh")] + [
        "a" * 300,
        "ab" * 150,
        "\0" * 200,
    ]

    def make_text() -> str:
        return "".join(
            part[rng.randrange(100) :][: rng.randrange(300)]
            for part in rng.choices(passages, k=4)
        )

    rows = [
        (doc_id, make_text()) for doc_id in rng.sample(range(-(10**12), 10**12), 120)
    ]
    assert_rows(
        run_mark_repeats(spark, rows, width, shard_bytes, fan_out),
        brute_force(rows, width),
    )


def test_boilerplate_triggers_skew_handling_and_matches_brute_force(spark):
    rng = random.Random(2)
    boilerplate = "all rights reserved by the made-up press"
    rows = [
        (index, f"{generate_text(rng, 5)} {boilerplate} {generate_text(rng, 5)}")
        for index in range(3000)
    ]
    texts = make_documents(spark, rows).selectExpr(
        "doc_id", "0L AS variant", "binary(text) AS body"
    )
    assert substring_dedup._hot_anchor_bitmap(texts, 50, 10_000).any()
    assert_rows(run_mark_repeats(spark, rows, 50, 40_000), brute_force(rows))


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(random.Random(3), 30)
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    rows = [(1, f"{passage}é"), (2, f"x{passage}èy"), (3, passage), (4, None), (5, "")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = drop_duplicate_substrings(docs)
    assert (
        result.columns == docs.columns
        and result.first()[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS
    )
    assert_rows(
        result.select("doc_id", "text"), [rows[0], (2, "xy"), (4, None), (5, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_mark_repeats(spark, []).count() == 0


def test_sample_data_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(sample, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            span_count,
            hashlib.sha256(retained).hexdigest(),
        )
        for (_, text), (doc_id, retained, span_count) in zip(rows, brute_force(rows))
    ]
    assert_rows(repeated_passages(spark, sample), expected)
