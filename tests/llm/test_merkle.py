"""Test Merkle tree hashes against a hashlib reference, along with tree similarity and edit detection."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lintel.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from lintel.session import create_literal_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LINES = [generate_text(random.Random(seed), 20) for seed in range(100)]


def compute_root_hash(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = re.split("(?<=[.!?] )|(?<=[。！？])", line)
        sections[-1].append(
            digest(
                "paragraph",
                *(digest(sentence) + str(len(sentence)) for sentence in sentences),
            )
        )
        if not line or sections[-1][-1] < "2":
            sections.append([])
    return digest(
        "root", *(digest("section", *section) for section in sections if section)
    )


def make_tree_pairs(spark, pairs):
    pairs_df = create_literal_df(
        spark,
        [(key, *pair) for key, pair in enumerate(pairs)],
        "key long, old string, new string",
    )
    return pairs_df.select(
        "key", merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )


def test_root_hashes_match_reference_for_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (70, "One. Two!  三。四\n\nfive\r\n"),
        (71, "a\n" * 100_000),
        (72, "\n".join(LINES)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "tree", F.lit(1)
    )
    assert_rows(
        fingerprint_documents(docs).select("doc_id", "fingerprint"),
        [(row[0], compute_root_hash(row[1])) for row in rows],
    )
    assert fingerprint_documents(make_documents(spark, [])).collect() == []


def test_similarity_reflects_text_overlap(spark):
    original = "\n".join(LINES[:50])
    half_overlap = "\n".join(LINES[25:75])
    pairs = [
        (original, original),
        (None, ""),
        (original, half_overlap),
        (original.replace("\n", ". "), half_overlap.replace("\n", ". ")),
    ]
    pairs += [
        (original, "\n".join(LINES[50:])),
        (original, "\n".join(reversed(LINES[:50]))),
    ]
    scores = [
        row[0]
        for row in make_tree_pairs(spark, pairs)
        .select(tree_similarity(F.col("old"), F.col("new")))
        .collect()
    ]
    assert (
        scores[:5] == pytest.approx([1, 1, 0.5, 0.5, 0], abs=0.04)
        and 0.95 < scores[5] < 1
    )


def test_tree_diff_locates_edited_paragraphs(spark):
    edited = [*LINES[:10], "inserted", *LINES[10:60], "rewritten", *LINES[61:99]]
    pairs = [("\n".join(LINES), "\n".join(edited)), ("same", "same"), (None, "new")]
    expected = [
        (0, "added", 10),
        (0, "added", 61),
        (0, "removed", 60),
        (0, "removed", 99),
    ]
    expected += [(2, "removed", 0), (2, "added", 0)]
    assert_rows(
        locate_edits(make_tree_pairs(spark, pairs), "key", "old", "new"), expected
    )
