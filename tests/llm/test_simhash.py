"""Tests comparing SimHash fingerprints, tree search and near-duplicate groups with brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from lintel.llm.queries import near_duplicate_documents
from lintel.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from lintel.operators.components import connected_components
from lintel.session import create_literal_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, settings, read_source_rows


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[list[int]]:
    """Return the indices in each connected component, using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    unvisited = set(range(len(fingerprints)))
    components = []
    while unvisited:
        components.append([unvisited.pop()])
        for member in components[-1]:
            neighbours = unvisited.intersection(
                np.flatnonzero(
                    np.bitwise_count(values ^ values[member]) <= max_distance
                ).tolist()
            )
            unvisited -= neighbours
            components[-1].extend(neighbours)
    return components


def brute_force(rows) -> list[tuple]:
    fingerprints = [compute_fingerprint(row[1]) for row in rows]
    results = []
    for group in find_connected_components(fingerprints):
        min_doc_id = min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        results += [
            (rows[index][0], f"{fingerprints[index]:016x}", min_doc_id)
            for index in group
        ]
    return results


def make_near_duplicate_chain() -> list[tuple]:
    """Build rows in which each text differs from the previous one by a single word."""
    rng = random.Random(2)
    words, rows = generate_text(rng, 400).split(), []
    for doc_id in range(199, 99, -1):
        words[rng.randrange(400)] = generate_text(rng, 1)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("reach, shard_points", [(3, 10_000), (3, 300), (6, 300)])
def test_finds_links_across_shard_boundaries(spark, reach, shard_points):
    rng = random.Random(reach)
    fingerprints = [rng.getrandbits(64) for _ in range(1500)] + list(range(1024))
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, reach + 1)))
        for _ in fingerprints
    ]
    fingerprints = list(
        {
            *fingerprints,
            *(value ^ mask for value, mask in zip(fingerprints, flip_masks)),
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = create_literal_df(
        spark, zip(signed.tolist()), "fingerprint long"
    ).repartition(3)
    components = [
        signed[group].tolist()
        for group in find_connected_components(fingerprints, reach)
        if len(group) > 1
    ]
    expected = [(value, min(group)) for group in components for value in group]
    assert_rows(
        connected_components(hamming_links(fingerprints_df, reach, shard_points)),
        expected,
    )


def test_edge_case_rows_and_chains_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicate_chain(),
        (80, "Two WORDS"),
        (81, "two\x0bwords"),
        (82, "É"),
        (83, "é\xa0x"),
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = near_duplicate_groups(
            with_conflicting_columns(make_documents(spark, rows)), shard_points=20
        ).collect()
    assert_rows(
        [(row[0], f"{row[1] % 2**64:016x}", row[2]) for row in actual],
        brute_force(rows),
    )


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [*make_edge_case_rows(), *make_near_duplicate_chain()]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    doc_id_groups = [
        [rows[index][0] for index in group]
        for group in find_connected_components(
            [compute_fingerprint(row[1]) for row in rows]
        )
    ]
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(min(set(group) - {None}, default=None),) for group in doc_id_groups],
    )
    assert deduplicated_df.columns == docs.columns and set(
        deduplicated_df.collect()
    ) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(sample, "documents")
    ]
    assert_rows(near_duplicate_documents(spark, sample), brute_force(rows))
